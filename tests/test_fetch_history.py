"""Retries and listing versions from a small fetch log whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from growthlens.operators.fetch_history import listing_history, retry_outcomes
from growthlens.operators.reports import category_report_rows
from growthlens.sources.tables import SCHEMAS


def at(day: int, second: float = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day) + dt.timedelta(seconds=second)


def listing(name: str | None, price: str = "0") -> str:
    return '{"name":%s,"category":"Games","price":%s}' % (f'"{name}"' if name else "null", price)


# Log lines made up for the test: fetch, app, country, requested, received, attempt, status, body.
LOG = [
    (1, 7, "us", at(1), at(1, 2), 1, 503, "busy"),
    (2, 7, " US", at(1, 5), at(1, 6.5), 2, 200, listing("A")),
    (2, 7, " US", at(1, 5), at(1, 6.5), 2, 200, listing("A")),
    (3, 7, "us", at(2), at(9), 2, 429, None),
    (6, 7, "us", at(4), at(4, 1), 1, 200, listing("A", "1.50")),
    (5, 7, "us", at(3), at(8), 1, 200, listing("A")),
    (7, 7, "us", at(4, 9), at(5), 1, 200, listing(None)),
    (8, 7, "us", at(5), at(5), 3, 200, listing("A")),
    (9, 7, None, at(5), at(5), 1, 200, listing("A")),
    (10, 8, "de", at(1), at(1), 1, 404, "{}"),
    (11, 8, "de", at(2), at(2), 1, 200, "[" + listing("B") + "]"),
    (12, 9, "de", at(2), at(2), 1, 500, ""),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, SCHEMAS["appstore_fetches"]).repartition(3)


def test_retries_and_first_success(log):
    got = {r.app_id: (r.attempts, [tuple(s) for s in r.retry_statuses], r.first_success_at, r.seconds_to_success) for r in retry_outcomes(log).collect()}
    assert got == {
        7: (8, [(200, 2), (429, 1)], at(1, 6.5), 6.5),
        8: (2, [], at(2), 86400.0),
        9: (1, [], None, None),
    }


def test_versions_join_across_days_and_return(log):
    got = {r.fetch_id: (r.country, r.App, r.Price, r.valid_from, r.valid_to, r.fetches) for r in listing_history(log).collect()}
    assert got == {
        2: ("us", "A", 0.0, at(1, 5), at(4), 2),
        6: ("us", "A", 1.5, at(4), at(5), 1),
        8: ("us", "A", 0.0, at(5), None, 1),
        9: (None, "A", 0.0, at(5), None, 1),
    }


def test_empty_log(log):
    assert retry_outcomes(log.where("false")).count() == listing_history(log.where("false")).count() == 0


def test_category_reports_per_store(spark):
    counts = spark.createDataFrame(
        [("play", "b", 2), ("play", "a", 2), ("play", None, 5), ("play", "c", 3), ("appstore", None, 4)],
        "source string, Category string, count long",
    )
    got = {r.source: r for r in category_report_rows(counts, "source", 2).collect()}
    assert got["play"].total_apps == 12 and [tuple(t) for t in got["play"].top] == [("c", 3), ("a", 2)]
    assert got["appstore"].total_apps == 4 and got["appstore"].top == []
    assert "Total apps: 12\n" in got["play"].report and "| 1 | c | 3 |" in got["play"].report
