"""Copies of Play Store lines, and what is known of each app; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from growthlens.operators.listings import LISTING_COLUMNS, duplicate_groups, strict_clean, strict_clean_counts
from growthlens.plans.documents import app_profile
from growthlens.plans.generation import insights_backlog
from growthlens.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 1)


def listing(row_id: int, *texts: str | None) -> tuple:
    return (row_id, "f.csv", row_id, DAY, *texts, *[None] * (len(LISTING_COLUMNS) - len(texts)))


def test_null_and_text_are_told_apart(spark):
    rows = [
        listing(5, "A", "GAME", "4"), listing(3, "A", "GAME", "4"), listing(9, "A", "GAME", "4"),
        listing(1, "A", "GAME", None, "4"), listing(2, "A", "GAME", "", "4"), listing(4, "A1:", "GAME"), listing(6, "A", "1:GAME"),
        listing(7, None, "GAME"), listing(8, None, "GAME"), listing(10, "-", None),
    ]
    lines = spark.createDataFrame(rows, SCHEMAS["play_listings"]).repartition(4)
    assert {tuple(r) for r in duplicate_groups(lines).collect()} == {(3, "A", 3), (7, None, 2)}
    assert {r.row_id for r in strict_clean(lines).collect()} == {1, 2, 3, 4, 6}
    assert tuple(strict_clean_counts(lines).first()) == (3, 2, 10)
    plan = strict_clean(lines)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_profiles_and_the_backlog_hold_every_app_once(spark, tmp_path):
    ok = '{"name": "%s", "category": "Games", "rating": 4.5, "price": "$1"}'
    tables = {
        "play_listings": [listing(1, "Both", "GAME", "4.0", "7"), listing(2, "Both", "TOOLS"), listing(3, "both", "TOOLS"), listing(4, None, "X")],
        "appstore_fetches": [(1, 1, "us", DAY, DAY, 1, 200, ok % "Both"), (2, 2, "us", DAY, DAY, 1, 200, ok % "Store"), (2, 2, "us", DAY, DAY, 1, 200, ok % "Store")],
        "completions": [
            (1, "Both", "m", DAY, DAY, None, "late", None), (2, "Both", "m", DAY, DAY, None, "later", None),
            (3, "Store", "m", DAY, DAY, "- one", None, 0.5), (4, "Store", "m", DAY, DAY, None, "no", None),
            (5, "Gone", "m", DAY, DAY, "", None, None), (6, None, "m", DAY, DAY, "- x", None, None),
        ],
        "insight_docs": [(1, "p", DAY, '{"Both": {"insights": ["new"], "confidence": 0.9}}'), (2, "p", DAY - dt.timedelta(1), '{"Both": {}, "Saved": {}}')],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    backlog = {r.App: r for r in insights_backlog(spark, str(tmp_path)).collect()}
    assert {app: tuple(r)[1:6] for app, r in backlog.items()} == {"Both": ("play", 1, 0, 2, "later"), "both": ("play", 3, 0, 0, None)}
    assert "App: Both\nCategory: GAME\nRating: 4\nReviews: 7\n" in backlog["Both"].prompt
    profiles = app_profile(spark, str(tmp_path)).collect()
    assert {r.app: tuple(r)[1:] for r in profiles} == {
        "Both": ("GAME", 4.0, 0.0, "Games", 4.5, 0.0, 1, ["new"], 0.9, None, None),
        "both": ("TOOLS", 0.0, 0.0, None, None, None, None, None, None, None, None),
        "Store": (None, None, None, "Games", 4.5, 0.0, None, None, None, 3, ["one"]),
        "Gone": (*[None] * 9, 5, []),
        "Saved": (*[None] * 6, 2, None, None, None, None),
    }
    assert len(profiles) == 5
