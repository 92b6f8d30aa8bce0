"""Strict JSON reading: what counts as JSON, spelling of numbers, and values that only look like objects."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from growthlens.functions.formatting import plain_decimal, plain_number
from growthlens.functions.json_text import json_kind, numbers_as_text
from growthlens.operators import appstore, documents

# Bodies made up for the test.
KINDS = [
    ('{"name":"X"}', "object"),
    (' \n\t{"a":1,"a":2} ', "object"),
    ("[]", "array"),
    ("[1,[2]]", "array"),
    ('"text"', None),
    ("7", None),
    ("", None),
    (None, None),
    ("{'name':'X'}", None),
    ('{"name":"X"} trailing', None),
    ('{"a":1}{"b":2}', None),
    ('{"a":1},{"b":2}', None),
    ("[1],[2]", None),
    ("[1]]", None),
    ('{"a":1},', None),
    ('{"a":01}', None),
    ('{"a":NaN}', None),
    ('{"a":"cut', None),
]


def test_json_kind(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(KINDS)], "i int, body string")
    got = {r.i: r.kind for r in df.select("i", json_kind(F.col("body")).alias("kind")).collect()}
    assert [got[i] for i in range(len(KINDS))] == [kind for _, kind in KINDS]


def test_numbers_keep_their_spelling_and_strings_stay(spark):
    body = r'{"a":4.50,"b":[1E5,-0.00001],"c":"say \"5\" \\","d":"","e":true,"f\\":12345678901234567890.10}'
    want = r'{"a":"4.50","b":["1E5","-0.00001"],"c":"say \"5\" \\","d":"","e":true,"f\\":"12345678901234567890.10"}'
    assert spark.createDataFrame([(body,)], "v string").select(numbers_as_text(F.col("v"))).first()[0] == want


def _fetches(spark, bodies):
    at = dt.datetime(2026, 1, 1)
    rows = [(i, 7, "us", at + dt.timedelta(hours=i), at, 1, 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows + rows[:1],
        "fetch_id long, app_id long, country string, requested_at timestamp, received_at timestamp, attempt int, status int, body string",
    )


def test_appstore_records_from_odd_bodies(spark):
    bodies = [
        '{"name":"A","name":"B","rating":4.50,"reviews":1E5,"price":0.00001}',
        r'["{\"name\":\"inner\"}", {"name":"C"}, null, 3, {}]',
        '{"name":"X"} trailing',
        "{'name':'X'}",
    ]
    fetches = _fetches(spark, bodies)
    got = [(r.fetch_id, r.elem_pos, r.name, r.rating, r.reviews, r.price) for r in appstore.records(fetches).collect()]
    assert sorted(got, key=lambda r: r[:2]) == [
        (0, 0, "B", "4.50", "1E5", "0.00001"),
        (1, 1, "C", None, None, None),
        (1, 4, None, None, None, None),
    ]
    assert sorted(r.fetch_id for r in appstore.quarantined(fetches).collect()) == [2, 3]
    latest = appstore.latest_per_app(fetches).first()
    assert (latest.fetch_id, latest.App, latest.Rating, latest.Reviews, latest.fetches) == (0, "B", 4.5, 100000.0, 4)


def test_a_very_long_body_is_read(spark):
    fetches = _fetches(spark, ["placeholder"]).limit(1)
    long = F.concat(F.lit('{"name":"Long","description":"'), F.repeat(F.lit("x"), 24_000_000), F.lit('"}'))
    assert [r.name for r in appstore.records(fetches.withColumn("body", long)).select("name").collect()] == ["Long"]


def test_insight_entries_from_odd_documents(spark):
    rows = [
        (1, r'{"A":{"rating":4.50,"price":null},"B":"{\"rating\":1}","A":{"reviews":1e3,"insights":["x","y"]}}'),
        (2, "{'A':{'rating':1}}"),
        (3, '{"A":{"rating":1}} more'),
        (4, "[]"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, body string").selectExpr("*", "'p' AS path", "now() AS written_at")
    got = {r.app: r for r in documents.insight_entries(docs).collect()}
    assert {(r.doc_id, r.app, r.key_pos) for r in got.values()} == {(1, "A", 0), (1, "B", 1)}
    assert (got["A"].rating, got["A"].reviews, got["A"].insights) == (None, "1e3", ["x", "y"])
    assert (got["B"].rating, got["B"].field_present) == (None, [])
    assert sorted(r.doc_id for r in documents.unreadable_documents(docs).collect()) == [2, 3, 4]


@pytest.mark.parametrize(
    "value,text",
    [(12345678.5, "12345678.5"), (1e-5, "0.00001"), (-1.25e-7, "-0.000000125"), (1e20, "1" + "0" * 20 + ".0"), (0.0, "0.0"), (None, None)],
)
def test_plain_decimal_never_writes_an_exponent(spark, value, text):
    row = spark.createDataFrame([(value,)], "v double").select(plain_decimal("v"), plain_number("v")).first()
    assert tuple(row) == (text, text and text.removesuffix(".0"))
