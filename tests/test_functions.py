"""Edge cases of the column parsers and scorers, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from growthlens.functions import (
    cap_rating,
    compact_number,
    extract_bullets,
    installs_digits,
    installs_strict,
    num,
    parse_price,
    percent_rate,
    plain_decimal,
    reviews_count,
    size_to_mb,
    thousands,
    title_label,
)
from growthlens.operators.campaigns import opportunity_score, z_confidence


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_num_accepts_only_plain_decimals(spark):
    got = _one(spark, num, ["1e3", " 75.5 ", "+5", ".5", "5.", "1,000", "NaN", "inf", "1e400", "$1", "2.5%", "5d", "", None])
    assert got == [1000.0, 75.5, 5.0, 0.5, 5.0, None, None, None, None, None, None, None, None, None]


def test_installs_parsers(spark):
    values = ["10,000+", "1.5M", "-5", "Free", None]
    assert _one(spark, installs_digits, values) == [10000, 1, 5, None, None]
    assert _one(spark, installs_strict, values) == [10000, 0, -5, 0, 0]


def test_price_size_reviews(spark):
    assert _one(spark, parse_price, ["$4.99", "$1,000", "Everyone", None]) == [4.99, 0.0, 0.0, 0.0]
    assert _one(spark, size_to_mb, ["19M", "512k", "512K", "1G", "1,000k", None, "Varies with device"]) == [
        19.0, 0.5, None, None, None, None, None,
    ]
    assert _one(spark, reviews_count, ["159", "3.7", "3.0M", None]) == [159, 3, 0, 0]


def test_compact_numbers(spark):
    values = ["3.0M", "5k", "1,234", "4.1M", "N/A", "10,000+", "1B", "xM", "", None]
    assert _one(spark, compact_number, values) == [3000000, 5000, 1234, 4099999, 0, 0, 0, 0, 0, 0]


def test_percent_and_rating_cap(spark):
    assert _one(spark, percent_rate, ["2.5%", "2.5", "%3%", "x%"]) == [0.025, 2.5, 0.03, None]
    assert _one(spark, cap_rating, ["19", "-1", "bad", None, "4.2"]) == [5.0, -1.0, 0.0, 0.0, 4.2]


def test_opportunity_score(spark):
    df = spark.createDataFrame(
        [(1000.0, 2.0, 3.0), (1000.0, None, 3.0), (1000.0, 2.0, None), (1000.0, 2.0, -1.0), (None, 2.0, 3.0)],
        "v double, r double, p double",
    )
    got = [r[0] for r in df.select(opportunity_score(F.col("v"), F.col("r"), F.col("p"))).collect()]
    assert got == [500.0, 0.0, 2000.0, None, None]


def test_recorded_anchor_values(spark):
    df = spark.createDataFrame([(47732.0, 2.88, 40.4)], "v double, r double, p double")
    got = df.select(opportunity_score(F.col("v"), F.col("r"), F.col("p"))).first()[0]
    assert math.isclose(got, 3320.486957, rel_tol=1e-9)


def test_z_confidence(spark):
    df = spark.createDataFrame([(None,), (0.0,), (1.0,), (-1.0,), (6.0,), (40.0,), (0.475647,)], "z double")
    got = [r[0] for r in df.select(z_confidence(F.col("z"))).collect()]
    assert got == [0.5, 0.5, 0.58, 0.58, 0.99, 0.99, 0.54]


def test_bullets(spark):
    # Made-up model output for the test.
    text = "- a\n\n***\n* b *\n**Head**\r\n" + "\n".join(f"- line {i}" for i in range(12))
    got = _one(spark, extract_bullets, [text, None, "  \n\t\n"])
    assert got[0][:3] == ["a", "b", "Head**\r"]
    assert len(got[0]) == 9
    assert got[1] == [] and got[2] == []


def test_display_formats(spark):
    assert _one(spark, lambda c: thousands(c), [1234567.5, 0.0, 2.5], "double") == ["1,234,568", "0", "2"]
    assert _one(spark, title_label, ["first_purchase", "spend_usd"]) == ["First Purchase", "Spend Usd"]
    assert _one(spark, plain_decimal, [318.0, 4.63, 12345678.0], "double") == ["318.0", "4.63", "12345678.0"]


@pytest.mark.parametrize("size", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, small_dir, size):
    from growthlens.plans import campaigns

    base = sorted(campaigns.seo_by_category(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", str(size))
    try:
        again = sorted(campaigns.seo_by_category(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r.seo_category for r in base] == [r.seo_category for r in again]
    for a, b in zip(base, again):
        assert math.isclose(a.opportunity_score, b.opportunity_score, rel_tol=1e-9)


def test_json_fields_keep_json_spelling(spark):
    from growthlens.functions.json_text import numbers_as_text, parse

    body = '{"a": 80842802.0, "b": "1.0E7", "c": 12345678.5, "d": 4136, "e": 19.0, "f": 1e20}'
    df = spark.createDataFrame([(body,)], "v string")
    row = df.select(parse(numbers_as_text(F.col("v")), "a string, b string, c string, d string, e string, f string").alias("r")).first().r
    assert tuple(row) == ("80842802.0", "1.0E7", "12345678.5", "4136", "19.0", "1e20")
