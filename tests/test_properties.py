"""Properties: distributed ranking equals a plain sort; parsers equal plain-Python rules."""

from __future__ import annotations

import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthlens.functions import compact_number, num
from growthlens.operators.shared import ranked, top_ranked

_PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_num(text):
    """NUM in plain Python: the stripped text as a plain decimal, else None."""
    if text is None:
        return None
    t = text.strip()
    if not _PLAIN.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def python_compact(text):
    if text is None:
        return 0
    t = text.upper().replace(",", "").strip()
    if t.endswith("M"):
        v = python_num(t[:-1])
        v = None if v is None else v * 1_000_000.0
    elif t.endswith("K"):
        v = python_num(t[:-1])
        v = None if v is None else v * 1_000.0
    else:
        v = python_num(t)
    if v is None or abs(v) >= 2**63:
        return 0
    return int(v)


def test_ranked_equals_plain_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50), f"k{rng.randint(0, 10**6):07d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "i int, score int, key string").repartition(13)
    order = [F.col("score").desc(), F.col("key").asc(), F.col("i").asc()]
    got = [(r.rank, r.i) for r in ranked(df, order).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    assert sorted(got) == [(n + 1, r[0]) for n, r in enumerate(want)]
    top = [r.i for r in top_ranked(df, order, 10).orderBy("rank").collect()]
    assert top == [r[0] for r in want[:10]]


numberish = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[MK]?[ \t]?\Z"),
    st.sampled_from(["NaN", "inf", "-Infinity", "1,234", "$5", "5d", "0x1p3", "", "N/A", "3.0M", "12k", "1e400"]),
    st.text(max_size=6),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(numberish, min_size=200, max_size=200))
def test_parsers_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    got = df.orderBy("i").select(num("x").alias("n"), compact_number("x").alias("c")).collect()
    for value, row in zip(values, got):
        assert row.n == python_num(value), value
        assert row.c == python_compact(value), value
