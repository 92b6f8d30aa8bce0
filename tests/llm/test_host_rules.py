"""Host rules on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from growthlens.llm.host_rules import apply_host_rules, judge_hosts, measure

PHRASE = "one two three four five six seven"
TEXTS = [
    None, "", " \n\t\r ", "x", PHRASE, f"{PHRASE} {PHRASE}", f"{PHRASE} and {PHRASE}\n{PHRASE}", "a a a a a a a a",
    "é ñ 日本 😀 # $ | <b>", "same line\nsame line\n\n\nsame line \nsame line\r\n", "a b c d e x a b c d e f g\x0ba b c d e",
    "w" * 5000, " ".join(str(i % 997) for i in range(5000)),
]
TYPE = "doc_id long, text string, source string, words int, part int, host int"


def counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "a", 1, 2, 3) for i, t in enumerate(TEXTS)], TYPE)
    assert {tuple(r) for r in measure(docs).drop("host").collect()} == {(i, *counts(t)) for i, t in enumerate(TEXTS)}


def test_large_bad_hosts_lose_all_pages_and_small_ones_only_bad_pages(spark):
    good, bad = " ".join(f"word{i}" for i in range(40)), "# $ | " * 20 + "a b c"
    rows = [(f"good{i % 9}", good) for i in range(360)] + [("mixed", good)] * 20 + [("mixed", bad)]
    rows += [("bad", bad)] * 90 + [("bad", good)] * 2 + [("tiny", bad)] + [("tiny", good)] + [(None, good), (None, bad)]
    docs = spark.createDataFrame([(i, t, h, 1, 2, 3) for i, (h, t) in enumerate(rows)], TYPE).repartition(5)
    got = {r["doc_id"]: r for r in apply_host_rules(docs).collect()}
    assert len(got) == len(rows)
    for i, (host, text) in enumerate(rows):
        assert got[i]["host_rejected"] == (host == "bad")
        assert got[i]["kept"] == (text == good and host != "bad")
    rates = {r["host"]: r["rates"]["symbols"] for r in judge_hosts(measure(docs)).collect()}
    assert 0 < rates["good1"] < rates["mixed"] < rates["tiny"] < 0.5 < rates["bad"] < 90 / 92


def test_empty_tables_and_a_single_host(spark):
    empty = spark.createDataFrame([], TYPE)
    assert apply_host_rules(empty).collect() == []
    one = spark.createDataFrame([(1, PHRASE * 3, "a", 1, 2, 3)] * 2, TYPE)
    assert len(apply_host_rules(one).collect()) == 2
