"""Periodic runs and the grammar behind them, on words made up for these tests, against plain Python."""

from __future__ import annotations

import random

import numpy as np

from growthlens.llm.grammar import Grammar
from growthlens.llm.periodic_runs import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(12, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_common_stretches_equal_those_counted_word_by_word():
    rng = random.Random(3)
    for size in (1, 2, 9, 40, 41):
        for letters in (1, 2, 3):
            s = [letters, *(rng.randrange(letters) for _ in range(size)), letters + 1]
            a, b = (at + 1 for at in np.triu_indices(size, 1))
            grammar = Grammar(np.array(s))
            ahead, back = grammar.common(a, b), grammar.common(a, b, back=True)
            for i, j, x, y in zip(a, b, ahead, back):
                assert s[i : i + x] == s[j : j + x] and s[i + x] != s[j + x]
                assert s[i - y : i] == s[j - y : j] and s[i - y - 1] != s[j - y - 1]


def test_runs_equal_those_of_all_periods(spark):
    rng = random.Random(5)
    texts = [[], ["x"], ["a"] * 11, ["a"] * 12, ["a"] * 3000, ["a", "b"] * 6, list("abcabcabcab"), list("é日a") * 9 + ["z"]]
    for _ in range(150):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        texts.append([rng.choice("abcd") for _ in range(rng.randint(0, 20))] + part * rng.randint(1, 6) + part[:2] + ["a", "b"] * rng.randint(0, 9))
    texts.append([str(i % 701) for i in range(20_000)])
    rows = [(i, "\t".join(words) + " \n", 1, 2) for i, words in enumerate(texts)] + [(-1, None, 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, n_words int").repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert (got[-1]["n_words"], got[-1]["runs"], got[-1]["collapsed"]) == (0, [], "")
    for i, words in enumerate(texts):
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 20_000, 701)]
        assert [tuple(run) for run in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == collapse(words, runs)
    assert periodic_runs(docs.limit(0)).collect() == []
