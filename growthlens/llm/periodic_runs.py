"""Stretches of words that repeat with a period, such as a phrase pasted over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) of at least
max(12, 2 q) words that can't be extended on either side. Any run with period q holds two equal words
q apart at one of the places 0, q, 2q ... of the text. Only those places are tried, for every q, and
a grammar of the words tells how far the period reaches from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.grammar import Grammar
from growthlens.llm.words import slices

SHORTEST = 12
# Texts are worked on in groups of about so many bytes, and places in groups of so many.
GROUP_BYTES = 1 << 20
GROUP_PLACES = 1 << 20

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", _RUNS), ("collapsed", pa.string())])


def _one_period_each(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) with the smallest period of each stretch, in order of start and period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) in texts whose words, as numbers from 0 on, follow one another.

    Text i holds words first[i] to first[i + 1]; starts and ends count from the first word of all.
    """
    sizes = np.diff(first)
    # A mark that occurs nowhere else stands before, between and after the texts.
    texts = len(sizes)
    marks = words.max(initial=-1) + 1 + np.arange(texts + 1)
    marked = np.insert(words.astype(np.int64), first, marks)
    grammar = Grammar(marked)
    long = np.flatnonzero(sizes >= SHORTEST)
    text = np.repeat(long, sizes[long] // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(sizes[long] // 2) - sizes[long] // 2, sizes[long] // 2) + 1
    # Short periods need longer runs, which hold places further apart.
    step = np.maximum(period, SHORTEST - period)
    places = -((period - sizes[text]) // step)
    ends = np.cumsum(places)
    found = np.zeros((0, 3), np.int64)
    low = 0
    while low < len(text):
        done = ends[low] - places[low]
        high = max(low + 1, int(np.searchsorted(ends, done + GROUP_PLACES, "right")))
        own = np.repeat(np.arange(low, high), places[low:high])
        nth = np.arange(len(own)) - (ends[own] - places[own] - done)
        a = first[text[own]] + text[own] + 1 + nth * step[own]
        b = a + period[own]
        equal = marked[a] == marked[b]
        a, b, own = a[equal], b[equal], own[equal]
        start, end = a - grammar.common(a, b, back=True), b + grammar.common(a, b)
        whole = end - start >= np.maximum(SHORTEST, 2 * period[own])
        shift = text[own] + 1
        new = np.stack([start - shift, end - shift, period[own]], axis=1)[whole]
        found = _one_period_each(np.concatenate([found, new]))
        low = high
    return found


def _describe(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Of each text: its number of words, its runs, and its words without the repeats."""
    split = [text.split() for text in texts]  # at space and 0x09-0x0D
    first = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
    every = pa.array([word for words in split for word in words], pa.binary())
    runs = find_runs(every.dictionary_encode().indices.to_numpy(), first)
    repeats = np.zeros(first[-1] + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    bounds = np.searchsorted(runs[:, 0], first)
    for i, words in enumerate(split):
        own = [(s - int(first[i]), e - s, q) for s, e, q in runs[bounds[i] : bounds[i + 1]].tolist()]
        yield len(words), own, b" ".join(compress(words, kept[first[i] : first[i + 1]])) if own else b" ".join(words)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every document.

    `runs` lists start (a word number from 0), length and period, in order of start, then period.
    `collapsed` is the text without the words that lie in a run after its first period, with one
    space between words. Null and empty texts have no runs and collapse to an empty text. Repeated
    rows give repeated rows; an empty table gives an empty result; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, begins in slices(batch.column("text"), GROUP_BYTES):
                texts = [data[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
                n_words, runs, collapsed = zip(*_describe(texts))
                lists = [[{"start": s, "length": n, "period": q} for s, n, q in own] for own in runs]
                columns = [
                    batch.column("doc_id").slice(row, len(texts)),
                    pa.array(n_words, pa.int64()),
                    pa.array(lists, _RUNS),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
