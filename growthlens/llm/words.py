"""Word hashes and word n-grams of whole Arrow text columns, computed on their UTF-8 bytes.

A word is a run of bytes other than space and 0x09-0x0D. Nulls count as empty texts. Work goes
through a column in slices of about `SLICE_BYTES`, cut between documents, so memory depends on
the longest text and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17
LONG_SPAN = 64

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed 64-bit permutation that spreads every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = _powers(_BASE, 1)
    down = up

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = _U(pow(int(_BASE), -1, 1 << 64))
            cls.up, cls.down = _powers(_BASE, n), _powers(inverse, n)
        return cls.up, cls.down


def run_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words that begin at each of the places `at`, from the words' hashes."""
    n = len(hashes)
    up, down = _Powers.of(n + 1)
    total = np.zeros(n + 1, _U)
    np.cumsum(mix(hashes.astype(_U)) * up[:n], out=total[1:])
    return mix((total[at + size] - total[at]) * down[at])


@dataclass
class Words:
    """Words of consecutive documents: hash and byte span of each, and each document's first word."""

    data: np.ndarray  # bytes of the slice
    begins: np.ndarray  # byte where each document begins in `data`, and the end
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # document i owns words first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row begins (one more entry for the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[begins[0] : begins[-1]], begins - begins[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about `size` bytes: (first row, bytes, begins)."""
    data, begins = text_bytes(texts)
    row, rows = 0, len(begins) - 1
    while row < rows:
        stop = min(rows, max(row + 1, int(np.searchsorted(begins, begins[row] + size, "right")) - 1))
        yield row, data[begins[row] : begins[stop]], begins[row : stop + 1] - begins[row]
        row = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span, equal wherever its bytes are equal.

    Sums of powers modulo 2^64 are equal for some long spans that alternate by a rule, whatever the base.
    Spans of LONG_SPAN bytes or more are therefore hashed one by one.
    """
    n = len(data)
    up, down = _Powers.of(n + 1)
    total = np.zeros(n + 1, _U)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[:n], out=total[1:])
    out = mix((total[ends] - total[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts >= LONG_SPAN):
        span = data[starts[i] : ends[i]].tobytes()
        out[i] = int.from_bytes(blake2b(span.lower() if fold_case else span, digest_size=8).digest())
    return out


def split(data: np.ndarray, begins: np.ndarray, fold_case: bool = True) -> Words:
    """Words of the documents in `data`; with `fold_case`, A-Z count as a-z."""
    n = len(data)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edge = inside[1:] != inside[:-1]
    head = np.zeros(n + 1, bool)
    head[1:n] = edge
    cuts = begins[(begins > 0) & (begins < n)]
    both = cuts[inside[cuts] & inside[cuts - 1]] if n else cuts
    if n:
        head[0] = inside[0]
        head[n] = inside[-1]
    marks = np.flatnonzero(head)
    if len(both):  # two documents meet inside a run of word bytes
        both = np.unique(both)
        marks = np.sort(np.concatenate([marks, both, both]))
    starts, ends = marks[::2], marks[1::2]
    return Words(data, begins, span_hashes(data, starts, ends, fold_case), starts, ends, np.searchsorted(starts, begins, "left"))


def words_of(texts: pa.Array, fold_case: bool = True) -> Iterator[tuple[int, Words]]:
    """The words of a text column, a slice of documents at a time, with the slice's first row."""
    for row, data, begins in slices(texts):
        yield row, split(data, begins, fold_case)


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside documents, and each document's first run.

    A document with at least one word but fewer than `size` has one run: all its words.
    """
    h, counts = words.hashes, words.counts
    weights = _powers(_U(0xD6E8FEB86659FD93), size + 1)[1:]
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate([[0], np.cumsum(runs)])
    whole = max(0, len(h) - size + 1)
    rolled = np.zeros(whole, _U)
    for k in range(size):
        rolled += h[k : k + whole] * weights[k]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    out = np.zeros(first[-1], _U)
    full = np.repeat(counts >= size, runs)
    out[full] = rolled[at[full]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = h[words.first[i] : words.first[i + 1]]
        out[first[i]] = (own * weights[: len(own)]).sum(dtype=_U) + _U(len(own))
    return mix(out), first


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Ascending distinct values."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each document's distinct runs of `size` words, ascending; empty where it has no word."""
    for _, words in words_of(texts):
        runs, first = ngrams(words, size)
        for i in range(len(first) - 1):
            yield distinct_sorted(runs[first[i] : first[i + 1]])
