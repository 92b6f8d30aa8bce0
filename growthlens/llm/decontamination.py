"""Benchmark decontamination by spaced-seed hashing.

A mask keeps some of the words in a short window and ignores the others, so two passages that
differ only in ignored words hash alike. Hashes of benchmark windows are joined with those of the
documents, and around each hit the two texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.tables import tidy
from growthlens.llm.words import Words, mix, words_of

# 1 keeps a word, 0 ignores it. Thirteen equal words with up to a fifth of changed ones among them
# leave a window that one of the masks finds, wherever the changes are.
MASKS = ("10101111", "1100011011", "1101100101", "1010101011", "111111")
SPAN = max(map(len, MASKS))
LEAST_WORDS = 13  # matched words that make a leak; items with fewer words must match whole
SHORTEST = 5  # items with fewer words say nothing and are passed over
IDENTITY = 80  # percent of the words of a leak that are equal
BLOCK_BYTES = 32 << 20  # benchmark text that a task holds at a time

_LEAKS = "doc_id long, item_id long, start_word int, end_word int, matched int"


def _keys(words: np.ndarray, kept: tuple[int, ...], salt: int) -> np.ndarray:
    """Hash of the kept words of the window at every position."""
    n = max(0, len(words) - kept[-1])
    out = np.full(n, salt, np.uint64)
    for at in kept:
        out = (out ^ words[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mix(out)


class Index:
    """Seeds of a block of benchmark items."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array):
        self.items: list[tuple[int, np.ndarray]] = []
        for row, words in words_of(texts):
            for i in range(len(words.first) - 1):
                own = words.hashes[words.first[i] : words.first[i + 1]]
                if len(own) >= SHORTEST:
                    self.items.append((int(item_ids[row + i]), own))
        # Items shorter than the masks are looked up by all their words at once.
        self.masks = [tuple(i for i, c in enumerate(m) if c == "1") for m in MASKS]
        self.masks += [tuple(range(n)) for n in sorted({len(w) for _, w in self.items if len(w) < LEAST_WORDS})]
        keys, items, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for number, (_, words) in enumerate(self.items):
            for salt, kept in enumerate(self.masks):
                if (len(words) < LEAST_WORDS) == (salt >= len(MASKS)) and (salt < len(MASKS) or len(words) == len(kept)):
                    own = _keys(words, kept, salt)
                    keys.append(own)
                    items.append(np.full(len(own), number))
                    places.append(np.arange(len(own)))
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.item, self.place = (np.concatenate(x)[order] for x in (keys, items, places))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def leaks(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """(document, item id, first word, end word, equal words), the best place of each item."""
        owner = words.document_of_word()
        found = []
        for salt, kept in enumerate(self.masks):
            keys = _keys(words.hashes, kept, salt)
            at = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
            at = at[owner[at] == owner[at + kept[-1]]]
            low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
            n = high - low
            hit = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            at = np.repeat(at, n)
            found.append(np.stack([owner[at], self.item[hit], at - self.place[hit]], 1))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for doc, item, begin in np.unique(np.concatenate(found), axis=0).tolist():
            item_id, own = self.items[item]
            low, high = max(begin, int(words.first[doc])), min(begin + len(own), int(words.first[doc + 1]))
            match = longest_match(words.hashes[low:high] == own[low - begin : high - begin])
            if match and match[2] >= min(LEAST_WORDS, len(own)) and match[2] > best.get((doc, item_id), (0, 0, 0))[2]:
                begin = low - int(words.first[doc])
                best[doc, item_id] = (begin + match[0], begin + match[1], match[2])
        for (doc, item_id), match in best.items():
            yield doc, item_id, *match


def longest_match(equal: np.ndarray) -> tuple[int, int, int] | None:
    """(start, end, equal words) of the stretch that gains most when misses cost what IDENTITY allows."""
    gain = np.concatenate([[0], np.cumsum(np.where(equal, 100 - IDENTITY, -IDENTITY))])
    low = np.minimum.accumulate(gain)
    end = int(np.argmax(gain - low))
    if not end:
        return None
    start = int(np.flatnonzero(gain[: end + 1] == low[end])[-1])
    return start, end, int(equal[start:end].sum())


def _search(index):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _LEAKS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            rows = [(int(ids[row + doc]), *leak) for row, words in words_of(batch["text"]) for doc, *leak in index.value.leaks(words)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, end_word, matched) for every document that holds a benchmark passage.

    benchmark: (item_id, text). A leak is a stretch of a document that equals a stretch of an item
    word for word, A-Z lower-cased, in at least LEAST_WORDS words, with substitutions in at most a
    fifth of its words. Items of SHORTEST to LEAST_WORDS - 1 words must occur whole; shorter ones,
    null and empty texts on either side match nothing. Of items with equal texts the smallest
    item_id is reported. Tasks hold the benchmark in blocks of bounded size, with a pass over the
    documents for each.
    """
    spark = documents.sparkSession
    items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    result = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(Index(own["item_id"].to_numpy(), own["text"].combine_chunks()))
        found = texts.mapInArrow(_search(index), _LEAKS)
        result = found if result is None else result.union(found)
    return result
