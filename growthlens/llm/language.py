"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram is bound from its letters' vectors,
shifted by their place in it; a text is the sum of its trigrams' vectors, and a language the sum
of its sample texts. A text gets the language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.samples import labelled_sample
from growthlens.llm.words import mix, slices

WIDTH = 512
PER_LANGUAGE = 1000  # sample texts of each language
MOST = 20_000  # sample texts in all
UNKNOWN = "und"
_CELLS = 1 << 23  # entries of a table of documents by trigrams
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, else 0."""
    if not _LETTERS:
        table = np.zeros(0x110000, np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                table[i] = ord(c.lower()[0])
        _LETTERS.append(table)
    return _LETTERS[0]


def _vectors(letters: np.ndarray) -> np.ndarray:
    """The +1/-1 vector of each letter, from hashes of the letter alone."""
    parts = np.arange(WIDTH // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(letters.astype(np.uint64)[:, None] * np.uint64(1 << 16) + parts + np.uint64(1)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def profiles(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The vector of each document; all zero where it has no letter. Gaps between words count as one letter."""
    text = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    head = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[begins]
    if head[-1] != len(text):  # bytes that are no valid UTF-8: take each document on its own
        parts = [np.frombuffer(data[a:b].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32) for a, b in zip(begins[:-1], begins[1:])]
        text, head = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    n = len(head) - 1
    owner = np.repeat(np.arange(n), np.diff(head))
    code = _letters()[text]
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (owner[1:] != owner[:-1])
    code, owner = code[keep], owner[keep]
    edge = np.flatnonzero(np.diff(owner, prepend=-1, append=n))  # each document starts and ends with a gap
    code, owner = np.insert(code, edge, 0), np.insert(owner, edge, owner[np.minimum(edge, max(0, len(owner) - 1))]) if len(owner) else owner
    out = np.zeros((n, WIDTH), np.float32)
    if len(code) < 3:
        return out
    alphabet, place = np.unique(code, return_inverse=True)
    first = _vectors(alphabet)
    second, third = np.roll(first, 1, axis=1), np.roll(first, 2, axis=1)
    size = len(alphabet)
    keys = (place[:-2] * size + place[1:-1]) * size + place[2:]
    inside = (owner[:-2] == owner[2:]) & (code[1:-1] > 0)
    distinct, back = np.unique(keys[inside], return_inverse=True)
    # Counts are laid out for some trigrams at a time, so many short texts need no large table.
    by_trigram = np.argsort(back, kind="stable")
    owner, back = owner[:-2][inside][by_trigram], back[by_trigram]
    width = max(1, _CELLS // n)
    for a in range(0, len(distinct), width):
        k = distinct[a : a + width]
        bound = third[k // (size * size)] * second[k // size % size] * first[k % size]
        own = slice(*np.searchsorted(back, [a, a + len(k)]))
        counts = np.bincount(owner[own] * len(k) + back[own] - a, minlength=n * len(k)).reshape(n, -1)
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_unit(profiles(data, begins)) for _, data, begins in slices(batch["text"])]
        if found:
            labels, vectors = np.asarray(batch["lang"]), np.concatenate(found)
            names = sorted(set(labels))
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([vectors[labels == x].sum(0).tobytes() for x in names])], ["lang", "total"])


def fit_languages(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their vectors, from documents (doc_id, text, lang) whose lang is not null.

    At most PER_LANGUAGE texts of each language and MOST in all are used.
    """
    labels = documents.select("doc_id", "lang")
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "lang", PER_LANGUAGE, MOST)
    totals: dict[str, np.ndarray] = {}
    for row in sample.select("text", "lang").mapInArrow(_bundle, "lang string, total binary").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["total"], np.float32).astype(np.float64)
    names = sorted(totals)
    return names, _unit(np.array([totals[x] for x in names])) if names else np.zeros((0, WIDTH))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, languages = model.value
        for batch in batches:
            best, score = [], []
            for _, data, begins in slices(batch["text"]):
                vectors = profiles(data, begins)
                known = vectors.any(axis=1) if names else np.zeros(len(vectors), bool)
                cosines = _unit(vectors) @ languages.T if names else np.zeros((len(vectors), 1))
                top = cosines.argmax(1)
                best += [names[t] if k else UNKNOWN for t, k in zip(top, known)]
                score += np.where(known, np.clip(cosines.max(1), 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(best, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(documents: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, score being the cosine, at least 0.

    A text that is null or has no letter gets `und` and score 0, as does every text if no language
    was learned. Only the text is read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double")
