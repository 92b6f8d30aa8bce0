"""Document quality by a factorisation machine.

A document's features are its hashed distinct words, statistics of its structure and numeric
metadata. The score has a weight per feature and a low-rank interaction of every two features;
the sum over all pairs takes linear time: half of (squared sum minus sum of squares) per factor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.pieces import totals
from growthlens.llm.samples import labelled_sample
from growthlens.llm.tables import tidy
from growthlens.llm.words import distinct_sorted, slices, split

BUCKETS = 1 << 15
FACTORS = 8
PER_LABEL = 4000  # training documents of each label: the bound of the sample
ROUNDS = 6


def _statistics(data: np.ndarray, begins: np.ndarray, words) -> np.ndarray:
    """Shares of character kinds, word lengths and repetition, a row per document."""
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    mark = (data > 32) & (data < 127) & ~upper & ~digit & ~((data >= 97) & (data <= 122))
    usual = (data == 44) | (data == 46) | (data == 39) | (data == 45)
    size = np.maximum(np.diff(begins), 1)
    n = np.maximum(words.counts, 1)
    length = totals(words.ends - words.starts, words.first) / n
    again = np.zeros(len(words.hashes))
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][words.counts > 0]] = 0  # the word before belongs to another document
    shares = [totals(kind, begins) / size for kind in (upper, digit, mark & usual, mark & ~usual, data == 10)]
    return np.stack([*shares, length / 10, totals(again, words.first) / n, np.log1p(n) / 5], axis=1)


def features(texts: pa.Array, metadata: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature ids, values) of each document; statistics and metadata come after the words."""
    for row, data, begins in slices(texts):
        words = split(data, begins)
        extra = _statistics(data, begins, words)
        distinct = np.zeros(len(extra))
        found = []
        for i in range(len(extra)):
            own = distinct_sorted(words.hashes[words.first[i] : words.first[i + 1]] % np.uint64(BUCKETS))
            distinct[i] = len(own) / max(1, words.counts[i])
            found.append(own.astype(np.int64))
        extra = np.column_stack([extra, distinct, metadata[row : row + len(extra)]])
        late = BUCKETS + np.arange(extra.shape[1])
        for own, more in zip(found, extra):
            yield np.concatenate([own, late]), np.concatenate([np.full(len(own), 1 / np.sqrt(max(1, len(own)))), more])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, ids: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scaled = self.factors[ids] * values[:, None]
        total = scaled.sum(0)
        return self.bias + self.weights[ids] @ values + 0.5 * (total @ total - (scaled * scaled).sum()), scaled, total

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(ids, values)[0], -30, 30))))

    @classmethod
    def fit(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> FactorisationMachine:
        """Logistic loss, steps scaled by each weight's past gradients, in a fixed random order."""
        rng = np.random.default_rng(5)
        model = cls(0.0, np.zeros(size), rng.normal(0, 0.01, (size, FACTORS)))
        if not len(rows):
            return model
        share = np.clip(labels.mean(), 0.01, 0.99)
        model.bias = float(np.log(share / (1 - share)))
        past_w, past_f = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
        for _ in range(ROUNDS):
            for i in rng.permutation(len(rows)):
                ids, values = rows[i]
                margin, scaled, total = model.margin(ids, values)
                error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
                step = error * values + 1e-4 * model.weights[ids]
                past_w[ids] += step * step
                model.weights[ids] -= 0.1 * step / np.sqrt(past_w[ids])
                step = error * values[:, None] * (total - scaled) + 1e-4 * model.factors[ids]
                past_f[ids] += step * step
                model.factors[ids] -= 0.05 * step / np.sqrt(past_f[ids])
                model.bias -= 0.01 * error
        return model


def _metadata(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    values = [np.nan_to_num(np.asarray(pc.fill_null(batch[c].cast(pa.float64()), 0.0)), posinf=0, neginf=0) for c in columns]
    return np.stack([np.log1p(np.abs(v)) / 10 for v in values], 1) if values else np.zeros((len(batch), 0))


def _fit(columns: Sequence[str]):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels, ids = [], [], []
        for batch in batches:
            rows += features(batch["text"], _metadata(batch, columns))
            labels.append(np.asarray(batch["label"], float))
            ids.append(np.asarray(batch["doc_id"]))
        order = np.argsort(np.concatenate(ids)) if ids else []
        labels = np.concatenate(labels)[order] if ids else np.zeros(0)
        size = BUCKETS + 9 + len(columns)
        model = FactorisationMachine.fit([rows[i] for i in order], labels, size)
        yield pa.RecordBatch.from_arrays([pa.array([model.bias]), pa.array([model.weights.tobytes()]), pa.array([model.factors.tobytes()])], ["bias", "weights", "factors"])

    return run


def fit_quality(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Learn from labels (doc_id, label), where label is 1 for good and 0 for bad documents.

    At most PER_LABEL documents of each label are used. Without any, the model gives every
    document the score 0.5.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", *metadata)
    sample = labelled_sample(texts, labels.select("doc_id", F.col("label").cast("int")).where("label IN (0, 1)"), "label", PER_LABEL, 2 * PER_LABEL)
    fitted = sample.repartition(1).mapInArrow(_fit(metadata), "bias double, weights binary, factors binary").first()
    if fitted is None:
        return FactorisationMachine.fit([], np.zeros(0), BUCKETS + 9 + len(metadata))
    return FactorisationMachine(fitted["bias"], np.frombuffer(fitted["weights"]), np.frombuffer(fitted["factors"]).reshape(-1, FACTORS))


def _score(model, columns: Sequence[str]):
    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(*f) for f in features(batch["text"], _metadata(batch, columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "quality_score"])

    return run


def score_quality(documents: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = (), columns: Sequence[str] = ()) -> DataFrame:
    """(doc_id, *columns, quality_score) for every document; higher scores are likelier good.

    Null and empty texts are scored by their (empty) structure like any other. Missing or
    non-finite metadata counts as 0. `columns` are passed through, `text` among them if wanted.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.select(*dict.fromkeys(["doc_id", *columns, "text", *metadata]))
    scored = kept.mapInArrow(_score(shared, metadata), kept.withColumn("quality_score", F.lit(0.0)).schema)
    return scored.select(*dict.fromkeys(["doc_id", *columns]), "quality_score")
