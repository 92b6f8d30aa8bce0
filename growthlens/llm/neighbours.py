"""Approximate nearest neighbours by shifted space-filling curves.

Each of several Hilbert curves runs through a random, shifted projection of the vectors. Near
vectors tend to lie near each other on some of the curves. Every curve is cut into cells with about the
same number of vectors, and a query is compared with all vectors of the cells within its reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from growthlens.llm.tables import save

CURVES = (4, 8, 16)  # how many curves may be used; the calibration takes the cheapest number
AXES, BITS = 8, 4
SAMPLE = 20_000  # vectors that place the cells on the curves
TRIALS = 128  # queries whose true neighbours set the reach
RECALL = 0.96  # share of those neighbours that must be within reach
GROUP = 20_000  # vectors, and queries, that are compared in one piece


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points below 2**bits on each axis."""
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(bits - 1, 0, -1):  # undo the turns of each level, coarse to fine
        low = (1 << bit) - 1
        for i in range(axes):
            flip = (x[i] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, axes):  # Gray code across the axes
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | (x[i] >> bit & 1)
    return key


@dataclass
class Curves:
    """The curves, the sample's positions on them, and how far a query reaches, as a share of the rows."""

    longest: float
    projections: np.ndarray
    low: np.ndarray
    cell: np.ndarray
    sample: np.ndarray
    used: int = 1
    reach: float = 1.0
    cells: int = 1  # of each curve
    parts: int = 1  # that the queries of a cell are dealt into

    @classmethod
    def fit(cls, vectors: np.ndarray) -> Curves:
        rng = np.random.default_rng(11)
        longest = float(np.linalg.norm(vectors, axis=1).max(initial=1e-30))
        projections = np.stack([np.linalg.qr(rng.normal(size=(max(AXES, vectors.shape[1] + 1), AXES)))[0][: vectors.shape[1] + 1] for _ in range(max(CURVES))])
        own = cls(longest, projections, np.zeros(0), np.zeros(0), np.zeros(0))
        points = own._project(vectors, False)
        low, high = points.min(1, keepdims=True), points.max(1, keepdims=True)
        reach = np.maximum(high - low, 1e-12)
        own.low = low - reach * rng.uniform(0, 0.5, reach.shape)  # the shift of each curve
        own.cell = 1.5 * reach / (1 << BITS)
        own.sample = np.sort(own.keys(vectors, False), axis=1)
        return own

    def _project(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Largest inner product becomes least distance: candidates get a coordinate that makes them equally long."""
        size = np.linalg.norm(vectors, axis=1, keepdims=True)
        scaled = vectors / (np.maximum(size, 1e-300) if query else self.longest)
        rest = np.zeros_like(size) if query else np.sqrt(np.clip(1 - (size / self.longest) ** 2, 0, None))
        return np.einsum("nd,cda->cna", np.hstack([scaled, rest]), self.projections, optimize=True)

    def keys(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        cells = np.clip((self._project(vectors, query) - self.low) / self.cell, 0, (1 << BITS) - 1)
        return np.stack([hilbert(c, BITS) for c in cells])

    def places(self, vectors: np.ndarray, ids: np.ndarray, query: bool) -> np.ndarray:
        """Where vectors lie on each curve, from 0 to 1; equal keys are spread by id."""
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)).astype(float) / (1 << 53)
        keys = self.keys(vectors, query)
        low = np.stack([np.searchsorted(s, k, "left") for s, k in zip(self.sample, keys)])
        high = np.stack([np.searchsorted(s, k, "right") for s, k in zip(self.sample, keys)])
        return (low + (high - low) * spread) / max(1, self.sample.shape[1])


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, summed in the same order for every row so that equal vectors tie."""
    return (vectors * query).sum(axis=1)


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its k best rows, ties to smaller ids."""
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        rough = np.round(part @ vectors.T, 12)
        for query, row in zip(part, rough):
            cut = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
            near = np.flatnonzero(row >= cut)
            near = near[np.lexsort((ids[near], -row[near]))][:k]
            yield ids[near], scores(vectors[near], query)


def _trial(shared, k: int):
    """The best rows of each batch for the trial queries, and how far away they lie on each curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves, ids, vectors = shared.value
        own = curves.places(vectors, ids, True)
        for batch in batches:
            rows = np.asarray(batch["vec_id"])
            if not len(rows):
                continue
            matrix = _matrix(batch["vector"])
            places, at = curves.places(matrix, rows, False), {int(i): n for n, i in enumerate(rows)}
            for q, (near, score) in enumerate(_best(vectors, matrix, rows, k + 1)):
                away = np.abs(places[:, [at[int(i)] for i in near]] - own[:, q : q + 1]).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), ids[q])), pa.array(near), pa.array(score), pa.array(away.tolist(), pa.list_(pa.float64()))],
                    ["query", "vec_id", "score", "away"],
                )

    return run


def _spread(shared, query: bool):
    """A row for each curve and cell that a vector is in, or that a query reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves = shared.value
        for batch in batches:
            ids = np.asarray(batch["vec_id"])
            if not len(ids):
                continue
            places = curves.places(_matrix(batch["vector"]), ids, query)[: curves.used]
            reach = curves.reach if query else 0.0
            low, high = (np.clip(np.floor((places + r) * curves.cells), 0, curves.cells - 1).astype(np.int64) for r in (-reach, reach))
            part = ids % curves.parts
            for curve in range(curves.used):
                for step in range(int((high[curve] - low[curve]).max()) + 1):
                    keep = np.flatnonzero(low[curve] + step <= high[curve])
                    rows, cell = batch.take(pa.array(keep)), low[curve][keep] + step
                    for p in [part[keep]] if query else range(curves.parts):
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns, pa.array(np.full(len(keep), curve, np.int32)), pa.array(cell), pa.array(np.broadcast_to(p, len(keep)).astype(np.int64))],
                            ["vec_id", "vector", "curve", "cell", "part"],
                        )

    return run


def _search(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = list(_best(_matrix(queries["vector"]), _matrix(rows["vector"]), rows["vec_id"].to_numpy(), k + 1))
        query = np.repeat(queries["vec_id"].to_numpy(), [len(i) for i, _ in found])
        return pa.table({"query": query, "vec_id": np.concatenate([i for i, _ in found]), "score": np.concatenate([s for _, s in found])})

    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each query.

    vectors: (vec_id, embedding), vec_id unique and not null; `is_query` is a SQL condition on
    vec_id. A query is never its own neighbour; ties go to the smaller vec_id; with fewer than k
    other rows all are returned. Vectors that are null, zero, of another length than most, or
    hold null or non-finite values take no part. Equal vectors are searched once, and only the
    k + 1 smallest ids among them can be in a result, so only these are kept as candidates.
    """
    spark = vectors.sparkSession
    kind = "float" if vectors.schema["embedding"].dataType.elementType == FloatType() else "double"
    vector = F.col("embedding").cast(f"array<{kind}>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(sound)
    usual = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == usual["n"]).withColumn("same", F.xxhash64("vector"))
    valid = save(valid, "vectors")
    copies = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    candidates = save(valid.withColumn("_copy", copies).where(F.col("_copy") <= k + 1).select("vec_id", "vector"), "candidates")
    asked = valid.where(is_query)
    members = asked.select("vec_id", "same").join(asked.groupBy("same").agg(F.min("vec_id").alias("query")), "same")
    members = save(members.select("vec_id", "query"), "query_members")
    queries = valid.join(members.select(F.col("query").alias("vec_id")).distinct(), "vec_id").select("vec_id", "vector")

    some = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    curves = Curves.fit(_matrix(some["vector"]))
    trials = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).toArrow()
    _calibrate(curves, candidates, queries.count(), trials, k)
    shared = spark.sparkContext.broadcast(curves)
    schema = f"vec_id long, vector array<{kind}>, curve int, cell long, part long"
    left = queries.mapInArrow(_spread(shared, True), schema).groupBy("curve", "cell", "part")
    right = candidates.mapInArrow(_spread(shared, False), schema).groupBy("curve", "cell", "part")
    found = left.cogroup(right).applyInArrow(_search(k), "query long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query", "vec_id").agg(F.max("score").alias("score")).withColumn("_at", F.row_number().over(best)).where(F.col("_at") <= k + 1)
    answers = members.withColumnRenamed("vec_id", "query_id").join(found, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrate(curves: Curves, candidates: DataFrame, queries: int, trials: pa.Table, k: int) -> None:
    """Set the cheapest number of curves and the reach on them that find RECALL of the trial queries' true neighbours."""
    if not len(trials):
        return
    shared = candidates.sparkSession.sparkContext.broadcast((curves, trials["vec_id"].to_numpy(), _matrix(trials["vector"])))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = candidates.mapInArrow(_trial(shared, k), "query long, vec_id long, score double, away array<double>")
    true = true.where("query != vec_id").withColumn("_at", F.row_number().over(best)).where(F.col("_at") <= k).select("away").toArrow()
    if len(true):
        away = _matrix(true["away"])
        reach = {n: max(float(np.quantile(away[:, :n].min(1), RECALL)), 1e-9) for n in CURVES}
        curves.used = min(CURVES, key=lambda n: n * min(1.0, 2 * reach[n]))
        curves.reach = reach[curves.used]
    # Cells of half a reach, or smaller where they would hold more than GROUP vectors.
    rows = candidates.count()
    curves.cells = int(np.ceil(max(min(2 / curves.reach, rows / k), rows / GROUP)))
    curves.parts = int(np.ceil(queries * min(1.0, 2 * curves.reach + 1 / curves.cells) / GROUP))
