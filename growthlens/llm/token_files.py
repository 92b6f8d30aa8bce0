"""Token-id files: canonical Huffman blocks in ascending document order, and their reader.

A file is a Parquet container of independent blocks. A block holds whole documents: their ids
and lengths, the bit stream of their token ids and the bit offsets of its checkpoints. The code
lengths, from which the canonical code follows, are a small table beside the blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.huffman import Code, code_lengths
from growthlens.llm.pieces import SpanEncoder, cuts_before_spaces, flattened
from growthlens.llm.tables import save
from growthlens.llm.words import slices

BLOCK_BYTES = 1 << 18  # of text in a block; a longer document has a block of its own
_RAW = "first_doc long, docs binary, sizes binary, n_tokens long, ids binary"
_BLOCKS = "first_doc long, docs binary, sizes binary, n_tokens long, stream binary, steps binary"
_ENCODERS: dict[int, SpanEncoder] = {}


def _joint(tokenizer):
    """Encodes many spans as one text; the bytes behind each token show where a span ends.

    Only spans that begin with a space and a letter or digit are joined, since a byte-level
    tokenizer always cuts there. If some token reaches over a span's end, each is encoded alone.
    """
    added = {i: len(token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()}
    width = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = added.get(i, len(token))  # a character of the vocabulary stands for a byte

    def alone(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flattened([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def together(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not texts:
            return alone(texts)
        ids = np.array(tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids, np.int32)
        ends, reached = np.cumsum([len(t.encode()) for t in texts]), np.cumsum(width[ids])
        last = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or (reached[last] != ends).any():
            return alone(texts)
        return ids, np.diff(last, prepend=-1)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joins = np.array([t[:1] == " " and t[1:2].isalnum() for t in texts])
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        cut = int(joins.sum())
        parts = together([texts[i] for i in order[:cut]]), alone([texts[i] for i in order[cut:]])
        ids, sizes = (np.concatenate(p) for p in zip(*parts))
        place = np.argsort(order)
        starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
        return ids[np.arange(len(ids)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)], sizes

    return encode


def _encoder(model: str) -> SpanEncoder:
    key = hash(model)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _ENCODERS[key] = SpanEncoder(_joint(tokenizer))
    return _ENCODERS[key]


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "int": pa.int32()}
    fields = [(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), fields)], [n for n, _ in fields])


def _to_blocks(model, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            docs = np.asarray(batch["doc_id"])
            for row, data, begins in slices(batch["text"], BLOCK_BYTES):
                starts, first = cuts_before_spaces(data, begins, after_space=False)
                entries = encoder.entries(data, starts, np.append(starts[1:], len(data)))
                ids = encoder.joined(entries)
                ends = np.concatenate([[0], np.cumsum(encoder.sizes(entries))])[first]
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                sizes = np.diff(ends) + 1
                own = docs[row : row + len(sizes)]
                small = ids.astype("<u2") if ids.max() < 1 << 16 else ids
                yield _batch(_RAW, [(int(own[0]), own.astype("<i8").tobytes(), sizes.astype("<i8").tobytes(), len(ids), small.tobytes())])

    return run


def _ids(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4").astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for raw, n in zip(batch["ids"], batch["n_tokens"].to_pylist()):
            counts = np.bincount(_ids(raw.as_py(), n), minlength=len(total))
            counts[: len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])


def _compress(code):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                first, docs, sizes, n, ids = (c[r].as_py() for c in batch.columns)
                yield _batch(_BLOCKS, [(first, docs, sizes, n, *code.value.encode(_ids(ids, n)))])

    return run


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, add `end_id` to each document, and write the files to `path`.

    Documents stand in ascending doc_id order. A null or empty text has the end id alone. The
    tokenizer must cut texts before a single space, as byte-level BPE does. doc_id must be unique
    and not null; other columns are ignored. An empty table gives files without blocks.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    raw = save(ordered.mapInArrow(_to_blocks(model, end_id), _RAW), "token_ids")
    counts = raw.select("n_tokens", "ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    tokens = counts["token"].to_numpy()
    seen = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
    seen[tokens] = counts["n"].to_numpy()
    lengths = code_lengths(seen)
    spark.createDataFrame([(lengths.astype("u1").tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(Code(lengths))
    coded = raw.mapInArrow(_compress(code), _BLOCKS)
    coded.repartitionByRange("first_doc").sortWithinPartitions("first_doc").write.option("compression", "none").parquet(f"{path}/blocks")


def _expand(code, per_block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                docs, sizes, n, stream, steps, start = (batch[c][r].as_py() for c in ("docs", "sizes", "n_tokens", "stream", "steps", "start"))
                ids = code.value.decode(stream, steps, n)
                yield per_block(np.frombuffer(docs, "<i8"), np.frombuffer(sizes, "<i8"), ids, start)

    return run


def _digest(docs: np.ndarray, sizes: np.ndarray, ids: np.ndarray, start: int) -> pa.RecordBatch:
    ends, raw = np.cumsum(sizes), ids.astype("<u4").tobytes()
    sums = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())]
    columns = [docs, start + ends - sizes, sizes, np.array(sums, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def _tokens(docs: np.ndarray, sizes: np.ndarray, ids: np.ndarray, start: int) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids, pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(start + np.cumsum(sizes) - sizes), lists], ["doc_id", "start", "token_ids"])


def _read(spark: SparkSession, path: str, per_block, schema: str) -> DataFrame:
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    lengths = spark.read.schema("lengths binary").parquet(f"{path}/code").first()["lengths"]
    code = spark.sparkContext.broadcast(Code(np.frombuffer(lengths, "u1").astype(np.int64)))
    # Where each block starts: totals of the files, then of the blocks inside each file.
    index = blocks.select("first_doc", "n_tokens", F.col("_metadata.file_name").alias("file"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.min("first_doc").alias("low"), F.sum("n_tokens").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(before.orderBy("low")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("file").orderBy("first_doc")), F.lit(0))
    starts = index.withColumn("inside", inside).join(files, "file").select("first_doc", (F.col("base") + F.col("inside")).alias("start"))
    return blocks.join(starts, "first_doc").mapInArrow(_expand(code, per_block), schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document; start counts the ids of all documents before it."""
    return _read(spark, path, _tokens, "doc_id long, start long, token_ids array<int>")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32), with the CRC-32 of the ids as little-endian 32-bit numbers."""
    return _read(spark, path, _digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
