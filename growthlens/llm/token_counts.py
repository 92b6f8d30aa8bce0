"""Token counts of texts through a stored cache of digests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.pieces import SpanEncoder, flattened, totals
from growthlens.llm.tables import KeyFilter, save
from growthlens.llm.words import slices, split

_CACHE = "tokenizer long, high long, low long, n_tokens long"
_ENCODERS: dict[int, SpanEncoder] = {}


def digests(text: Column) -> list[Column]:
    """A 128-bit content key of a text as two numbers; null and empty texts are the same content."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")]


def word_encoder(version: int, model: str) -> SpanEncoder:
    """This worker's encoder for a tokenizer file's content."""
    if version not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _ENCODERS[version] = SpanEncoder(
            lambda texts: flattened([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        )
    return _ENCODERS[version]


def _encode(version: int, model, wanted: KeyFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(version, model.value)
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            keep = np.flatnonzero(wanted.may_have(ids))
            counts = [np.zeros(0, np.int64)]
            for _, data, begins in slices(batch["text"].take(pa.array(keep)), 1 << 20):
                words = split(data, begins, fold_case=False)
                counts.append(totals(encoder.sizes(encoder.entries(data, words.starts, words.ends)), words.first))
            yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(np.concatenate(counts))], ["doc_id", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer_file: str, cache_path: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document.

    Counts are stored under `cache_path` by content digest and tokenizer digest. Only contents
    that the cache lacks are encoded, each once, and then appended to it; a later call finds
    them there. `tokenizer_file` is a tokenizer whose tokens never span white space, so a text has
    as many tokens as its words together. No special tokens are added. A null or empty text has
    0 bytes and 0 tokens. doc_id must be unique and not null; other columns are ignored.
    """
    spark = documents.sparkSession
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    version = int(np.uint64(xxhash.xxh64_intdigest(model.encode())).view(np.int64))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        cache = spark.read.schema(_CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
        return cache.groupBy("high", "low").agg(F.max("n_tokens").alias("n_tokens"))  # appended twice by a repeated run

    contents = texts.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), *digests(F.col("text")))
    contents = save(contents, "text_digests")
    missing = contents.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id")).join(stored(), ["high", "low"], "left_anti")
    missing = save(missing, "missing_digests")
    encoded = texts.mapInArrow(_encode(version, spark.sparkContext.broadcast(model), KeyFilter(missing, "doc_id")), "doc_id long, n_tokens long")
    fresh = missing.join(encoded, "doc_id").select(F.lit(version).alias("tokenizer"), "high", "low", "n_tokens")
    fresh.write.mode("append").parquet(cache_path)
    counted = contents.join(stored(), ["high", "low"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
