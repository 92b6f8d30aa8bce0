"""The operators applied to whole tables of a data folder, one function per job."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.decontamination import find_leaks
from growthlens.llm.host_rules import apply_host_rules
from growthlens.llm.jaccard_join import similar_groups
from growthlens.llm.language import fit_languages, identify_languages
from growthlens.llm.neighbours import nearest
from growthlens.llm.passages import repeated_passages
from growthlens.llm.quality import fit_quality, score_quality
from growthlens.llm.sentencepiece import encode_pieces
from growthlens.llm.sharding import shard_by_size
from growthlens.llm.token_counts import count_tokens
from growthlens.llm.token_files import token_file_index, write_token_files
from growthlens.session import new_work_dir

SHARDS = 40
END_ID = 2
QUALITY_FROM = 0.3


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, with near-equal bytes in each."""
    return shard_by_size(_documents(spark, data_dir), SHARDS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, through a digest cache of this run."""
    return count_tokens(_documents(spark, data_dir), str(_tokenizer("word_bpe_49k.json")), new_work_dir(spark, "token_counts"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from learning."""
    docs = _documents(spark, data_dir)
    model = fit_languages(docs.where(_fold(4) != 2))
    return identify_languages(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, and where."""
    return find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_pieces(_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model").read_bytes())


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that repeat an earlier document."""
    return repeated_passages(_documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed token-id files of all documents, and what reading them back gives."""
    path = new_work_dir(spark, "token_files")
    write_token_files(_documents(spark, data_dir), path, str(_tokenizer("byte_bpe_50k.json")), END_ID)
    return token_file_index(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out from learning."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(5) != 0)
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")), ["n_chars"])
    score = F.col("quality_score")
    return score_quality(docs, model, ["n_chars"]).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"), (score >= QUALITY_FROM).cast("int").alias("predicted")
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0", 20)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word runs."""
    return similar_groups(_documents(spark, data_dir))


def document_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether its own faults or its host's rule it out."""
    return apply_host_rules(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rejected",
    )
