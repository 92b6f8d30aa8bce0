"""A corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, documents, folder of the input tables) and works on all that the stage
before it kept. The first four return the columns of documents; the last one adds token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.decontamination import find_leaks
from growthlens.llm.jaccard_join import similar_groups
from growthlens.llm.passages import repeated_passages, without_passages
from growthlens.llm.quality import fit_quality, score_quality
from growthlens.llm.sentencepiece import encode_pieces
from growthlens.llm.tables import save

QUALITY_FROM = 0.3
PIECES = "piece_bpe_32k.model"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels table, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, labels, ["n_chars"])
    return score_quality(docs, model, ["n_chars"], docs.columns).where(F.col("quality_score") >= QUALITY_FROM).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near duplicates."""
    groups = similar_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Long passages stay only in the first document that has them; documents left empty by that go."""
    cut = without_passages(docs, save(repeated_passages(docs), "passages"))
    changed = F.coalesce(F.length("text") > 0, F.lit(True)) | (F.coalesce("n_chars", F.lit(0)) == 0)
    return cut.where(changed).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(save(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens, decodes) of every document that is left."""
    return encode_pieces(docs, Path(os.environ["TOKENIZER_DIR"], PIECES).read_bytes())


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written once and read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
