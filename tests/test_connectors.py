"""The detail fetcher and the text generator with in-process fakes, failures included."""

from __future__ import annotations

from pyspark.sql import functions as F

from growthlens.operators.generation import generate
from growthlens.operators.shared import saved
from growthlens.sources.store_api import fetch_app_details


def flaky_transport():
    """A made-up store service for the test: odd ids fail, ids divisible by 5 are missing."""

    def call(row):
        app_id = int(row["app_id"])
        if app_id % 2:
            raise ConnectionError("connection reset")
        if app_id % 5 == 0:
            return 404, '{"error":"app not found"}'
        return 200, f'{{"id":{app_id},"name":"App {app_id}"}}'

    return call


def test_fetcher_isolates_failures_and_dedupes(spark):
    ids = spark.range(1, 41).select(F.col("id").alias("app_id")).union(spark.range(1, 11).select(F.col("id").alias("app_id")))
    got = {r.app_id: r for r in fetch_app_details(ids, flaky_transport, partitions=3, max_in_flight=2).collect()}
    assert len(got) == 40
    assert got[3].status is None and "connection reset" in got[3].error
    assert got[10].status == 404 and got[4].status == 200 and got[4].body.endswith('"App 4"}')
    assert all(r.country == "us" for r in got.values())


def picky_model():
    """A made-up model for the test: refuses prompts that mention 'boom', scores the rest."""

    def run(prompts):
        if any("boom" in p for p in prompts):
            raise RuntimeError("model refused")
        return [(f"- answer to {p}", 0.5) for p in prompts]

    return run


def test_generator_fails_per_prompt_and_saves(spark):
    prompts = spark.createDataFrame([(i, f"prompt {i}" + (" boom" if i == 3 else "")) for i in range(12)], "k int, prompt string")
    answers = saved(generate(prompts, picky_model, batch_size=4, partitions=2), "test_generation")
    rows = {r.k: r for r in answers.collect()}
    assert len(rows) == 12
    assert rows[3].completion is None and "model refused" in rows[3].error
    assert rows[2].completion == "- answer to prompt 2" and rows[2].score == 0.5 and rows[2].error is None


def test_category_creatives_blocks(spark, small_dir):
    from growthlens.plans.generation import category_creatives

    rows = category_creatives(spark, small_dir, picky_model).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 3
    stored = category_creatives(spark, small_dir).orderBy("rank").collect()
    assert [r.seo_category for r in stored] == [r.seo_category for r in rows]
    assert all((r.raw_output is None) == (r.block is None) == (r.error is not None) for r in stored)
    for r in rows:
        assert r.block.startswith(f"=== Category: {r.seo_category} ===\n") and r.block.endswith("\n\n")


def test_app_insights_one_record_per_app(spark, small_dir):
    from growthlens.plans.catalog import top_apps
    from growthlens.plans.generation import app_insights

    top = top_apps(spark, small_dir).collect()
    got = app_insights(spark, small_dir).collect()
    assert sorted(r.App for r in got) == sorted({r.App for r in top})
    best = {}
    for r in top:
        best[r.App] = min(best.get(r.App, r.rank), r.rank)
    assert all(r.rank == best[r.App] and len(r.insights) <= 9 for r in got)
