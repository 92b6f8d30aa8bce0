"""Physical plan shapes: native expressions only, no shuffle where rows are only projected."""

from __future__ import annotations

import pytest

from growthlens.plans import campaigns, catalog, documents


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE_JOBS = [
    (campaigns, "campaign_metrics"),
    (campaigns, "seo_by_category"),
    (campaigns, "funnel_totals"),
    (catalog, "play_listings_ingest"),
    (catalog, "play_listings_clean"),
    (catalog, "listing_value_parsing"),
    (catalog, "appstore_clean"),
    (catalog, "unified_catalog"),
    (documents, "app_bullets"),
    (documents, "parse_creatives_labelled"),
    (documents, "normalize_insights"),
]


@pytest.mark.parametrize("mod,job", NATIVE_JOBS, ids=[j for _, j in NATIVE_JOBS])
def test_no_python_evaluation(spark, small_dir, mod, job):
    plan = _plan(getattr(mod, job)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{job} evaluates Python ({node})"


@pytest.mark.parametrize(
    "job", [catalog.play_listings_ingest, catalog.listing_value_parsing, documents.app_bullets, documents.creative_blocks]
)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in _plan(job(spark, small_dir))


def test_conform_broadcasts_layout_and_reads_only_needed_columns(spark, small_dir):
    plan = _plan(campaigns.campaign_metrics(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    # The large side (sheet rows) is never shuffled: the only exchanges are on the small
    # workbook side and the broadcast itself.
    rows_scan = [line for line in plan.splitlines() if "sheet_rows.parquet" in line]
    assert rows_scan and all("cells" in line for line in rows_scan)
    assert "hashpartitioning(file_id#" not in plan.split("BroadcastHashJoin")[0]


def test_filters_reach_the_scan(spark, small_dir):
    df = catalog.play_listings_ingest(spark, small_dir).where("row_id > 5")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_id), GreaterThan(row_id,5)]" in plan
