"""Category confidence on small campaign tables built here, checked by hand-computed values."""

from __future__ import annotations

import math

from growthlens.operators.campaigns import SCORED_METRICS, category_confidence, category_vs_global, metric_summary


def _metrics(spark, rows):
    """Scored campaign rows with only opportunity_score set; other measures are NULL."""
    extra = ("monthly_search_volume", "avg_position", "conversion_rate", "spend_usd", "revenue_usd")
    cols = [*SCORED_METRICS, *extra]
    full = [(c, v, *([None] * (len(cols) - 1))) for c, v in rows]
    return spark.createDataFrame(full, "seo_category string, " + ", ".join(f"{m} double" for m in cols))


def test_two_categories_give_symmetric_z(spark):
    df = _metrics(spark, [("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 7.0), (None, None)])
    got = {(r.seo_category, r.metric): r for r in category_confidence(df).collect()}
    a, b = got[("a", "opportunity_score")], got[("b", "opportunity_score")]
    assert math.isclose(a.z, -0.894427191, rel_tol=1e-8) and math.isclose(b.z, 0.894427191, rel_tol=1e-8)
    assert a.confidence == 0.57 and b.confidence == 0.57
    # A metric with no values at all gives NULL value and z and confidence 0.5.
    roas = got[("a", "roas")]
    assert roas.value is None and roas.z is None and roas.confidence == 0.5


def test_constant_metric_and_single_value(spark):
    flat = _metrics(spark, [("a", 0.1), ("a", 0.1), ("b", 0.1)])
    rows = {r.seo_category: r for r in category_confidence(flat).where("metric = 'opportunity_score'").collect()}
    assert abs(rows["a"].z) < 1e-12 and rows["a"].confidence == 0.5
    single = _metrics(spark, [("a", 4.0), ("b", None)])
    rows = {r.seo_category: r for r in category_confidence(single).where("metric = 'opportunity_score'").collect()}
    assert rows["a"].value is None and rows["a"].z is None and rows["a"].confidence == 0.5


def test_summary_includes_rows_without_category(spark):
    df = _metrics(spark, [("a", 1.0), (None, 3.0)])
    s = {r.metric: r for r in metric_summary(df).collect()}["opportunity_score"]
    assert s.n == 2 and s.mean == 2.0 and s.std == 1.0
    g = category_vs_global(df).where("metric = 'opportunity_score'").first()
    assert g.category_mean == 1.0 and g.category_n == 1 and g.global_mean == 2.0 and g.global_std == 1.0


def test_confidence_stays_in_range_on_the_tables(spark, small_dir, odd_dir):
    from growthlens.plans import campaigns

    for data_dir in (small_dir, odd_dir):
        rows = campaigns.category_confidence(spark, data_dir).collect()
        assert rows and all(0.5 <= r.confidence <= 0.99 for r in rows)
