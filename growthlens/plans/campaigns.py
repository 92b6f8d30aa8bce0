"""Campaign jobs over a data folder holding `workbook_sheets` and `sheet_rows`.

Each job takes (spark, data_dir) and returns a lazy DataFrame; writers in
`growthlens.sources.sinks` persist them. The `*_SQL` constants state the same results in
DuckDB SQL over the same tables and serve as the reference the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.formatting import thousands, title_label
from growthlens.operators import campaigns as ops
from growthlens.operators import workbooks as wb
from growthlens.operators.shared import ranked, top_ranked
from growthlens.plans.sql_fragments import CURRENT_FILES_CTE, DATA_SHEETS_CTE, LAYOUT_CTE, num_sql, with_campaigns
from growthlens.sources.tables import read_table

TOP_OPPORTUNITIES = 10
TOP_RECOMMENDATIONS = 3


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_sheets")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed campaign rows of every current workbook (colliding-header files excluded)."""
    return wb.conform_campaigns(_sheets(spark, data_dir), _rows(spark, data_dir))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed campaign rows with the eight metric columns appended."""
    return ops.add_campaign_metrics(conformed(spark, data_dir))


def campaign_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed campaign table."""
    return conformed(spark, data_dir)


def campaign_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header problems of each current workbook: missing fields, collisions, unused headers."""
    return wb.header_check(_sheets(spark, data_dir))


def campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel, unit-economics and opportunity metrics per campaign row."""
    return scored(spark, data_dir)


def seo_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """SEO totals and means per category."""
    return ops.seo_by_category(scored(spark, data_dir))


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table mean and population deviation of the scored metrics."""
    return ops.metric_summary(scored(spark, data_dir))


def category_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mean, z-score and confidence per scored metric."""
    return ops.category_confidence(scored(spark, data_dir))


def category_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category means beside whole-table means and deviations."""
    return ops.category_vs_global(scored(spark, data_dir))


def category_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested per-category insight records."""
    return ops.category_insights(scored(spark, data_dir))


def _opportunity_order() -> list:
    return [F.col("opportunity_score").desc(), F.col("seo_category").asc()]


def top_seo_opportunities(spark: SparkSession, data_dir: str, k: int = TOP_OPPORTUNITIES) -> DataFrame:
    """The k categories with the largest total opportunity."""
    top = top_ranked(seo_by_category(spark, data_dir), _opportunity_order(), k)
    return top.select("rank", "seo_category", *ops.SEO_COLUMNS)


def top_category_recommendations(spark: SparkSession, data_dir: str, k: int = TOP_RECOMMENDATIONS) -> DataFrame:
    """The k best categories with the confidence of their mean opportunity."""
    top = top_ranked(ops.opportunity_ranking_source(scored(spark, data_dir)), _opportunity_order(), k)
    return top.select("rank", "seo_category", "opportunity_score", "value", "z", "confidence")


def seo_opportunity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category ranked by total opportunity, with how unusual its mean opportunity is."""
    source = ops.opportunity_ranking_source(scored(spark, data_dir))
    return ranked(source, _opportunity_order()).select(
        "rank", "seo_category", "opportunity_score", "value", "z", "confidence"
    )


def workbook_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current export of each workbook name, its export count and whether a late upload arrived."""
    return wb.current_exports(_sheets(spark, data_dir)).select(
        "file_name", "file_id", "exported_at", "uploaded_at", "exports", "late"
    )


def campaign_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every workbook's data sheet as header-labelled cells."""
    return wb.workbook_cells(_sheets(spark, data_dir), _rows(spark, data_dir))


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table funnel totals, spend and revenue."""
    return ops.funnel_totals(conformed(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel as six ordered stage rows."""
    return ops.funnel_stages(funnel_totals(spark, data_dir))


def funnel_totals_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel totals with display labels and thousands separators."""
    totals = funnel_totals(spark, data_dir)
    entries = F.array(
        *[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in ops.FUNNEL_TOTAL_COLUMNS]
    )
    return totals.select(F.inline(entries)).select(
        "metric", title_label("metric").alias("label"), "value", thousands("value").alias("display")
    )


def seo_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, position and search volume of each campaign row."""
    return conformed(spark, data_dir).select(
        "file_id", "row_no", "seo_category", "avg_position", "monthly_search_volume"
    )


def search_volume_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total search volume per category, ranked largest first."""
    totals = (
        conformed(spark, data_dir)
        .where(F.col("seo_category").isNotNull())
        .groupBy("seo_category")
        .agg(F.coalesce(F.sum("monthly_search_volume"), F.lit(0.0)).alias("monthly_search_volume"))
    )
    order = [F.col("monthly_search_volume").desc(), F.col("seo_category").asc()]
    return ranked(totals, order).select("seo_category", "monthly_search_volume", "rank")


def funnel_totals_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel totals per traffic channel (NULL channel is its own group)."""
    totals = ops.funnel_totals(conformed(spark, data_dir), by=("channel",))
    return totals.select("channel", F.col("rows").cast("bigint"), *ops.FUNNEL_TOTAL_COLUMNS)


def channel_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on spend and acquisition cost per traffic channel."""
    return ops.channel_unit_economics(scored(spark, data_dir)).select(
        "channel", "spend_usd", "revenue_usd", "installs", "conversions", "roas", "cac_usd", "ltv_per_install"
    )


def seo_by_category_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """SEO aggregates per traffic channel and category."""
    return ops.seo_by_category(scored(spark, data_dir), extra_keys=("channel",)).select(
        "channel", "seo_category", *ops.SEO_COLUMNS
    )


def campaign_rates_with_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent-aware conversion rates and the opportunity score they give."""
    rows = wb.conform_campaigns(_sheets(spark, data_dir), _rows(spark, data_dir), raw_cells=("conversion_rate",))
    return ops.percent_rates(rows)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_CONFORMED_COLS = ", ".join(wb.CONFORMED_COLUMNS)
_METRIC_COLS = ", ".join(ops.METRIC_COLUMNS)

CAMPAIGN_CONFORM_SQL = with_campaigns(f"SELECT {_CONFORMED_COLS} FROM conformed")

CAMPAIGN_METRICS_SQL = with_campaigns(f"SELECT {_CONFORMED_COLS}, {_METRIC_COLS} FROM metrics")

_SEO_AGG_SQL = """coalesce(sum(monthly_search_volume), 0.0) AS monthly_search_volume,
  avg(avg_position) AS avg_position, avg(conversion_rate) AS conversion_rate,
  coalesce(sum(opportunity_score), 0.0) AS opportunity_score,
  coalesce(sum(spend_usd), 0.0) AS spend_usd, coalesce(sum(revenue_usd), 0.0) AS revenue_usd"""

SEO_BY_CATEGORY_SQL = with_campaigns(
    f"SELECT seo_category, {_SEO_AGG_SQL} FROM metrics WHERE seo_category IS NOT NULL GROUP BY seo_category"
)

SEO_BY_CATEGORY_AND_CHANNEL_SQL = with_campaigns(
    f"SELECT channel, seo_category, {_SEO_AGG_SQL} FROM metrics WHERE seo_category IS NOT NULL "
    "GROUP BY channel, seo_category"
)

METRIC_SUMMARY_SQL = with_campaigns(
    "\nUNION ALL\n".join(
        f"SELECT '{m}' AS metric, avg({m}) AS mean, stddev_pop({m}) AS std, count({m}) AS n FROM metrics"
        for m in ops.SCORED_METRICS
    )
)

_LONG_SQL = "\n  UNION ALL ".join(
    f"SELECT seo_category, '{m}' AS metric, {m} AS v FROM metrics" for m in ops.SCORED_METRICS
)

_SCORES_SQL = f""", long AS (
  {_LONG_SQL}),
gstats AS (
  SELECT metric, avg(v) AS m, stddev_pop(v) AS sd, count(v) AS n, min(v) = max(v) AS flat
  FROM long GROUP BY metric),
cat AS (
  SELECT seo_category, metric, avg(v) AS mean, count(v) AS cn
  FROM long WHERE seo_category IS NOT NULL GROUP BY seo_category, metric),
scores AS (
  SELECT cat.seo_category, cat.metric, cat.mean, cat.cn, gstats.m, gstats.sd,
    CASE WHEN gstats.n > 1 THEN cat.mean END AS value,
    CASE WHEN gstats.n > 1 THEN (cat.mean - gstats.m) / NULLIF(CASE WHEN gstats.flat THEN 1.0 ELSE gstats.sd END, 0) END AS z
  FROM cat JOIN gstats ON cat.metric = gstats.metric),
conf AS (
  SELECT *, CASE WHEN z IS NULL THEN 0.5 ELSE round_even(0.5 + least(abs(z), 6.0) / 6.0 * 0.49, 2) END AS confidence
  FROM scores)"""


def _with_scores(select: str, more_ctes: str = "") -> str:
    return with_campaigns(select, _SCORES_SQL + more_ctes)


CATEGORY_CONFIDENCE_SQL = _with_scores("SELECT seo_category, metric, value, z, confidence FROM conf")

CATEGORY_VS_GLOBAL_SQL = _with_scores(
    "SELECT seo_category, metric, mean AS category_mean, cn AS category_n, m AS global_mean, sd AS global_std "
    "FROM conf"
)

_RANKING_SQL = f""", seo AS (
  SELECT seo_category, {_SEO_AGG_SQL} FROM metrics WHERE seo_category IS NOT NULL GROUP BY seo_category),
ranking AS (
  SELECT row_number() OVER (ORDER BY seo.opportunity_score DESC, seo.seo_category) AS rank, seo.*,
    conf.value, conf.z, conf.confidence
  FROM seo JOIN conf ON conf.seo_category = seo.seo_category AND conf.metric = 'opportunity_score')"""

SEO_OPPORTUNITY_RANKING_SQL = _with_scores(
    "SELECT rank, seo_category, opportunity_score, value, z, confidence FROM ranking", _RANKING_SQL
)

TOP_SEO_OPPORTUNITIES_SQL = _with_scores(
    "SELECT rank, seo_category, monthly_search_volume, avg_position, conversion_rate, opportunity_score, "
    f"spend_usd, revenue_usd FROM ranking WHERE rank <= {TOP_OPPORTUNITIES}",
    _RANKING_SQL,
)

TOP_CATEGORY_RECOMMENDATIONS_SQL = _with_scores(
    "SELECT rank, seo_category, opportunity_score, value, z, confidence FROM ranking "
    f"WHERE rank <= {TOP_RECOMMENDATIONS}",
    _RANKING_SQL,
)

_FUNNEL_SUMS_SQL = ", ".join(f"coalesce(sum({c}), 0.0) AS {c}" for c in ops.FUNNEL_TOTAL_COLUMNS)

FUNNEL_TOTALS_SQL = with_campaigns(f"SELECT {_FUNNEL_SUMS_SQL} FROM conformed")

FUNNEL_STAGES_SQL = with_campaigns(
    "\nUNION ALL\n".join(
        f"SELECT {i} AS stage_no, '{label}' AS stage, (SELECT coalesce(sum({c}), 0.0) FROM conformed) AS value"
        for i, (c, label) in enumerate(ops.FUNNEL_STAGES, start=1)
    )
)

FUNNEL_TOTALS_DISPLAY_SQL = with_campaigns(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS metric, '{c.replace('_', ' ').title()}' AS label, v AS value, "
        "format('{:,.0f}', v) AS display "
        f"FROM (SELECT coalesce(sum({c}), 0.0) AS v FROM conformed)"
        for c in ops.FUNNEL_TOTAL_COLUMNS
    )
)

SEO_VIEW_SQL = with_campaigns(
    "SELECT file_id, row_no, seo_category, avg_position, monthly_search_volume FROM conformed"
)

SEARCH_VOLUME_BY_CATEGORY_SQL = with_campaigns(
    "SELECT seo_category, v AS monthly_search_volume, "
    "row_number() OVER (ORDER BY v DESC, seo_category) AS rank FROM ("
    "SELECT seo_category, coalesce(sum(monthly_search_volume), 0.0) AS v FROM conformed "
    "WHERE seo_category IS NOT NULL GROUP BY seo_category)"
)

FUNNEL_TOTALS_BY_CHANNEL_SQL = with_campaigns(
    f"SELECT channel, count(*) AS rows, {_FUNNEL_SUMS_SQL} FROM conformed GROUP BY channel"
)

CHANNEL_UNIT_ECONOMICS_SQL = with_campaigns(
    "SELECT channel, spend_usd, revenue_usd, installs, conversions, revenue_usd / NULLIF(spend_usd, 0) AS roas, "
    "spend_usd / NULLIF(conversions, 0) AS cac_usd, revenue_usd / NULLIF(installs, 0) AS ltv_per_install FROM ("
    "SELECT channel, coalesce(sum(spend_usd), 0.0) AS spend_usd, coalesce(sum(revenue_usd), 0.0) AS revenue_usd, "
    "coalesce(sum(installs), 0.0) AS installs, coalesce(sum(conversions_for_cac), 0.0) AS conversions "
    "FROM metrics GROUP BY channel)"
)

_PCT_SQL = (
    "(CASE WHEN contains(conversion_rate_cell, '%') THEN "
    + num_sql("trim(conversion_rate_cell, '%')")
    + " / 100.0 ELSE "
    + num_sql("conversion_rate_cell")
    + " END)"
)

CAMPAIGN_RATES_WITH_PERCENT_SQL = with_campaigns(
    f"SELECT file_id, row_no, {_PCT_SQL} AS conversion_rate_pct, "
    f"(monthly_search_volume * coalesce({_PCT_SQL}, 0.0)) / NULLIF(coalesce(avg_position + 1.0, 1.0), 0) "
    "AS opportunity_score_pct FROM conformed"
)

WORKBOOK_CURRENT_VERSIONS_SQL = f"""WITH {CURRENT_FILES_CTE}
SELECT c.file_name, c.file_id, c.exported_at, c.uploaded_at, c.n_exports AS exports,
  EXISTS (SELECT 1 FROM files o WHERE o.file_name = c.file_name
          AND o.exported_at < c.exported_at AND o.uploaded_at > c.uploaded_at) AS late
FROM ranked_files c WHERE c.rn = 1"""

_EXPECTED = sorted(f.name for f in wb.CAMPAIGN_FIELDS if f.expected)
_ALIAS_ROWS = ", ".join(
    f"('{a}', '{f.name}', {i})" for f in wb.CAMPAIGN_FIELDS for i, a in enumerate(f.aliases)
)

CAMPAIGN_HEADER_CHECK_SQL = f"""WITH {CURRENT_FILES_CTE}, {DATA_SHEETS_CTE}, {LAYOUT_CTE},
aliases(alias, field, rk) AS (VALUES {_ALIAS_ROWS}),
expected(field) AS (VALUES {", ".join(f"('{n}')" for n in _EXPECTED)}),
headers AS (
  SELECT l.file_id, h.pos, h.name FROM layout l,
    LATERAL (SELECT generate_subscripts(l.norm, 1) AS pos, unnest(l.norm) AS name) h),
found AS (
  SELECT h.file_id, a.field, min(a.rk) AS best FROM headers h JOIN aliases a ON a.alias = h.name
  GROUP BY h.file_id, a.field),
unknown AS (
  SELECT h.file_id, list(h.name ORDER BY h.pos) AS names FROM headers h
  LEFT JOIN aliases a ON a.alias = h.name
  LEFT JOIN found f ON f.file_id = h.file_id AND f.field = a.field
  WHERE a.alias IS NULL OR a.rk > f.best GROUP BY h.file_id),
missing AS (
  SELECT l.file_id, list(e.field ORDER BY e.field) FILTER (WHERE f.field IS NULL) AS names
  FROM layout l CROSS JOIN expected e LEFT JOIN found f ON f.file_id = l.file_id AND f.field = e.field
  GROUP BY l.file_id)
SELECT l.file_name, l.file_id, l.sheet_name, coalesce(m.names, []) AS missing, l.collision,
  coalesce(u.names, []) AS unknown
FROM layout l LEFT JOIN missing m ON m.file_id = l.file_id LEFT JOIN unknown u ON u.file_id = l.file_id"""

CAMPAIGN_WORKBOOK_INGEST_SQL = f"""WITH {DATA_SHEETS_CTE}
SELECT r.file_id, r.row_no, h.pos - 1 AS col_pos, h.header, r.cells[h.pos] AS value
FROM sheet_rows r JOIN data_sheets d ON r.file_id = d.file_id AND r.sheet_name = d.sheet_name,
  LATERAL (SELECT generate_subscripts(d.headers, 1) AS pos, unnest(d.headers) AS header) h"""
