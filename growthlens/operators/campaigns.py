"""Campaign funnel, unit economics, SEO opportunity and z-score confidence.

All row-level metrics are one projection over the conformed table (no shuffle). Category
statistics and whole-table statistics come out of a single `rollup` pass: Spark expands
each row into its category group and the grand-total group before the partial
aggregation, so both levels are computed from one scan, and a category holding a third
of all rows is pre-aggregated on every map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.numeric import percent_rate, safe_div
from growthlens.session import shared_root

# The five row-level metrics that carry a z-score confidence, in report order.
SCORED_METRICS: tuple[str, ...] = ("opportunity_score", "roas", "cac_usd", "ltv_per_install", "repeat_rate")

# Funnel stages in order, with their display names.
FUNNEL_STAGES: tuple[tuple[str, str], ...] = (
    ("impressions", "Impressions"),
    ("clicks", "Clicks"),
    ("installs", "Installs"),
    ("signups", "Signups"),
    ("first_purchase", "First Purchase"),
    ("repeat_purchase", "Repeat Purchase"),
)
FUNNEL_TOTAL_COLUMNS: tuple[str, ...] = tuple(c for c, _ in FUNNEL_STAGES) + ("spend_usd", "revenue_usd")

# Confidence heuristic: 0.5 at z = 0, rising linearly to 0.99 at |z| = 6.
CONFIDENCE_FLOOR = 0.5
CONFIDENCE_SPAN = 0.49
Z_CAP = 6.0

METRIC_COLUMNS: tuple[str, ...] = (
    "ctr",
    "cvr_click_to_install",
    "conversions_for_cac",
    "cac_usd",
    "roas",
    "ltv_per_install",
    "repeat_rate",
    "opportunity_score",
)

SEO_COLUMNS: tuple[str, ...] = (
    "monthly_search_volume",
    "avg_position",
    "conversion_rate",
    "opportunity_score",
    "spend_usd",
    "revenue_usd",
)


def opportunity_score(volume: Column, rate: Column, position: Column) -> Column:
    """Search volume x conversion rate / (position + 1).

    A missing rate counts as 0, a missing position as divisor 1; a missing volume or a
    position of -1 gives NULL.
    """
    divisor = F.coalesce(position + 1.0, F.lit(1.0))
    return safe_div(volume * F.coalesce(rate, F.lit(0.0)), divisor)


def add_campaign_metrics(conformed: DataFrame) -> DataFrame:
    """Append the eight funnel, unit-economics and SEO columns to conformed campaign rows."""
    conversions = F.when(F.col("first_purchase") > 0, F.col("first_purchase")).otherwise(F.col("installs"))
    return conformed.withColumns(
        {
            "ctr": safe_div("clicks", "impressions"),
            "cvr_click_to_install": safe_div("installs", "clicks"),
            "conversions_for_cac": conversions,
        }
    ).withColumns(
        {
            "cac_usd": safe_div("spend_usd", "conversions_for_cac"),
            "roas": safe_div("revenue_usd", "spend_usd"),
            "ltv_per_install": safe_div("revenue_usd", "installs"),
            "repeat_rate": safe_div("repeat_purchase", "first_purchase"),
            "opportunity_score": opportunity_score(
                F.col("monthly_search_volume"), F.col("conversion_rate"), F.col("avg_position")
            ),
        }
    )


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).alias(c)


def seo_aggregates() -> list[Column]:
    """Sums of volume, opportunity, spend and revenue (0 when empty); means of position and rate."""
    return [
        _sum0("monthly_search_volume"),
        F.avg("avg_position").alias("avg_position"),
        F.avg("conversion_rate").alias("conversion_rate"),
        _sum0("opportunity_score"),
        _sum0("spend_usd"),
        _sum0("revenue_usd"),
    ]


def seo_by_category(metrics: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """SEO aggregates per exact category text (optionally also per extra keys).

    Rows without a category belong to no group.
    """
    keys = [*extra_keys, "seo_category"]
    return metrics.where(F.col("seo_category").isNotNull()).groupBy(*keys).agg(*seo_aggregates())


def _metric_stats(m: str) -> list[Column]:
    return [
        F.count(m).alias(f"{m}__n"),
        F.avg(m).alias(f"{m}__mean"),
        F.stddev_pop(m).alias(f"{m}__std"),
        (F.min(m) == F.max(m)).alias(f"{m}__flat"),
    ]


def category_rollup(metrics: DataFrame) -> DataFrame:
    """One pass: SEO aggregates and metric statistics per category and for the whole table.

    The grand total (`_total` = 1) covers every row, including rows with no category.
    """
    aggs = seo_aggregates() + [c for m in SCORED_METRICS for c in _metric_stats(m)]
    inputs = list(dict.fromkeys([*SEO_COLUMNS, *SCORED_METRICS]))
    return (
        metrics.select("seo_category", *inputs)
        .rollup("seo_category")
        .agg(*aggs, F.grouping_id().alias("_total"))
    )


def _global_stats(rollup: DataFrame) -> Column:
    """The whole-table statistics as one struct, evaluated once as a scalar subquery."""
    fields = [F.col(f"{m}__{s}").alias(f"{m}__{s}") for m in SCORED_METRICS for s in ("n", "mean", "std", "flat")]
    # Picking the grand-total row with an aggregate (rather than a filter on the grouping id,
    # which the optimizer would push below the rollup) keeps the subquery on the same
    # shuffle as the main query, so the campaign rows are read and aggregated only once.
    return rollup.select(F.max_by(F.struct(*fields), F.col("_total"))).scalar()


def z_confidence(z: Column) -> Column:
    """0.5 + min(6, |z|) / 6 x 0.49, two decimals, halves to even; NULL z gives 0.5."""
    # least() skips NULLs, so a missing z is replaced by 0 before capping.
    capped = F.least(F.abs(F.coalesce(z, F.lit(0.0))), F.lit(Z_CAP))
    return F.bround(CONFIDENCE_FLOOR + capped / Z_CAP * CONFIDENCE_SPAN, 2)


def _confidence(mean: Column, g: Column, m: str) -> Column:
    """(value, z, confidence) of a category's mean of metric m, given the statistics g of all rows."""
    informative = g[f"{m}__n"] > 1
    value = F.when(informative, mean)
    sd = F.when(g[f"{m}__flat"], F.lit(1.0)).otherwise(g[f"{m}__std"])
    z = F.when(informative, safe_div(value - g[f"{m}__mean"], sd))
    return F.struct(value.alias("value"), z.alias("z"), z_confidence(z).alias("confidence"))


def category_scores(metrics: DataFrame) -> DataFrame:
    """Per category: the SEO aggregates plus one (value, z, confidence) struct per scored metric.

    Also carries each metric's category mean and count and the global mean and deviation,
    which the long-format views below select from. The whole-table statistics are attached
    once as a struct column, so the scalar subquery that computes them appears (and runs)
    exactly once in the plan.
    """
    # The rollup is one row per category plus the grand total. Saving it to the shared
    # checkpoint folder lets the total's subquery and the category rows read that small
    # result instead of each re-running the scan and aggregation of all campaign rows.
    shared_root(metrics.sparkSession)
    rollup = category_rollup(metrics).checkpoint(eager=True)
    cats = rollup.where((F.col("_total") == 0) & F.col("seo_category").isNotNull())
    with_global = cats.withColumn("_g", _global_stats(rollup))
    g = F.col("_g")
    extra = {}
    for m in SCORED_METRICS:
        extra[f"{m}__score"] = _confidence(F.col(f"{m}__mean"), g, m)
        extra[f"{m}__gmean"] = g[f"{m}__mean"]
        extra[f"{m}__gstd"] = g[f"{m}__std"]
    return with_global.withColumns(extra).drop("_g")


def _long(scores: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per (category, scored metric) with the given per-metric fields."""
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}__{src}").alias(dst) for dst, src in fields.items()])
            for m in SCORED_METRICS
        ]
    )
    return scores.select("seo_category", F.inline(entries))


def category_confidence(metrics: DataFrame) -> DataFrame:
    """Per category and scored metric: category mean, z-score against the table, confidence."""
    long = _long(category_scores(metrics), {"s": "score"})
    return long.select("seo_category", "metric", "s.value", "s.z", "s.confidence")


def category_vs_global(metrics: DataFrame) -> DataFrame:
    """Per category and scored metric: its mean and count beside the whole table's mean and deviation."""
    long = _long(category_scores(metrics), {"category_mean": "mean", "category_n": "n", "global_mean": "gmean", "global_std": "gstd"})
    return long.select(
        "seo_category", "metric", "category_mean", F.col("category_n").cast("bigint"), "global_mean", "global_std"
    )


def metric_summary(metrics: DataFrame) -> DataFrame:
    """Mean, population deviation and count of each scored metric over the whole table."""
    row = metrics.agg(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    F.avg(m).alias("mean"),
                    F.stddev_pop(m).alias("std"),
                    F.count(m).cast("bigint").alias("n"),
                )
                for m in SCORED_METRICS
            ]
        ).alias("rows")
    )
    return row.select(F.inline("rows"))


def category_insights(metrics: DataFrame) -> DataFrame:
    """Nested insight record per category: SEO totals and per-metric confidence."""
    scores = category_scores(metrics)
    metrics_struct = F.struct(
        F.col("monthly_search_volume"),
        F.col("avg_position"),
        F.col("conversion_rate"),
        F.col("opportunity_score"),
        F.col("spend_usd").alias("total_spend_usd"),
        F.col("revenue_usd").alias("total_revenue_usd"),
    )
    confidence = F.create_map(*[x for m in SCORED_METRICS for x in (F.lit(m), F.col(f"{m}__score"))])
    return scores.select("seo_category", metrics_struct.alias("metrics"), confidence.alias("confidence"))


def opportunity_ranking_source(metrics: DataFrame) -> DataFrame:
    """SEO aggregates per category with the opportunity confidence fields beside them."""
    scores = category_scores(metrics)
    return scores.select(
        "seo_category",
        *SEO_COLUMNS,
        F.col("opportunity_score__score.value").alias("value"),
        F.col("opportunity_score__score.z").alias("z"),
        F.col("opportunity_score__score.confidence").alias("confidence"),
    )


def channel_opportunities(metrics: DataFrame, top: int, recommended: int) -> DataFrame:
    """Per traffic channel: rows_processed, its `top` SEO categories, and the confidence of the best ones.

    Everything is as over the channel's rows alone. One pass aggregates each row into its category
    within the channel and into the channel itself.
    """
    keys = ["channel", "seo_category"]
    levels = metrics.select(*keys, *SEO_COLUMNS).groupingSets([keys, ["channel"]], *keys).agg(
        *seo_aggregates(), *_metric_stats("opportunity_score"), F.count("*").alias("rows"), F.grouping_id().alias("whole")
    )
    ranked = (F.col("whole") == 0) & F.col("seo_category").isNotNull()
    order = [ranked.desc(), F.col("opportunity_score").desc(), F.col("seo_category")]
    place = F.row_number().over(Window.partitionBy("channel").orderBy(*order))
    stats = F.struct(*[f"opportunity_score__{s}" for s in ("n", "mean", "std", "flat")])
    shown = ["rank", "seo_category", "opportunity_score", "monthly_search_volume", "avg_position", "opportunity_score__mean"]
    channels = levels.withColumns({"rank": place, "ranked": ranked}).groupBy("channel").agg(
        F.max(F.when(F.col("whole") > 0, F.col("rows"))).alias("rows_processed"),
        F.max(F.when(F.col("whole") > 0, stats)).alias("all"),
        F.sort_array(F.collect_list(F.when(F.col("ranked") & (F.col("rank") <= top), F.struct(*shown)))).alias("best"),
    )
    table = lambda x: F.struct(*[x[c].alias(c) for c in shown[1:5]])
    pick = lambda x: F.struct(
        x["seo_category"].alias("seo_category"), x["opportunity_score"].alias("opportunity_score"),
        _confidence(x["opportunity_score__mean"], F.col("all"), "opportunity_score")["confidence"].alias("confidence"),
    )
    return channels.select(
        "channel", "rows_processed", F.transform("best", table).alias("top"),
        F.transform(F.slice("best", 1, recommended), pick).alias("recommendations"),
    )


def funnel_totals(conformed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sums of the six funnel counts, spend and revenue (0 when empty), overall or per key."""
    aggs = [_sum0(c) for c in FUNNEL_TOTAL_COLUMNS]
    if not by:
        return conformed.agg(*aggs)
    return conformed.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *aggs)


def funnel_stages(totals: DataFrame) -> DataFrame:
    """The funnel totals as six ordered (stage_no, stage, value) rows."""
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("stage_no"), F.lit(label).alias("stage"), F.col(c).alias("value"))
            for i, (c, label) in enumerate(FUNNEL_STAGES, start=1)
        ]
    )
    return totals.select(F.inline(entries))


def channel_unit_economics(metrics: DataFrame) -> DataFrame:
    """Return on spend, acquisition cost and value per install from channel totals."""
    totals = metrics.groupBy("channel").agg(
        _sum0("spend_usd"),
        _sum0("revenue_usd"),
        _sum0("installs"),
        F.coalesce(F.sum("conversions_for_cac"), F.lit(0.0)).alias("conversions"),
    )
    return totals.withColumns(
        {
            "roas": safe_div("revenue_usd", "spend_usd"),
            "cac_usd": safe_div("spend_usd", "conversions"),
            "ltv_per_install": safe_div("revenue_usd", "installs"),
        }
    )


def percent_rates(rows_with_rate_cell: DataFrame) -> DataFrame:
    """Re-read raw conversion-rate cells with '%' as a percentage and rescore opportunity."""
    rate = percent_rate(F.col("conversion_rate_cell"))
    return rows_with_rate_cell.select(
        "file_id",
        "row_no",
        rate.alias("conversion_rate_pct"),
        opportunity_score(F.col("monthly_search_volume"), rate, F.col("avg_position")).alias("opportunity_score_pct"),
    )
