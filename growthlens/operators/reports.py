"""Markdown reports rendered by Spark from small, already-ranked tables.

Reports only ever gather top-k tables (at most a few dozen rows) into one row; the
counts they quote come from distributed aggregations evaluated as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.formatting import fixed, money, plain_decimal, thousands, truncated_percent

CATALOG_TITLE = "# App Catalog Report"
CAMPAIGN_TITLE = "# D2C Campaign Executive Report"


def _ordered(df: DataFrame, struct_cols: list[str | Column], alias: str = "items") -> DataFrame:
    """One row holding `df`'s rows as an array sorted by its first struct field (the rank)."""
    return df.agg(F.sort_array(F.collect_list(F.struct(*struct_cols))).alias(alias))


def _lines(items: str | Column, render) -> Column:
    arr = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.transform(arr, render), "\n")


def _category_report(total: Column, items: Column) -> list[Column]:
    """The report's columns from the total of rows and the ranked categories (rank, Category, count)."""
    table = _lines(
        items,
        lambda x: F.concat(
            F.lit("| "), x["rank"].cast("string"), F.lit(" | "), F.coalesce(x["Category"], F.lit("")),
            F.lit(" | "), x["count"].cast("string"), F.lit(" |"),
        ),
    )
    report = F.concat(
        F.lit(CATALOG_TITLE + "\n\nTotal apps: "),
        total.cast("string"),
        F.lit("\n\n## Top categories\n\n| Rank | Category | Apps |\n|---:|---|---:|\n"),
        table,
        F.lit("\n"),
    )
    top = F.transform(items, lambda x: F.struct(x["Category"].alias("Category"), x["count"].alias("count")))
    return [total.alias("total_apps"), top.alias("top"), report.alias("report")]


def category_report_row(counts: DataFrame, top: DataFrame) -> DataFrame:
    """Total catalog rows, the ranked top categories and their Markdown rendering, in one row.

    `counts` holds rows per category, the NULL category included, so its sum is the total.
    """
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")).scalar()
    ranked = _ordered(top, ["rank", "Category", "count"]).select(total.alias("total"), "items")
    return ranked.select(*_category_report(F.col("total"), F.col("items")))


def category_report_rows(counts: DataFrame, by: str, k: int) -> DataFrame:
    """One such report for every value of `by`, from its rows per category; k categories each."""
    named = F.col("Category").isNotNull()
    order = Window.partitionBy(by).orderBy(named.desc(), F.col("count").desc(), F.col("Category").asc())
    listed = F.when(named & (F.col("rank") <= k), F.struct("rank", "Category", "count"))
    groups = counts.withColumn("rank", F.row_number().over(order)).groupBy(by)
    reports = groups.agg(F.sum("count").alias("total"), F.sort_array(F.collect_list(listed)).alias("items"))
    return reports.select(by, *_category_report(F.col("total"), F.col("items")))


def _campaign_report() -> Column:
    """The report from `rows_processed` and the arrays `t` (top table), `r` (picks) and `c` (copy)."""
    top_table = _lines(
        "t",
        lambda x: F.concat(
            F.lit("| "), x["rank"].cast("string"), F.lit(" | "), x["seo_category"], F.lit(" | "),
            fixed(x["opportunity_score"], 1), F.lit(" | "), fixed(x["monthly_search_volume"], 0), F.lit(" | "),
            F.coalesce(fixed(x["avg_position"], 2), F.lit("n/a")), F.lit(" |"),
        ),
    )
    picks = _lines(
        "r",
        lambda x: F.concat(
            F.lit("- "), x["seo_category"], F.lit(": opportunity "), fixed(x["opportunity_score"], 1),
            F.lit(", confidence "), fixed(x["confidence"], 2),
        ),
    )
    copy = _lines(
        "c",
        lambda x: F.coalesce(
            x["block"], F.concat(F.lit("=== Category: "), x["seo_category"], F.lit(" ===\n(no copy: "), x["error"], F.lit(")\n"))
        ),
    )
    return F.concat(
        F.lit(CAMPAIGN_TITLE + "\n\nCampaign rows processed: "), thousands("rows_processed"),
        F.lit("\n\n## Top SEO opportunities\n\n| Rank | Category | Opportunity | Search volume | Avg position |\n"
              "|---:|---|---:|---:|---:|\n"),
        top_table,
        F.lit("\n\n## Recommended categories\n\n"), picks,
        F.lit("\n\n## Generated copy\n\n"), copy,
    )


def campaign_report_row(
    conformed: DataFrame, top: DataFrame, recommendations: DataFrame, creatives: DataFrame
) -> DataFrame:
    """The campaign executive report: rows processed, top opportunities, picks and copy.

    `top` carries rank, seo_category, opportunity_score, monthly_search_volume and
    avg_position; `recommendations` rank, seo_category, opportunity_score and confidence;
    `creatives` rank and block (NULL when generation failed).
    """
    rows = conformed.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    top_items = _ordered(top, ["rank", "seo_category", "opportunity_score", "monthly_search_volume", "avg_position"], "t")
    rec_items = _ordered(recommendations, ["rank", "seo_category", "opportunity_score", "confidence"], "r")
    copy_items = _ordered(creatives, ["rank", "seo_category", "block", "error"], "c")
    recs = rec_items.select("r").scalar()
    copies = copy_items.select("c").scalar()
    # Higher-order functions cannot hold subqueries, so the gathered arrays become columns first.
    gathered = top_items.select("t", recs.alias("r"), copies.alias("c"), rows.alias("rows_processed"))
    return gathered.select("rows_processed", _campaign_report().alias("report"))


def campaign_report_rows(channels: DataFrame, creatives: DataFrame) -> DataFrame:
    """One campaign report per channel, with the copy of its recommended categories.

    `channels` is the result of `channel_opportunities`; `creatives` carries seo_category, block and error.
    """
    picked = channels.select(F.col("channel").alias("reader"), F.posexplode("recommendations.seo_category").alias("rank", "seo_category"))
    copies = picked.join(creatives, "seo_category").groupBy("reader").agg(
        F.sort_array(F.collect_list(F.struct("rank", "seo_category", "block", "error"))).alias("c")
    )
    ranked = F.transform("top", lambda x, i: x.withField("rank", i + 1))
    gathered = channels.join(copies, F.col("channel").eqNullSafe(F.col("reader")), "left").select(
        "channel", "rows_processed", "top", "recommendations", ranked.alias("t"), F.col("recommendations").alias("r"),
        F.coalesce("c", F.array().cast(copies.schema["c"].dataType)).alias("c"),
    )
    return gathered.select("channel", "rows_processed", "top", "recommendations", _campaign_report().alias("report"))


def app_report_rows(leaderboard: DataFrame) -> DataFrame:
    """A Markdown table row and a detail section per leaderboard app.

    `leaderboard` carries rank, app, category, rating, reviews, installs, price, insights
    and confidence.
    """
    table_row = F.concat(
        F.lit("| "), F.col("app"), F.lit(" | "), F.col("category"), F.lit(" | "), plain_decimal("rating"),
        F.lit(" | "), thousands("reviews"), F.lit(" | "), thousands("installs"), F.lit(" | "), money("price"), F.lit(" |"),
    )
    bullets = F.array_join(F.transform(F.coalesce("insights", F.array().cast("array<string>")),
                                       lambda b: F.concat(F.lit("- "), b, F.lit("\n"))), "")
    section = F.concat(
        F.lit("### "), F.col("app"), F.lit("\n"), bullets,
        F.lit("- Confidence: "), F.coalesce(truncated_percent("confidence"), F.lit("n/a")), F.lit("\n"),
    )
    return leaderboard.select("rank", "app", table_row.alias("table_row"), section.alias("section"))
