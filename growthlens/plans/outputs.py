"""Jobs that persist their results: tables, JSON records, report files and block files.

Each function runs its job over `data_dir` and writes under `out_dir`, replacing what an
earlier run wrote there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators import appstore as store
from growthlens.operators import workbooks as wb
from growthlens.operators.generation import GeneratorFactory
from growthlens.plans import campaigns, catalog, documents, generation
from growthlens.session import new_work_dir
from growthlens.sources.files import read_csv, write_csv
from growthlens.sources.sinks import write_json_records, write_partitioned_text, write_table, write_text_file
from growthlens.sources.tables import read_table


def save_campaign_metrics(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The scored campaign table, plus header warnings for workbooks that miss or repeat columns."""
    write_table(campaigns.campaign_metrics(spark, data_dir), f"{out_dir}/campaign_metrics")
    warnings = campaigns.campaign_header_check(spark, data_dir).where(
        (F.size("missing") > 0) | F.col("collision")
    )
    write_json_records(warnings, f"{out_dir}/header_warnings")


def save_category_insights(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One JSON record per SEO category, and the whole-table summary beside it."""
    write_json_records(campaigns.category_insights(spark, data_dir), f"{out_dir}/category_insights")
    write_json_records(campaigns.metric_summary(spark, data_dir), f"{out_dir}/category_insights_summary")


def save_play_listings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Light and strict Play tables, and the counts of lines strict cleaning removed."""
    write_table(catalog.play_listings_ingest(spark, data_dir), f"{out_dir}/play_listings_ingest")
    write_table(catalog.play_listings_clean(spark, data_dir), f"{out_dir}/play_listings_clean")
    write_json_records(catalog.play_listings_clean_counts(spark, data_dir), f"{out_dir}/play_listings_clean_counts")


def save_appstore(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Cleaned App Store records, quarantined bodies and the unified catalog."""
    write_table(catalog.appstore_clean(spark, data_dir), f"{out_dir}/appstore_clean")
    write_table(catalog.appstore_quarantine(spark, data_dir), f"{out_dir}/appstore_quarantine")
    write_table(catalog.unified_catalog(spark, data_dir), f"{out_dir}/unified_catalog")


def merge_latest_fetches(
    current: DataFrame, seen: DataFrame, fetches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fold new fetch-log lines into the current-record table keyed by app_id.

    `current` has the columns of `appstore_latest_fetch`; `seen` holds the fetch_id of
    every line merged so far. Lines whose fetch_id was seen before (redeliveries) have no
    effect; the newer request wins whatever the arrival order; fetch counts add up. Merging
    the log in any number of slices gives the same table as one pass over all of it.
    Returns the new current table and the new seen set.
    """
    new_lines = store.distinct_lines(fetches).join(seen, "fetch_id", "left_anti")
    fresh = store.latest_per_app(new_lines)
    counts = new_lines.groupBy("app_id").agg(F.count(F.lit(1)).cast("bigint").alias("fetches"))
    cols = [c for c in current.columns if c not in ("app_id", "fetches")]
    # One long table of candidates and counts, folded with a single grouped aggregation.
    candidates = current.unionByName(fresh.drop("fetches").withColumn("fetches", F.lit(0).cast("bigint")))
    counts_only = counts.select(
        "app_id", *[F.lit(None).cast(current.schema[c].dataType).alias(c) for c in cols], "fetches"
    )
    stacked = candidates.unionByName(counts_only)
    order = F.when(F.col("fetch_id").isNotNull(), F.struct("requested_at", "fetch_id"))
    merged = (
        stacked.groupBy("app_id")
        .agg(F.max_by(F.struct(*cols), order).alias("r"), F.sum("fetches").cast("bigint").alias("fetches"))
        .where(F.col("r.fetch_id").isNotNull())
        .select("app_id", *[F.col(f"r.{c}").alias(c) for c in cols], "fetches")
        .select(*current.columns)
    )
    return merged, seen.unionByName(new_lines.select("fetch_id"))


def merge_current_versions(current: DataFrame, exports: DataFrame, sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold newly uploaded workbooks into the current-version table keyed by file_name.

    `current` has the columns of `workbook_current_versions`; `exports` holds one narrow row
    (file_name, file_id, exported_at, uploaded_at) per workbook file merged so far. Only names that
    the new sheets bring are worked out again, so an older export that arrives late never replaces
    a newer one, and merging in any slices, order or repetition gives the same table as one pass.
    Returns the new current table and the new exports.
    """
    new = sheets.select(*exports.columns).distinct()
    exports = exports.unionByName(new).distinct()
    names = new.select("file_name").distinct()
    refreshed = wb.current_exports(exports.join(names, "file_name", "left_semi")).select(*current.columns)
    return current.join(names, "file_name", "left_anti").unionByName(refreshed), exports


def save_workbooks(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Labelled cells of every workbook, its current version, and the files that have no data sheet."""
    write_table(campaigns.campaign_workbook_ingest(spark, data_dir), f"{out_dir}/campaign_workbook_ingest")
    write_table(campaigns.workbook_current_versions(spark, data_dir), f"{out_dir}/workbook_current_versions")
    missing = wb.files_without_sheets(read_table(spark, data_dir, "workbook_sheets"))
    write_json_records(missing, f"{out_dir}/files_without_sheets")


def save_app_insights(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Generated app insights as one JSON record per app, NULLs written out."""
    write_json_records(generation.app_insights(spark, data_dir), f"{out_dir}/app_insights")


def save_category_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The catalog report as a Markdown file, and one more for each store."""
    write_text_file(catalog.category_report(spark, data_dir), "report", f"{out_dir}/category_report")
    by_store = catalog.category_report_by_store(spark, data_dir).coalesce(1)
    write_partitioned_text(by_store, "source", "report", f"{out_dir}/category_report_by_store")


def save_campaign_report(
    spark: SparkSession, data_dir: str, out_dir: str, factory: GeneratorFactory | None = None
) -> None:
    """The campaign report as a Markdown file and the same generated copy as one block file."""
    creatives = generation.category_creatives(spark, data_dir, factory)
    report = generation.campaign_report(spark, data_dir, creatives=creatives)
    write_text_file(report, "report", f"{out_dir}/campaign_report")
    blocks = creatives.where(F.col("block").isNotNull())
    text = blocks.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "block"))), lambda x: x["block"]), "").alias("text"))
    write_text_file(text, "text", f"{out_dir}/category_creatives")


def save_campaign_report_by_channel(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One Markdown report file for each traffic channel."""
    reports = generation.campaign_report_by_channel(spark, data_dir)
    write_partitioned_text(reports, "channel", "report", f"{out_dir}/campaign_report_by_channel")


def save_rendered_drafts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The text of every ad-copy draft, rendered back from its blocks, one folder per draft."""
    drafts = documents.render_creative_blocks(spark, data_dir).select("draft_id", "file_text").dropDuplicates(["draft_id"])
    write_partitioned_text(drafts, "draft_id", "file_text", f"{out_dir}/rendered_drafts")


# The tables that spreadsheet users get.
CSV_EXPORTS = {
    "campaign_metrics": campaigns.campaign_metrics,
    "seo_view": campaigns.seo_view,
    "play_listings_ingest": catalog.play_listings_ingest,
    "play_listings_clean": catalog.play_listings_clean,
    "appstore_clean": catalog.appstore_clean,
}


def save_csv_exports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The cleaned tables as headed CSV files, one folder each."""
    for name, job in CSV_EXPORTS.items():
        write_csv(job(spark, data_dir), f"{out_dir}/{name}")


def csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign metrics as their CSV export holds them, after all tables were exported."""
    folder = new_work_dir(spark, "csv_exports")
    save_csv_exports(spark, data_dir, folder)
    return read_csv(spark, f"{folder}/campaign_metrics", campaigns.campaign_metrics(spark, data_dir).schema)


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw App Store fetch log of a data folder."""
    return read_table(spark, data_dir, "appstore_fetches")


SAVERS = {
    "campaign_metrics": save_campaign_metrics,
    "workbooks": save_workbooks,
    "category_insights": save_category_insights,
    "play_listings": save_play_listings,
    "appstore": save_appstore,
    "app_insights": save_app_insights,
    "category_report": save_category_report,
    "campaign_report": save_campaign_report,
    "campaign_report_by_channel": save_campaign_report_by_channel,
    "rendered_drafts": save_rendered_drafts,
    "csv_exports": save_csv_exports,
}
