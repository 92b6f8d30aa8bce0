"""Readers for the raw feed tables, each with a fixed schema.

Fixed schemas keep reads cheap (no inference pass) and make batch and streaming reads of
the same table agree. Only the columns a query selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "play_listings": (
        "row_id bigint, feed_file string, line_no bigint, loaded_at timestamp, app string, "
        "category string, rating string, reviews string, size string, installs string, "
        "type string, price string, content_rating string, genres string, "
        "last_updated string, current_ver string, android_ver string, description string"
    ),
    "appstore_fetches": (
        "fetch_id bigint, app_id bigint, country string, requested_at timestamp, "
        "received_at timestamp, attempt int, status int, body string"
    ),
    "workbook_sheets": (
        "file_id bigint, file_name string, sheet_name string, sheet_index int, "
        "headers array<string>, exported_at timestamp, uploaded_at timestamp"
    ),
    "sheet_rows": "file_id bigint, sheet_name string, row_no int, cells array<string>",
    "completions": (
        "request_id bigint, app string, model string, requested_at timestamp, "
        "finished_at timestamp, completion string, error string, score double"
    ),
    "creative_drafts": "draft_id bigint, file_name string, written_at timestamp, text string",
    "insight_docs": "doc_id bigint, path string, written_at timestamp, body string",
    "workbook_files": (
        "file_id bigint, file_name string, exported_at timestamp, uploaded_at timestamp, content binary"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a feed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly one table file; stream sources need a folder or a glob."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table from `data_dir` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed table's folder (or file) as a stream of newly landed Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
