"""Readers for feeds that arrive as files rather than tables, producing the table shapes.

- Play Store export CSV files -> `play_listings`
- App Store response files (a JSON object or array per file) -> `appstore_fetches`
- Saved insight documents (one JSON object keyed by app per file) -> `insight_docs`
- Saved ad-copy text files -> `creative_drafts`

Each reader lists files with Spark and reads them in parallel; whole-file readers keep one
file per row, so the parsers in `growthlens.operators` apply unchanged. Whole-file
identifiers are 64-bit hashes of the file path, stable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from growthlens.functions.numeric import strip_ws
from growthlens.operators.shared import ranked, saved

# Header names of a Play Store export, in file order, and the column each one feeds.
PLAY_CSV_COLUMNS: tuple[tuple[str, str], ...] = (
    ("App", "app"),
    ("Category", "category"),
    ("Rating", "rating"),
    ("Reviews", "reviews"),
    ("Size", "size"),
    ("Installs", "installs"),
    ("Type", "type"),
    ("Price", "price"),
    ("Content Rating", "content_rating"),
    ("Genres", "genres"),
    ("Last Updated", "last_updated"),
    ("Current Ver", "current_ver"),
    ("Android Ver", "android_ver"),
    ("description", "description"),
)

# Cell texts that count as missing, besides empty ones.
MISSING_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Where the app's name stands: under the first of these headers, else in the first column.
APP_HEADERS = ("app", "app name")
CSV_COLUMNS = 100

# How tables are written as CSV and read back.
_CSV = {
    "header": "true", "escape": '"', "lineSep": "\n", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _empty(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_optional(spark: SparkSession, read, schema: str | StructType) -> DataFrame:
    """Run a reader; a missing path gives an empty frame of `schema`, other errors are raised."""
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return _empty(spark, schema)
        raise


def headed_rows(spark: SparkSession, path: str, most_columns: int = CSV_COLUMNS, line_sep: str | None = None) -> DataFrame:
    """All rows of CSV files, each with the header of its own file: headers and column order may differ.

    Returns feed_file, loaded_at, pos (ascending within a file), cells, names (the trimmed, lower-case
    headers), and a column for every `key=value` folder. Quotes are doubled in quoted fields, which may
    span lines. `most_columns` is the width of the widest file that is read whole. Line ends are detected
    unless `line_sep` names them.
    """
    cells = [f"_c{i}" for i in range(most_columns)]
    reader = spark.read.schema(", ".join(f"{c} string" for c in cells)).option("escape", '"').option("multiLine", "true")
    raw = (reader.option("lineSep", line_sep) if line_sep else reader).csv(path)
    folders = [c for c in raw.columns if c not in cells]
    # Files are parsed once; finding their first rows then reads two narrow columns.
    rows = saved(
        raw.select(
            F.col("_metadata.file_path").alias("feed_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
            F.monotonically_increasing_id().alias("pos"),
            F.array(*cells).alias("cells"),
            *folders,
        ),
        "csv_rows",
    )
    first = rows.groupBy("feed_file").agg(F.min("pos").alias("pos"))
    names = F.transform("cells", lambda c: F.lower(strip_ws(c)))
    headers = rows.join(first, ["feed_file", "pos"], "left_semi").select("feed_file", F.col("pos").alias("header"), names.alias("names"))
    return rows.join(headers, "feed_file").where(F.col("pos") > F.col("header")).drop("header")


def named_cell(name: str) -> Column:
    """The cell under a header, null where the file lacks it or the text means a missing value."""
    return _present(F.get("cells", F.array_position("names", name).cast("int") - 1))


def app_cell() -> Column:
    """The app's name, under whichever header the file has it."""
    found = [F.nullif(F.array_position("names", name), F.lit(0)) for name in APP_HEADERS]
    return _present(F.get("cells", F.coalesce(*found, F.lit(1)).cast("int") - 1))


def _present(cell: Column) -> Column:
    return F.when(~cell.isin("", *MISSING_TOKENS), cell)


def first_row_per_app(rows: DataFrame, by: tuple[str, ...], order: str) -> DataFrame:
    """Of the rows with the same `by` columns, the one with the lowest `order`; rows without an app go.

    `order` is a number that no two rows share. The lowest ones are found on narrow rows.
    """
    lowest = rows.where("app IS NOT NULL").groupBy(*by).agg(F.min(order).alias(order))
    return rows.join(lowest.select(order), order, "left_semi").select(rows.columns)


def read_play_csv(spark: SparkSession, path: str) -> DataFrame:
    """Play Store export CSV files as `play_listings` rows, every value kept as text.

    Each file's own header says where its columns are. `row_id` numbers all rows in file order (path,
    then position in the file) without gathering them in one task, and `line_no` is the row's number in
    its file, counting the header as line 1. Needs `spark.checkpoint.dir` (see `ranked`).
    """
    cells = {column: named_cell(header.lower()) for header, column in PLAY_CSV_COLUMNS} | {"app": app_cell()}
    slim = headed_rows(spark, path).select("feed_file", "loaded_at", "pos", *[c.alias(name) for name, c in cells.items()])
    numbered = ranked(slim, [F.col("feed_file"), F.col("pos")], "row_id", "bigint")
    first = numbered.groupBy("feed_file").agg(F.min("row_id").alias("first"))
    return numbered.join(first, "feed_file").select(
        "row_id", "feed_file", (F.col("row_id") - F.col("first") + 2).cast("bigint").alias("line_no"), "loaded_at", *cells
    )


def _whole_files(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path, wholetext=True).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def read_store_responses(spark: SparkSession, path: str, glob: str | None = "*.json") -> DataFrame:
    """Saved App Store responses (one body per file) in the `appstore_fetches` shape.

    Each file is one successful response; a file holding an array gives one record per
    object element when parsed by `growthlens.operators.appstore.records`.
    """
    files = _whole_files(spark, path, glob)
    return files.select(
        F.xxhash64("path").alias("fetch_id"),
        F.lit(None).cast("bigint").alias("app_id"),
        F.lit("us").alias("country"),
        F.col("modified").alias("requested_at"),
        F.col("modified").alias("received_at"),
        F.lit(1).alias("attempt"),
        F.lit(200).alias("status"),
        F.col("text").alias("body"),
    )


def read_insight_files(spark: SparkSession, path: str, glob: str | None = "*.json") -> DataFrame:
    """Saved insight documents (one JSON object keyed by app per file) as `insight_docs`."""
    files = _whole_files(spark, path, glob)
    return files.select(
        F.xxhash64("path").alias("doc_id"), "path", F.col("modified").alias("written_at"), F.col("text").alias("body")
    )


def read_creative_files(spark: SparkSession, path: str, glob: str | None = "*.txt") -> DataFrame:
    """Saved ad-copy text files as `creative_drafts`."""
    files = _whole_files(spark, path, glob)
    return files.select(
        F.xxhash64("path").alias("draft_id"),
        F.col("path").alias("file_name"),
        F.col("modified").alias("written_at"),
        "text",
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A table as headed CSV, every field in quotes and quotes doubled, so that any text survives."""
    df.write.mode(mode).options(**_CSV, quoteAll="true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table as `write_csv` left it; null and empty text both come back as null."""
    return spark.read.schema(schema).options(**_CSV, multiLine="true", enforceSchema="false", emptyValue="").csv(path)
