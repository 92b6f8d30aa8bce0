"""Campaign workbooks: pick the current export, find its data sheet, conform its columns.

Workbook metadata (`workbook_sheets`, one row per sheet) is small next to the data rows
(`sheet_rows`). Everything about headers is therefore resolved once per file on the small
side, as column positions, and the large side is read with a single projection that
looks cells up by position. Spark sends the positions to all tasks while they are small, and
joins by shuffle beyond that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.numeric import num_sql, sql_string, strip_ws_sql


@dataclass(frozen=True)
class CampaignField:
    """One canonical campaign column: the header names that may carry it, in priority order."""

    name: str
    aliases: tuple[str, ...]
    kind: str  # "number", "count" (NULL read as 0) or "text"
    expected: bool


# Canonical campaign columns and the header names accepted for each, first match wins.
CAMPAIGN_FIELDS: tuple[CampaignField, ...] = (
    CampaignField("spend_usd", ("spend_usd", "spend", "ad_spend", "cost_usd"), "number", True),
    CampaignField("impressions", ("impressions", "imps"), "count", True),
    CampaignField("clicks", ("clicks",), "count", True),
    CampaignField("installs", ("installs",), "count", False),
    CampaignField("signups", ("signups",), "number", False),
    CampaignField("first_purchase", ("first_purchase", "purchases", "conversions"), "count", True),
    CampaignField("repeat_purchase", ("repeat_purchase", "repeat_purchases"), "count", True),
    CampaignField("revenue_usd", ("revenue_usd", "revenue", "revenue_usd_total"), "number", True),
    CampaignField("seo_category", ("seo_category", "category", "seo_cat"), "text", True),
    CampaignField("avg_position", ("avg_position", "average_position", "avg_pos"), "number", True),
    CampaignField(
        "monthly_search_volume", ("monthly_search_volume", "search_volume", "monthly_searches"), "number", True
    ),
    CampaignField("conversion_rate", ("conversion_rate", "conv_rate"), "number", True),
    CampaignField("campaign_id", ("campaign_id", "campaign"), "text", False),
    CampaignField("channel", ("channel", "traffic_channel"), "text", False),
)

FIELDS_BY_NAME = {f.name: f for f in CAMPAIGN_FIELDS}

# Output column order of the conformed campaign table.
CONFORMED_COLUMNS: tuple[str, ...] = (
    "file_id",
    "row_no",
    "campaign_id",
    "channel",
    "spend_usd",
    "impressions",
    "clicks",
    "installs",
    "signups",
    "first_purchase",
    "repeat_purchase",
    "revenue_usd",
    "seo_category",
    "avg_position",
    "monthly_search_volume",
    "conversion_rate",
)

DATA_SHEET_NAME = "Sheet1"
UNKNOWN_CATEGORY = "Unknown"


def current_exports(sheets: DataFrame) -> DataFrame:
    """Per workbook name, its current export and how it came to be current.

    The current export has the greatest exported_at, then the greatest file_id, whatever
    order the uploads arrived in. `exports` counts the files with the name and `late`
    flags names where an older export was uploaded after the current one. Names are resolved by
    partial aggregation, so one exported very often does not gather its files in one task.
    """
    files = sheets.groupBy("file_name", "file_id").agg(
        F.max("exported_at").alias("exported_at"), F.max("uploaded_at").alias("uploaded_at")
    )
    cur = files.groupBy("file_name").agg(
        F.max_by(F.struct("file_id", "exported_at", "uploaded_at"), F.struct("exported_at", "file_id")).alias("c"),
        F.count(F.lit(1)).alias("exports"),
    ).select(
        "file_name",
        F.col("c.file_id").alias("file_id"),
        F.col("c.exported_at").alias("exported_at"),
        F.col("c.uploaded_at").alias("uploaded_at"),
        F.col("exports").cast("bigint").alias("exports"),
    )
    current_times = cur.select(
        "file_name", F.col("exported_at").alias("_cur_exported"), F.col("uploaded_at").alias("_cur_uploaded")
    )
    late_names = (
        files.join(current_times, "file_name")
        .where((F.col("exported_at") < F.col("_cur_exported")) & (F.col("uploaded_at") > F.col("_cur_uploaded")))
        .groupBy("file_name")
        .agg(F.lit(True).alias("late"))
    )
    return cur.join(late_names, "file_name", "left").withColumn("late", F.coalesce("late", F.lit(False)))


def data_sheets(sheets: DataFrame) -> DataFrame:
    """The data sheet of every file: the sheet named exactly 'Sheet1', else sheet 0.

    Returns file_id, file_name, sheet_name and headers; files with neither have no row.
    """
    candidates = sheets.where((F.col("sheet_name") == DATA_SHEET_NAME) | (F.col("sheet_index") == 0))
    preference = F.struct((F.col("sheet_name") == DATA_SHEET_NAME).alias("named"), F.col("sheet_index"))
    best = candidates.groupBy("file_id").agg(
        F.max_by(F.struct("file_name", "sheet_name", "headers"), preference).alias("s")
    )
    return best.select("file_id", "s.file_name", "s.sheet_name", "s.headers")


def _sql_list(items) -> str:
    return ", ".join(sql_string(i) for i in items)


def _position_sql(field: CampaignField) -> str:
    picks = [f"CASE WHEN array_position(_norm, {sql_string(a)}) > 0 THEN array_position(_norm, {sql_string(a)}) - 1 END"
             for a in field.aliases]
    return f"CAST(coalesce({', '.join(picks)}) AS INT)" if len(picks) > 1 else f"CAST({picks[0]} AS INT)"


def _present_sql(field: CampaignField) -> str:
    return "(" + " OR ".join(f"array_contains(_norm, {sql_string(a)})" for a in field.aliases) + ")"


def _outranked_sql() -> str:
    """A map from every alias to the aliases that outrank it for the same field."""
    pairs = []
    for f in CAMPAIGN_FIELDS:
        for i, a in enumerate(f.aliases):
            earlier = f"array({_sql_list(f.aliases[:i])})" if i else "CAST(array() AS ARRAY<STRING>)"
            pairs.append(f"{sql_string(a)}, {earlier}")
    return "map(" + ", ".join(pairs) + ")"


def header_layout(data: DataFrame) -> DataFrame:
    """Resolve each data sheet's headers against the campaign fields; columns without a header are null.

    Adds `collision` (two headers equal once trimmed and lower-cased), `missing` (expected
    fields with no header, in code-point order), `unknown` (headers that feed no field,
    in header order) and one `pos_<field>` column per field. The expressions are written
    as SQL text so the whole layout is planned in a handful of calls.
    """
    expected = sorted(f.name for f in CAMPAIGN_FIELDS if f.expected)
    missing = "array_compact(array(" + ", ".join(
        f"CASE WHEN NOT {_present_sql(FIELDS_BY_NAME[n])} THEN {sql_string(n)} END" for n in expected
    ) + "))"
    m = _outranked_sql()
    unknown = (
        f"filter(_norm, h -> NOT map_contains_key({m}, h) "
        f"OR exists(coalesce(try_element_at({m}, h), CAST(array() AS ARRAY<STRING>)), b -> array_contains(_norm, b)))"
    )
    exprs = {
        "collision": "size(array_distinct(array_compact(_norm))) < size(array_compact(_norm))",
        "missing": missing,
        "unknown": unknown,
        **{f"pos_{f.name}": _position_sql(f) for f in CAMPAIGN_FIELDS},
    }
    norm = f"transform(headers, h -> lower({strip_ws_sql('h')}))"
    return (
        data.withColumn("_norm", F.expr(norm))
        .withColumns({k: F.expr(v) for k, v in exprs.items()})
        .drop("_norm")
    )


def current_data_sheets(sheets: DataFrame) -> DataFrame:
    """Data sheets of current exports only, with their header layout."""
    current = current_exports(sheets).select("file_id")
    return header_layout(data_sheets(sheets).join(current, "file_id", "left_semi"))


def header_check(sheets: DataFrame) -> DataFrame:
    """One record per current workbook: missing expected fields, colliding or unused headers."""
    return current_data_sheets(sheets).select(
        "file_name", "file_id", "sheet_name", "missing", "collision", "unknown"
    )


def _cell_sql(field: CampaignField) -> str:
    return f"get(cells, pos_{field.name})"


def conformed_value_sql(field: CampaignField) -> str:
    """SQL text of the typed value of one field, read from the row's cells by position."""
    cell = _cell_sql(field)
    if field.kind == "count":
        return f"coalesce({num_sql(cell)}, 0D)"
    if field.kind == "number":
        return num_sql(cell)
    if field.name == "seo_category":
        return f"CASE WHEN pos_seo_category IS NULL THEN {sql_string(UNKNOWN_CATEGORY)} ELSE {cell} END"
    return cell


def conform_rows(
    rows: DataFrame, layout: DataFrame, raw_cells: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed campaign rows from raw sheet rows and the header layout of their sheets.

    `layout` carries file_id, sheet_name and the pos_<field> columns. One output row per data row, blank
    rows included. Fields named in `raw_cells` are also returned untyped, as `<field>_cell`; columns of
    `rows` named in `keep` are carried along.
    """
    slim = layout.select("file_id", "sheet_name", *[f"pos_{f.name}" for f in CAMPAIGN_FIELDS])
    joined = rows.join(slim, ["file_id", "sheet_name"])
    values = {f.name: F.expr(conformed_value_sql(f)).alias(f.name) for f in CAMPAIGN_FIELDS}
    raw = [F.expr(_cell_sql(FIELDS_BY_NAME[n])).alias(f"{n}_cell") for n in raw_cells]
    return joined.select(*[values[c] if c in values else F.col(c) for c in CONFORMED_COLUMNS], *raw, *keep)


def conform_campaigns(sheets: DataFrame, rows: DataFrame, raw_cells: tuple[str, ...] = ()) -> DataFrame:
    """The conformed campaign table: current exports' data sheets, typed, canonical names.

    Workbooks with colliding headers are left out; `header_check` reports them.
    """
    layout = current_data_sheets(sheets).where(~F.col("collision"))
    return conform_rows(rows, layout, raw_cells)


def workbook_cells(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Every workbook's data sheet as header-labelled cells, one row per cell position.

    All files count, current or not. Short rows give NULL values for the missing
    positions, cells past the header are dropped, blank rows give one NULL per header.
    """
    data = data_sheets(sheets).select("file_id", "sheet_name", "headers")
    joined = rows.join(data, ["file_id", "sheet_name"])
    labelled = F.transform(
        F.col("headers"), lambda h, i: F.struct(i.alias("col_pos"), h.alias("header"), F.get(F.col("cells"), i).alias("value"))
    )
    return joined.select("file_id", "row_no", F.inline(labelled)).select(
        "file_id", "row_no", F.col("col_pos").cast("int"), "header", "value"
    )


def conform_cells(cells: DataFrame, layout: DataFrame) -> DataFrame:
    """The conformed campaign table from single cells (file_id, row, col, text, number) of data sheets.

    `layout` is the header layout of the same files. Row 1 is the header. Every later row up to the last
    one with a value gives one row, so rows that were left out of the sheet come back blank.
    """
    fields = layout.select(
        "file_id", F.inline(F.array(*[F.struct(F.lit(f.name).alias("field"), F.col(f"pos_{f.name}").alias("col")) for f in CAMPAIGN_FIELDS]))
    )
    values = {f.name: F.col("text" if f.kind == "text" else "number") for f in CAMPAIGN_FIELDS}
    rows = (
        cells.where(F.col("row") > 1)
        .join(fields.where(F.col("col").isNotNull()), ["file_id", "col"], "left")
        .groupBy("file_id", "row")
        .agg(*[F.max(F.when(F.col("field") == name, value)).alias(name) for name, value in values.items()])
    )
    # A sheet has 1,048,576 rows at most, so one file's rows fit a task.
    before = F.lag("row", 1, 1).over(Window.partitionBy("file_id").orderBy("row"))
    every = rows.withColumn("before", before).withColumn("at", F.explode(F.expr("sequence(before + 1, row)")))
    filled = {name: F.when(F.col("at") == F.col("row"), F.col(name)) for name in values}
    filled |= {f.name: F.coalesce(filled[f.name], F.lit(0.0)) for f in CAMPAIGN_FIELDS if f.kind == "count"}
    uncategorised = layout.select("file_id", F.col("pos_seo_category").isNull().alias("uncategorised"))
    filled["seo_category"] = F.when(F.col("uncategorised"), F.lit(UNKNOWN_CATEGORY)).otherwise(filled["seo_category"])
    filled["row_no"] = F.col("at") - 1
    return every.join(uncategorised, "file_id").select(
        *[filled[c].alias(c) if c in filled else F.col(c) for c in CONFORMED_COLUMNS]
    )


def files_without_sheets(sheets: DataFrame) -> DataFrame:
    """Files that have no usable data sheet, for reporting rather than failing."""
    return (
        sheets.select("file_id", "file_name")
        .distinct()
        .join(data_sheets(sheets).select("file_id"), "file_id", "left_anti")
    )
