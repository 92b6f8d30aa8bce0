"""Shared pieces of the reference SQL that states, in DuckDB's dialect, what queries return.

The reference SQL is an independent statement of each query's result, written without
Spark, and the tests compare the Spark plans against it on the same Parquet tables.
"""

from __future__ import annotations

from growthlens.functions.numeric import PLAIN_DECIMAL, TRIM_WS
from growthlens.operators.workbooks import CAMPAIGN_FIELDS, CONFORMED_COLUMNS, DATA_SHEET_NAME, UNKNOWN_CATEGORY


def trim_sql(x: str) -> str:
    """Python-style strip() of white space."""
    return f"regexp_replace({x}, '{TRIM_WS}', '', 'g')"


def num_sql(x: str) -> str:
    """NUM(x): trimmed plain decimal text as a finite double, else NULL."""
    t = trim_sql(f"CAST({x} AS VARCHAR)")
    return (
        f"(CASE WHEN regexp_full_match({t}, '{PLAIN_DECIMAL}') "
        f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def trunc_sql(d: str) -> str:
    """Truncate a double toward zero into BIGINT, NULL when out of range."""
    return f"TRY_CAST(trunc({d}) AS BIGINT)"


def div_sql(a: str, b: str) -> str:
    return f"(({a}) / NULLIF({b}, 0))"


def compact_sql(x: str) -> str:
    """C(x): compact counts like '3.0M' and '12K' as a whole number, 0 when unreadable."""
    t = trim_sql(f"replace(upper(CAST({x} AS VARCHAR)), ',', '')")
    body = f"left({t}, length({t}) - 1)"
    scaled = (
        f"(CASE WHEN ends_with({t}, 'M') THEN {num_sql(body)} * 1000000.0 "
        f"WHEN ends_with({t}, 'K') THEN {num_sql(body)} * 1000.0 ELSE {num_sql(t)} END)"
    )
    return f"coalesce({trunc_sql(scaled)}, 0)"


def _position_sql(aliases: tuple[str, ...]) -> str:
    picks = ", ".join(f"list_position(norm, '{a}')" for a in aliases)
    return f"coalesce({picks})" if len(aliases) > 1 else picks


def _value_sql(name: str, kind: str) -> str:
    cell = f"r.cells[p.p_{name} + 0]"
    if kind == "count":
        return f"coalesce({num_sql(cell)}, 0.0) AS {name}"
    if kind == "number":
        return f"{num_sql(cell)} AS {name}"
    if name == "seo_category":
        return f"(CASE WHEN p.p_{name} IS NULL THEN '{UNKNOWN_CATEGORY}' ELSE {cell} END) AS {name}"
    return f"{cell} AS {name}"


CURRENT_FILES_CTE = """files AS (
  SELECT file_name, file_id, max(exported_at) AS exported_at, max(uploaded_at) AS uploaded_at
  FROM workbook_sheets GROUP BY file_name, file_id),
ranked_files AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_name) AS n_exports
  FROM files)"""

DATA_SHEETS_CTE = f"""data_sheets AS (
  SELECT file_id, file_name, sheet_name, headers FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_id ORDER BY (sheet_name = '{DATA_SHEET_NAME}') DESC, sheet_index DESC) AS rn
    FROM workbook_sheets WHERE sheet_name = '{DATA_SHEET_NAME}' OR sheet_index = 0)
  WHERE rn = 1)"""

LAYOUT_CTE = (
    "layout AS (\n  SELECT d.file_id, d.file_name, d.sheet_name, norm,\n"
    "    len(list_distinct(norm)) < len(norm) AS collision,\n"
    + ",\n".join(f"    {_position_sql(f.aliases)} AS p_{f.name}" for f in CAMPAIGN_FIELDS)
    + "\n  FROM (SELECT *, list_transform(headers, lambda h: lower("
    + trim_sql("h")
    + ")) AS norm FROM data_sheets) d\n"
    "  JOIN ranked_files c ON c.file_id = d.file_id AND c.rn = 1)"
)

_kinds = {f.name: f.kind for f in CAMPAIGN_FIELDS}

CONFORMED_CTE = (
    "conformed AS (\n  SELECT r.file_id, r.row_no,\n"
    + ",\n".join(f"    {_value_sql(c, _kinds[c])}" for c in CONFORMED_COLUMNS[2:])
    + ",\n    r.cells[p.p_conversion_rate + 0] AS conversion_rate_cell"
    + "\n  FROM sheet_rows r JOIN layout p ON r.file_id = p.file_id AND r.sheet_name = p.sheet_name\n"
    "  WHERE NOT p.collision)"
)

METRICS_CTE = f"""metrics AS (
  SELECT *,
    {div_sql('clicks', 'impressions')} AS ctr,
    {div_sql('installs', 'clicks')} AS cvr_click_to_install,
    (CASE WHEN first_purchase > 0 THEN first_purchase ELSE installs END) AS conversions_for_cac,
    {div_sql('spend_usd', '(CASE WHEN first_purchase > 0 THEN first_purchase ELSE installs END)')} AS cac_usd,
    {div_sql('revenue_usd', 'spend_usd')} AS roas,
    {div_sql('revenue_usd', 'installs')} AS ltv_per_install,
    {div_sql('repeat_purchase', 'first_purchase')} AS repeat_rate,
    {div_sql('monthly_search_volume * coalesce(conversion_rate, 0.0)', 'coalesce(avg_position + 1.0, 1.0)')}
      AS opportunity_score
  FROM conformed)"""

CAMPAIGN_CTES = ",\n".join([CURRENT_FILES_CTE, DATA_SHEETS_CTE, LAYOUT_CTE, CONFORMED_CTE, METRICS_CTE])


def with_campaigns(select: str, more_ctes: str = "") -> str:
    """A statement over the conformed (`conformed`) and scored (`metrics`) campaign rows.

    `more_ctes` is appended to the WITH list and must start with a comma.
    """
    return f"WITH {CAMPAIGN_CTES}{more_ctes}\n{select}"
