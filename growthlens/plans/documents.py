"""Jobs over saved text artifacts: `completions`, `creative_drafts` and `insight_docs`.

Each job takes (spark, data_dir) and returns a lazy DataFrame. The `*_SQL` constants state
the same results in DuckDB SQL where its string functions can express them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.numeric import WS_CLASS
from growthlens.functions.text import BULLET_EDGE, MAX_BULLETS
from growthlens.operators import documents as docs
from growthlens.operators.reports import app_report_rows
from growthlens.operators.shared import ranked, top_ranked
from growthlens.plans.catalog import catalog_first_per_app
from growthlens.plans.sql_fragments import compact_sql, num_sql, trim_sql
from growthlens.sources.tables import read_table

DEFAULT_LOOKUP_APP = "Pocket Ledger"
LEADERBOARD_SIZE = 10


def _completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "completions")


def _drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creative_drafts")


def _insight_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insight_docs")


def app_bullets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullet lines parsed from every saved completion."""
    return docs.completion_bullets(_completions(spark, data_dir))


def latest_app_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest successful completion per app, retries resolved."""
    return docs.latest_completion(_completions(spark, data_dir))


def creative_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved ad-copy files split into category blocks."""
    return docs.creative_blocks(_drafts(spark, data_dir))


def parse_creatives_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines, meta and product-page text read from labelled lines."""
    return docs.parse_labelled(docs.creative_blocks(_drafts(spark, data_dir)))


def parse_creatives_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines, meta and product-page text read as comma-separated pieces."""
    return docs.parse_positional(docs.creative_blocks(_drafts(spark, data_dir)))


def render_creative_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks rendered back to text, with each draft's whole text."""
    return docs.render_blocks(_drafts(spark, data_dir))


def app_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is known of each app: its listing in each store, its newest insights and its latest bullets.

    Each source is first reduced to one row per app, so that merging them neither loses nor doubles one.
    """
    firsts = catalog_first_per_app(spark, data_dir)

    def listing(source: str) -> DataFrame:
        fields = [F.col(c).alias(f"{source}_{c.lower()}") for c in ("Category", "Rating", "Price")]
        return firsts.where(F.col("source") == source).select(F.col("App").alias("app"), *fields)

    entries = normalize_insights(spark, data_dir).select("doc_id", "app", "insights", "confidence")
    dated = _insight_docs(spark, data_dir).select("doc_id", "written_at")
    newest = entries.select("doc_id", "app").join(dated, "doc_id").groupBy("app").agg(
        F.max(F.struct("written_at", "doc_id"))["doc_id"].alias("doc_id")
    )
    latest = latest_app_completion(spark, data_dir).select("app", "request_id", "bullets")
    sources = [listing("play"), listing("appstore"), entries.join(newest, ["app", "doc_id"], "left_semi"), latest]
    merged = reduce(lambda left, right: left.join(right, "app", "full"), sources)
    return merged.select(
        "app", "play_category", "play_rating", "play_price", "appstore_category", "appstore_rating", "appstore_price",
        "doc_id", "insights", "confidence", "request_id", "bullets",
    )


def insight_docs_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app entry of every saved insight document."""
    return docs.insight_entries(_insight_docs(spark, data_dir))


def insight_docs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight documents that are not readable JSON objects."""
    return docs.unreadable_documents(_insight_docs(spark, data_dir))


def normalize_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved insight entries typed for the dashboard."""
    return docs.normalize_entries(docs.insight_entries(_insight_docs(spark, data_dir)))


def app_lookup(spark: SparkSession, data_dir: str, name: str = DEFAULT_LOOKUP_APP) -> DataFrame:
    """The normalized entries of one app, by exact name."""
    return normalize_insights(spark, data_dir).where(F.col("app") == F.lit(name))


def _leaderboard(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    order = [F.col("rating").desc(), F.col("doc_id").asc(), F.col("key_pos").asc()]
    return top_ranked(normalize_insights(spark, data_dir), order, k)


def insight_leaderboard(spark: SparkSession, data_dir: str, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The best saved entries by capped rating, ties in document order."""
    return _leaderboard(spark, data_dir, k).select(
        "rank", "doc_id", "app", "category", "rating", "reviews", "installs", "price"
    )


def app_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app name in the saved documents, in code-point order, with its document count."""
    counts = (
        docs.insight_entries(_insight_docs(spark, data_dir))
        .groupBy("app")
        .agg(F.count(F.lit(1)).cast("bigint").alias("docs"))
    )
    return ranked(counts, [F.col("app").asc()], "pos").select("pos", "app", "docs")


def app_report(spark: SparkSession, data_dir: str, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Markdown table row and detail section for each leaderboard app."""
    return app_report_rows(_leaderboard(spark, data_dir, k))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_BULLET_EDGE = BULLET_EDGE


def _bullets_sql(text: str) -> str:
    lines = f"string_split(coalesce({text}, ''), chr(10))"
    kept = f"list_filter({lines}, lambda l: regexp_replace(l, '{WS_CLASS}', '', 'g') <> '')"
    cleaned = f"list_transform({kept}, lambda l: regexp_replace(l, '{_BULLET_EDGE}', '', 'g'))"
    return f"list_filter({cleaned}, lambda l: l <> '')[1:{MAX_BULLETS}]"


APP_BULLETS_SQL = f"""SELECT request_id, app, {_bullets_sql('completion')} AS bullets,
  CAST(len({_bullets_sql('completion')}) AS INTEGER) AS n_bullets FROM completions"""

LATEST_APP_COMPLETION_SQL = f"""WITH attempts AS (
  SELECT app, count(*) AS attempts FROM completions WHERE app IS NOT NULL GROUP BY app),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY app ORDER BY finished_at DESC, request_id DESC) AS rn
  FROM completions WHERE app IS NOT NULL AND error IS NULL AND completion IS NOT NULL)
SELECT ok.app, request_id, finished_at, {_bullets_sql('completion')} AS bullets, score, attempts.attempts
FROM ok JOIN attempts ON attempts.app = ok.app WHERE rn = 1"""

_BLOCKS_CTE = f"""pieces AS (
  SELECT draft_id, p.pos AS block_no, p.piece FROM creative_drafts,
    LATERAL (SELECT generate_subscripts(string_split(text, '{docs.BLOCK_MARK}'), 1) - 1 AS pos,
                    unnest(string_split(text, '{docs.BLOCK_MARK}')) AS piece) p
  WHERE p.pos >= 1),
blocks AS (
  SELECT draft_id, CAST(block_no AS INTEGER) AS block_no,
    {trim_sql("string_split(piece, '===')[1]")} AS category,
    {trim_sql("coalesce(string_split(piece, '===')[2], '')")} AS body
  FROM pieces)"""

CREATIVE_BLOCKS_SQL = f"WITH {_BLOCKS_CTE}\nSELECT draft_id, block_no, category, body FROM blocks"


def _label_sql(label: str) -> str:
    lines = f"list_filter(list_transform(string_split(body, chr(10)), lambda l: {trim_sql('l')}), lambda l: l <> '')"
    hits = f"list_filter({lines}, lambda l: starts_with(lower(l), '{label}:'))"
    return f"coalesce({trim_sql(f'substr({hits}[-1], {len(label) + 2})')}, '') AS {label}"


PARSE_CREATIVES_LABELLED_SQL = f"""WITH {_BLOCKS_CTE}
SELECT draft_id, block_no, category, {", ".join(_label_sql(lab) for lab in docs.COPY_LABELS)} FROM blocks"""

PARSE_CREATIVES_POSITIONAL_SQL = f"""WITH {_BLOCKS_CTE}
SELECT draft_id, block_no, category,
  {", ".join(f"coalesce({trim_sql(f'string_split(body, {chr(39)},{chr(39)})[{i + 1}]')}, '') AS {lab}" for i, lab in enumerate(docs.COPY_LABELS))}
FROM blocks"""

RENDER_CREATIVE_BLOCKS_SQL = f"""WITH {_BLOCKS_CTE},
rendered AS (
  SELECT draft_id, block_no, '{docs.BLOCK_MARK} ' || category || ' {docs.BLOCK_END}' || chr(10) || body || chr(10) || chr(10)
    AS block FROM blocks)
SELECT r.draft_id, r.block_no, r.block, f.file_text FROM rendered r
JOIN (SELECT draft_id, string_agg(block, '' ORDER BY block_no) AS file_text FROM rendered GROUP BY draft_id) f
  ON f.draft_id = r.draft_id"""

_FIELD_LIST = ", ".join(f"'{f}'" for f in docs.INSIGHT_FIELDS)

INSIGHT_ENTRIES_CTE = f"""pairs AS (
  SELECT doc_id, p.i, p.k, p.v FROM insight_docs,
    LATERAL (SELECT generate_subscripts(json_keys(body), 1) AS i, unnest(json_keys(body)) AS k,
                    unnest(json_extract(body, '$.*'))::VARCHAR AS v) p
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
keyed AS (
  SELECT doc_id, k AS app, min(i) AS first_i, arg_max(v, i) AS v FROM pairs GROUP BY doc_id, k),
entries AS (
  SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY first_i) - 1 AS INTEGER) AS key_pos, app,
    CASE WHEN json_type(v) = 'OBJECT' THEN v END AS obj FROM keyed),
fields AS (
  SELECT doc_id, key_pos, app,
    CASE WHEN json_type(obj, '$.insights') = 'ARRAY' THEN json_extract_string(obj, '$.insights[*]') END AS insights,
    {num_sql("json_extract_string(obj, '$.confidence')")} AS confidence,
    json_extract_string(obj, '$.category') AS category, json_extract_string(obj, '$.rating') AS rating,
    json_extract_string(obj, '$.reviews') AS reviews, json_extract_string(obj, '$.installs') AS installs,
    json_extract_string(obj, '$.price') AS price,
    list_filter([{_FIELD_LIST}], lambda f: list_contains(coalesce(json_keys(obj), []), f)) AS field_present
  FROM entries),
normalized AS (
  SELECT doc_id, app, key_pos,
    CASE WHEN NOT list_contains(field_present, 'category') THEN 'Unknown' ELSE coalesce(category, 'None') END AS category,
    least(coalesce({num_sql('rating')}, 0.0), 5.0) AS rating,
    {compact_sql('reviews')} AS reviews, {compact_sql('installs')} AS installs,
    coalesce({num_sql('price')}, 0.0) AS price, confidence, insights
  FROM fields)"""

NORMALIZE_INSIGHTS_SQL = f"WITH {INSIGHT_ENTRIES_CTE}\nSELECT * FROM normalized"

APP_LOOKUP_SQL = f"WITH {INSIGHT_ENTRIES_CTE}\nSELECT * FROM normalized WHERE app = '{DEFAULT_LOOKUP_APP}'"

INSIGHT_LEADERBOARD_SQL = f"""WITH {INSIGHT_ENTRIES_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rating DESC, doc_id, key_pos) AS INTEGER) AS rank,
    doc_id, app, category, rating, reviews, installs, price FROM normalized)
WHERE rank <= {LEADERBOARD_SIZE}"""

APP_INDEX_SQL = f"""WITH {INSIGHT_ENTRIES_CTE}
SELECT CAST(row_number() OVER (ORDER BY app) AS INTEGER) AS pos, app, count(*) AS docs
FROM entries GROUP BY app"""

APP_REPORT_SQL = f"""WITH {INSIGHT_ENTRIES_CTE},
board AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY rating DESC, doc_id, key_pos) AS INTEGER) AS rank, * FROM normalized)
  WHERE rank <= {LEADERBOARD_SIZE})
SELECT rank, app,
  '| ' || app || ' | ' || category || ' | ' || CAST(rating AS VARCHAR) || ' | ' || format('{{:,}}', reviews) || ' | '
    || format('{{:,}}', installs) || ' | $' || printf('%.2f', price) || ' |' AS table_row,
  '### ' || app || chr(10)
    || coalesce(array_to_string(list_transform(insights, lambda b: '- ' || b || chr(10)), ''), '')
    || '- Confidence: ' || coalesce(CAST(CAST(trunc(confidence * 100) AS BIGINT) AS VARCHAR) || '%', 'n/a') || chr(10)
    AS section
FROM board"""

INSIGHT_DOCS_SCAN_SQL = f"""WITH {INSIGHT_ENTRIES_CTE}
SELECT doc_id, key_pos, app, insights, confidence, category, rating, reviews, installs, price, field_present
FROM fields"""
