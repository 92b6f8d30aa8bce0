"""App catalog jobs over a data folder holding `play_listings` and `appstore_fetches`.

Each job takes (spark, data_dir) and returns a lazy DataFrame. The `*_SQL` constants state
the same results in DuckDB SQL and serve as the reference the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.json_text import parse
from growthlens.operators import appstore as store
from growthlens.operators import catalog as cat
from growthlens.operators import fetch_history, leaf_fields
from growthlens.operators import listings as play
from growthlens.operators.prompts import app_prompt
from growthlens.operators.reports import category_report_row, category_report_rows
from growthlens.plans.sql_fragments import compact_sql, num_sql, trim_sql, trunc_sql
from growthlens.session import shared_root
from growthlens.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_listings")


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appstore_fetches")


def play_listings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light cleaning of every Play Store line."""
    return play.light_clean(_listings(spark, data_dir))


def play_listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict cleaning: copies and keyless lines removed, every measure typed."""
    return play.strict_clean(_listings(spark, data_dir))


def play_listings_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines strict cleaning removes, and why."""
    return play.strict_clean_counts(_listings(spark, data_dir))


def listing_value_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All store-value parsers side by side on every raw line."""
    return play.value_parsing(_listings(spark, data_dir))


def play_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of exact-copy Play Store lines."""
    return play.duplicate_groups(_listings(spark, data_dir))


def appstore_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw record per returned app in the fetch log."""
    return store.records(_fetches(spark, data_dir))


def appstore_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-200 fetch lines whose body could not be parsed."""
    return store.quarantined(_fetches(spark, data_dir))


def appstore_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """App Store records in the Play schema."""
    return store.clean(store.records(_fetches(spark, data_dir)))


def appstore_leaf_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every App Store payload, whatever it is called and however deep it lies."""
    return leaf_fields.leaf_fields(_fetches(spark, data_dir))


def appstore_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every App Store payload as one row, with a dotted column for each field that any of them has."""
    return leaf_fields.flatten(appstore_leaf_fields(spark, data_dir))


def appstore_latest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current App Store record per app id."""
    return store.latest_per_app(_fetches(spark, data_dir))


def appstore_fetch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, retry outcomes and time to the first success of every App Store app."""
    return fetch_history.retry_outcomes(_fetches(spark, data_dir))


def appstore_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each App Store app changed its name, category or price, per storefront."""
    return fetch_history.listing_history(_fetches(spark, data_dir))


def catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stores in the catalog schema, with each listing's description kept for prompts."""
    light = play.light_clean(_listings(spark, data_dir), keep=("description",))
    play_side = cat.play_rows(light, F.col("description"))
    cleaned = store.clean(store.records(_fetches(spark, data_dir), payload=True), keep=("payload",))
    description = parse(F.col("payload"), "description string")["description"]
    return cat.unify(play_side, cat.appstore_rows(cleaned, description))


def unified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lightly cleaned Play rows and cleaned App Store rows in one table."""
    listings = _listings(spark, data_dir)
    play_side = cat.play_rows(play.light_clean(listings))
    store_side = cat.appstore_rows(store.clean(store.records(_fetches(spark, data_dir))))
    return cat.unify(play_side, store_side).select(*cat.CATALOG_COLUMNS)


def catalog_first_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row per store and app name."""
    return cat.first_per_app(unified_catalog(spark, data_dir))


def cross_store_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps listed in both stores, side by side."""
    return cat.cross_store(catalog_first_per_app(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows per category."""
    return cat.category_counts(unified_catalog(spark, data_dir))


def category_counts_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows per store and category."""
    return cat.category_counts(unified_catalog(spark, data_dir), by=("source",)).select("source", "Category", "count")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest catalog categories."""
    return cat.top_categories(category_counts(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markdown catalog report: total rows and the top ten categories."""
    # Counts per category with the NULL group kept, saved once: the total and the top ten
    # both come from this small table, so the catalog is read and parsed a single time.
    shared_root(spark)
    counts = (
        unified_catalog(spark, data_dir)
        .groupBy("Category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .checkpoint(eager=True)
    )
    return category_report_row(counts, cat.top_categories(counts.where(F.col("Category").isNotNull())))


def category_report_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog report of each store on its own."""
    counts = unified_catalog(spark, data_dir).groupBy("source", "Category").agg(F.count(F.lit(1)).alias("count"))
    return category_report_rows(counts, "source", cat.TOP_CATEGORIES)


def _top_apps_with_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top apps, ranked on narrow rows, with descriptions fetched for the winners only.

    Descriptions can be long, so they are not carried through the de-duplication shuffle;
    the k winning rows (a bounded, broadcast side) pick theirs out of the raw tables.
    """
    # Ten rows, saved once so the id lists and the final join do not each re-rank the catalog.
    shared_root(spark)
    top = cat.top_apps(catalog_first_per_app(spark, data_dir)).checkpoint(eager=True)
    ids = top.select("source", "src_id", "elem_pos")
    play_ids = ids.where(F.col("source") == cat.PLAY).select(F.col("src_id").alias("row_id"))
    store_ids = ids.where(F.col("source") == cat.APPSTORE).select(F.col("src_id").alias("fetch_id"))
    play_desc = (
        _listings(spark, data_dir)
        .join(F.broadcast(play_ids), "row_id", "left_semi")
        .select(F.lit(cat.PLAY).alias("source"), F.col("row_id").alias("src_id"), F.lit(0).alias("elem_pos"), "description")
    )
    store_recs = store.records(_fetches(spark, data_dir).join(F.broadcast(store_ids), "fetch_id", "left_semi"), payload=True)
    store_desc = store_recs.select(
        F.lit(cat.APPSTORE).alias("source"),
        F.col("fetch_id").alias("src_id"),
        "elem_pos",
        parse(F.col("payload"), "description string")["description"].alias("description"),
    )
    descriptions = play_desc.unionByName(store_desc)
    return top.join(descriptions, ["source", "src_id", "elem_pos"], "left")


def top_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best apps across both stores."""
    return cat.top_apps(catalog_first_per_app(spark, data_dir)).select(
        "rank", "source", "App", "Category", "Rating", "Reviews", "Installs", "Price"
    )


def app_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market-insight prompt of each top app."""
    top = _top_apps_with_description(spark, data_dir)
    return top.select("rank", "App", app_prompt().alias("prompt"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_COPY_KEY = ", ".join(play.LISTING_COLUMNS)

_PLAY_LIGHT = f"""SELECT row_id, app, category, coalesce({num_sql('rating')}, 0.0) AS rating, reviews, size,
  TRY_CAST(nullif(regexp_extract(translate(installs, ',+', ''), '[0-9]+'), '') AS BIGINT) AS installs, type,
  coalesce({num_sql("replace(price, '$', '')")}, 0.0) AS price
FROM play_listings"""

PLAY_LISTINGS_INGEST_SQL = _PLAY_LIGHT

_NO_SEPARATORS = "translate(installs, ',+', '')"
_SIZE_WITHOUT_M = "replace(size, 'M', '')"
_SIZE_WITHOUT_K = "replace(size, 'k', '')"
_PRICE_WITHOUT_DOLLAR = "replace(price, '$', '')"
_STRICT_INSTALLS = f"coalesce({trunc_sql(num_sql(_NO_SEPARATORS))}, 0)"
_SIZE_MB = (
    f"(CASE WHEN contains(size, 'M') THEN {num_sql(_SIZE_WITHOUT_M)} "
    f"WHEN contains(size, 'k') THEN {num_sql(_SIZE_WITHOUT_K)} / 1024.0 END)"
)
_PRICE = f"coalesce({num_sql(_PRICE_WITHOUT_DOLLAR)}, 0.0)"
_REVIEWS = f"coalesce({trunc_sql(num_sql('reviews'))}, 0)"

PLAY_LISTINGS_CLEAN_SQL = f"""SELECT row_id, app, category, rating, {_REVIEWS} AS reviews, {_SIZE_MB} AS size_mb,
  {_STRICT_INSTALLS} AS installs, CASE WHEN {_PRICE} > 0 THEN 'Paid' ELSE 'Free' END AS type, {_PRICE} AS price
FROM (SELECT {_COPY_KEY}, min(row_id) AS row_id FROM play_listings GROUP BY ALL)
WHERE app IS NOT NULL AND category IS NOT NULL"""

LISTING_VALUE_PARSING_SQL = f"""SELECT row_id,
  TRY_CAST(nullif(regexp_extract(translate(installs, ',+', ''), '[0-9]+'), '') AS BIGINT) AS installs_digits,
  {_STRICT_INSTALLS} AS installs_strict, {_PRICE} AS price, {_SIZE_MB} AS size_mb, {_REVIEWS} AS reviews_count,
  {compact_sql('reviews')} AS reviews_compact, {compact_sql('installs')} AS installs_compact,
  least(coalesce({num_sql('rating')}, 0.0), 5.0) AS rating_capped
FROM play_listings"""

PLAY_DUPLICATE_AUDIT_SQL = f"""SELECT min(row_id) AS first_row_id, app, count(*) AS copies
FROM play_listings GROUP BY {_COPY_KEY} HAVING count(*) > 1"""

_FIELDS = ", ".join(f"json_extract_string(payload, '$.{f}') AS {f}" for f in store.RECORD_FIELDS)
_HEAD = f"left({trim_sql('body')}, 1)"

APPSTORE_RECORDS_CTE = f"""lines AS (SELECT DISTINCT ON (fetch_id) * FROM appstore_fetches),
elems AS (
  SELECT fetch_id, app_id, status, 0 AS elem_pos, NULL::VARCHAR AS payload FROM lines WHERE status <> 200
  UNION ALL
  SELECT fetch_id, app_id, status, 0, body FROM lines
  WHERE status = 200 AND json_valid(body) AND {_HEAD} = '{{'
  UNION ALL
  SELECT fetch_id, app_id, status, e.pos - 1, e.item FROM lines,
    LATERAL (SELECT generate_subscripts(json_extract(body, '$[*]'), 1) AS pos,
                    unnest(json_extract(body, '$[*]'))::VARCHAR AS item) e
  WHERE status = 200 AND json_valid(body) AND {_HEAD} = '[' AND left(e.item, 1) = '{{'),
recs AS (SELECT fetch_id, elem_pos, app_id, status, {_FIELDS} FROM elems)"""

APPSTORE_RECORDS_SQL = f"""WITH {APPSTORE_RECORDS_CTE}
SELECT fetch_id, elem_pos, app_id, status, name, category, rating, reviews, installs, price FROM recs"""

_STORE_PRICE = f"coalesce({num_sql('price')}, 0.0)"
APPSTORE_CLEAN_CTE = f"""{APPSTORE_RECORDS_CTE},
clean AS (
  SELECT fetch_id, elem_pos, name AS App, category AS Category, coalesce({num_sql('rating')}, 0.0) AS Rating,
    coalesce({num_sql('reviews')}, 0.0) AS Reviews, installs AS Installs, {_STORE_PRICE} AS Price,
    CASE WHEN {_STORE_PRICE} > 0 THEN 'Paid' ELSE 'Free' END AS Type
  FROM recs)"""

APPSTORE_CLEAN_SQL = f"WITH {APPSTORE_CLEAN_CTE}\nSELECT * FROM clean"

_BODY_PRICE = "json_extract_string(body, '$.price')"
_LATEST_PRICE = f"coalesce({num_sql(_BODY_PRICE)}, 0.0)"
APPSTORE_LATEST_FETCH_SQL = f"""WITH lines AS (SELECT DISTINCT ON (fetch_id) * FROM appstore_fetches),
counts AS (SELECT app_id, count(*) AS fetches FROM lines GROUP BY app_id),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY requested_at DESC, fetch_id DESC) AS rn
  FROM lines WHERE status = 200 AND json_valid(body) AND {_HEAD} = '{{')
SELECT c.app_id, c.fetch_id, c.requested_at, json_extract_string(body, '$.name') AS App,
  json_extract_string(body, '$.category') AS Category,
  coalesce({num_sql("json_extract_string(body, '$.rating')")}, 0.0) AS Rating,
  coalesce({num_sql("json_extract_string(body, '$.reviews')")}, 0.0) AS Reviews,
  {_LATEST_PRICE} AS Price, CASE WHEN {_LATEST_PRICE} > 0 THEN 'Paid' ELSE 'Free' END AS Type, n.fetches
FROM cand c JOIN counts n ON n.app_id = c.app_id WHERE c.rn = 1"""

APPSTORE_FETCH_RETRIES_SQL = """WITH lines AS (SELECT DISTINCT ON (fetch_id) * FROM appstore_fetches),
retried AS (
  SELECT app_id, list(row(status, retries) ORDER BY status) AS retry_statuses
  FROM (SELECT app_id, status, count(*) AS retries FROM lines WHERE attempt > 1 GROUP BY ALL) GROUP BY app_id),
apps AS (
  SELECT app_id, count(*) AS attempts, min(received_at) FILTER (status = 200) AS first_success_at,
    min(requested_at) AS first_request_at
  FROM lines GROUP BY app_id)
SELECT app_id, attempts, coalesce(retry_statuses, []) AS retry_statuses, first_success_at,
  (epoch_us(first_success_at) - epoch_us(first_request_at)) / 1e6 AS seconds_to_success
FROM apps LEFT JOIN retried USING (app_id)"""

APPSTORE_LISTING_HISTORY_SQL = f"""WITH answers AS (
  SELECT DISTINCT ON (fetch_id) app_id, lower({trim_sql('country')}) AS country, fetch_id, requested_at,
    json_extract_string(body, '$.name') AS App, json_extract_string(body, '$.category') AS Category,
    {_LATEST_PRICE} AS Price
  FROM appstore_fetches WHERE status = 200 AND json_valid(body) AND {_HEAD} = '{{'),
marked AS (
  SELECT *, (App, Category, Price) IS DISTINCT FROM lag((App, Category, Price)) OVER w AS starts
  FROM answers WHERE App IS NOT NULL WINDOW w AS (PARTITION BY app_id, country ORDER BY requested_at, fetch_id)),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY app_id, country ORDER BY requested_at, fetch_id) AS run FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY app_id, country, run) AS fetches FROM numbered)
SELECT app_id, country, fetch_id, App, Category, Price, requested_at AS valid_from,
  lead(requested_at) OVER (PARTITION BY app_id, country ORDER BY requested_at, fetch_id) AS valid_to, fetches
FROM sized WHERE starts"""

_PLAIN_REVIEWS = (
    "CASE WHEN Reviews = floor(Reviews) AND abs(Reviews) < 1e18 "
    "THEN CAST(CAST(Reviews AS HUGEINT) AS VARCHAR) || '.0' ELSE CAST(Reviews AS VARCHAR) END"
)

UNIFIED_CTE = f"""{APPSTORE_CLEAN_CTE},
play_light AS ({_PLAY_LIGHT}),
unified AS (
  SELECT 'play' AS source, row_id AS src_id, 0 AS elem_pos, app AS App, category AS Category, rating AS Rating,
    reviews AS Reviews, CAST(installs AS VARCHAR) AS Installs, price AS Price FROM play_light
  UNION ALL
  SELECT 'appstore', fetch_id, elem_pos, App, Category, Rating, {_PLAIN_REVIEWS}, Installs, Price FROM clean),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, App ORDER BY src_id, elem_pos) AS rn
    FROM unified WHERE App IS NOT NULL) WHERE rn = 1),
counts AS (SELECT Category, count(*) AS count FROM unified WHERE Category IS NOT NULL GROUP BY Category)"""

UNIFIED_CATALOG_SQL = f"WITH {UNIFIED_CTE}\nSELECT * FROM unified"

CATALOG_FIRST_PER_APP_SQL = f"WITH {UNIFIED_CTE}\nSELECT * FROM firsts"

CROSS_STORE_APPS_SQL = f"""WITH {UNIFIED_CTE}
SELECT p.App, p.Category AS play_category, p.Rating AS play_rating, p.Price AS play_price,
  a.Category AS appstore_category, a.Rating AS appstore_rating, a.Price AS appstore_price
FROM firsts p JOIN firsts a ON p.App = a.App AND p.source = 'play' AND a.source = 'appstore'"""

CATEGORY_COUNTS_SQL = f"WITH {UNIFIED_CTE}\nSELECT Category, count FROM counts"

CATEGORY_COUNTS_BY_STORE_SQL = f"""WITH {UNIFIED_CTE}
SELECT source, Category, count(*) AS count FROM unified WHERE Category IS NOT NULL GROUP BY source, Category"""

TOP_CATEGORIES_SQL = f"""WITH {UNIFIED_CTE}
SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, Category) AS rank, Category, count FROM counts)
WHERE rank <= {cat.TOP_CATEGORIES}"""

TOP_APPS_SQL = f"""WITH {UNIFIED_CTE}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY Rating DESC, inst DESC, (source = 'play') DESC, src_id, elem_pos) AS rank,
    source, App, Category, Rating, Reviews, inst AS Installs, Price
  FROM (SELECT *, coalesce({num_sql('Installs')}, 0.0) AS inst FROM firsts))
WHERE rank <= {cat.TOP_APPS}"""
