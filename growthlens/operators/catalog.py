"""The unified app catalog: both stores in one schema, first row per app, rankings, counts.

Keyed de-duplication first finds the winning rows by hash aggregation over narrow rows, which
is combined on each map task before the shuffle: an app listed a million times costs one partial
row per task, not a million-row sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.formatting import plain_decimal
from growthlens.functions.numeric import num_or
from growthlens.operators.shared import top_ranked

PLAY, APPSTORE = "play", "appstore"

CATALOG_COLUMNS: tuple[str, ...] = (
    "source",
    "src_id",
    "elem_pos",
    "App",
    "Category",
    "Rating",
    "Reviews",
    "Installs",
    "Price",
)
TOP_APPS = 10
TOP_CATEGORIES = 10


def play_rows(light: DataFrame, description: Column | None = None) -> DataFrame:
    """Lightly cleaned Play lines in the catalog schema (plus an optional description)."""
    return light.select(
        F.lit(PLAY).alias("source"),
        F.col("row_id").alias("src_id"),
        F.lit(0).alias("elem_pos"),
        F.col("app").alias("App"),
        F.col("category").alias("Category"),
        F.col("rating").alias("Rating"),
        F.col("reviews").alias("Reviews"),
        F.col("installs").cast("string").alias("Installs"),
        F.col("price").alias("Price"),
        (description if description is not None else F.lit(None).cast("string")).alias("description"),
    )


def appstore_rows(cleaned: DataFrame, description: Column | None = None) -> DataFrame:
    """Cleaned App Store records in the catalog schema (reviews written as '318.0')."""
    return cleaned.select(
        F.lit(APPSTORE).alias("source"),
        F.col("fetch_id").alias("src_id"),
        F.col("elem_pos").cast("int").alias("elem_pos"),
        "App",
        "Category",
        "Rating",
        plain_decimal("Reviews").alias("Reviews"),
        "Installs",
        "Price",
        (description if description is not None else F.lit(None).cast("string")).alias("description"),
    )


def unify(play: DataFrame, appstore: DataFrame) -> DataFrame:
    """Both stores in one table, Play first, with no de-duplication across stores."""
    return play.unionByName(appstore)


# File order as one number, which hash aggregation can compare: ids, then places in a response.
_ORDER = "CAST(src_id AS DECIMAL(20, 0)) * 10000000000BD + elem_pos"


def first_per_app(catalog: DataFrame) -> DataFrame:
    """The first row in file order per store and exact app name; rows without a name dropped.

    The first rows are found on their names and places alone; the other columns are only fetched for
    them.
    """
    named = catalog.where(F.col("App").isNotNull()).withColumn("_order", F.expr(_ORDER))
    first = named.groupBy("source", "App").agg(F.min("_order").alias("_order"))
    return named.join(first.select("source", "_order"), ["source", "_order"], "left_semi").select(*catalog.columns)


def cross_store(firsts: DataFrame) -> DataFrame:
    """Apps listed in both stores, each store's category, rating and price side by side."""
    play = firsts.where(F.col("source") == PLAY).select(
        "App",
        F.col("Category").alias("play_category"),
        F.col("Rating").alias("play_rating"),
        F.col("Price").alias("play_price"),
    )
    store = firsts.where(F.col("source") == APPSTORE).select(
        "App",
        F.col("Category").alias("appstore_category"),
        F.col("Rating").alias("appstore_rating"),
        F.col("Price").alias("appstore_price"),
    )
    return play.join(store, "App")


def category_counts(catalog: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per exact category text (and optional extra keys); NULL categories excluded."""
    return (
        catalog.where(F.col("Category").isNotNull())
        .groupBy(*by, "Category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


def top_categories(counts: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The k largest categories, ties by category text."""
    top = top_ranked(counts, [F.col("count").desc(), F.col("Category").asc()], k)
    return top.select("rank", "Category", "count")


def top_apps(firsts: DataFrame, k: int = TOP_APPS) -> DataFrame:
    """The k best apps by rating, then installs; Play before App Store, then file order.

    Ratings are taken as given (not capped), so a corrupt 19 ranks first.
    """
    scored = firsts.withColumn("Installs", num_or("Installs", 0.0)).withColumn(
        "_store", F.when(F.col("source") == PLAY, 0).otherwise(1)
    )
    order = [
        F.col("Rating").desc(),
        F.col("Installs").desc(),
        F.col("_store").asc(),
        F.col("src_id").asc(),
        F.col("elem_pos").asc(),
    ]
    return top_ranked(scored, order, k).drop("_store")
