"""Play Store export lines: light and strict cleaning, value parsing and copy detection.

Every step is either a projection (no shuffle) or one aggregation keyed on a digest of the
listing, which Spark pre-aggregates on each map task; a line copied thousands of times
collapses to one partial row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.numeric import (
    cap_rating,
    compact_number,
    installs_digits,
    installs_strict,
    num_or,
    parse_price,
    price_type,
    reviews_count,
    size_to_mb,
)

# Columns that make two export lines copies of each other (everything but the line's
# own position and load bookkeeping).
LISTING_COLUMNS: tuple[str, ...] = (
    "app",
    "category",
    "rating",
    "reviews",
    "size",
    "installs",
    "type",
    "price",
    "content_rating",
    "genres",
    "last_updated",
    "current_ver",
    "android_ver",
    "description",
)


def light_clean(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rating, installs and price for every line; nothing dropped, other text unchanged.

    Columns named in `keep` are carried along unchanged after the cleaned ones.
    """
    return listings.select(
        "row_id",
        "app",
        "category",
        num_or("rating", 0.0).alias("rating"),
        "reviews",
        "size",
        installs_digits("installs").alias("installs"),
        "type",
        parse_price("price").alias("price"),
        *keep,
    )


def _content_digest() -> Column:
    """A digest of all listing columns; lengths and a sign for null keep different lines apart."""
    part = lambda c: F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[part(c) for c in LISTING_COLUMNS]), 256))


def copy_groups(listings: DataFrame) -> DataFrame:
    """(row_id, copies, keyless) per group of exact copies: the lowest row_id, how many lines, no app or category.

    Lines are grouped by a digest, so none of their texts is shuffled.
    """
    keyless = F.col("app").isNull() | F.col("category").isNull()
    lines = listings.select("row_id", _content_digest().alias("digest"), keyless.alias("keyless"))
    groups = lines.groupBy("digest").agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies"), F.bool_or("keyless").alias("keyless")
    )
    return groups.drop("digest")


def strict_clean(listings: DataFrame) -> DataFrame:
    """Remove copies and keyless lines, type every measure and recompute free or paid."""
    kept = listings.join(copy_groups(listings).where(~F.col("keyless")).select("row_id"), "row_id", "left_semi")
    price = parse_price("price")
    return kept.select(
        "row_id",
        "app",
        "category",
        "rating",
        reviews_count("reviews").alias("reviews"),
        size_to_mb("size").alias("size_mb"),
        installs_strict("installs").alias("installs"),
        price_type(price).alias("type"),
        price.alias("price"),
    )


def strict_clean_counts(listings: DataFrame) -> DataFrame:
    """How many lines strict cleaning removes: exact copies and lines without app or category."""
    return copy_groups(listings).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("removed_copies"),
        F.count_if("keyless").cast("bigint").alias("keyless_lines"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("input_lines"),
    )


def value_parsing(listings: DataFrame) -> DataFrame:
    """Every store-value parser side by side on each raw line, for auditing the cleaners."""
    return listings.select(
        "row_id",
        installs_digits("installs").alias("installs_digits"),
        installs_strict("installs").alias("installs_strict"),
        parse_price("price").alias("price"),
        size_to_mb("size").alias("size_mb"),
        reviews_count("reviews").alias("reviews_count"),
        compact_number("reviews").alias("reviews_compact"),
        compact_number("installs").alias("installs_compact"),
        cap_rating("rating").alias("rating_capped"),
    )


def duplicate_groups(listings: DataFrame) -> DataFrame:
    """Groups of lines that are exact copies: first row_id, app and number of copies."""
    copied = copy_groups(listings).where(F.col("copies") > 1)
    return listings.select("row_id", "app").join(copied, "row_id").select(
        F.col("row_id").alias("first_row_id"), "app", "copies"
    )
