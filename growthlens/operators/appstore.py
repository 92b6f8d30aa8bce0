"""App Store fetch log: raw records, cleaning to the Play schema, latest record per app.

Bodies are parsed with Spark's JSON functions inside the JVM. Declaring every record
field as text keeps values as the store wrote them (strings as written, numbers in their
JSON spelling), so typing happens afterwards with the same parsers as the Play feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.json_text import json_kind, numbers_as_text, parse, without_strings
from growthlens.functions.numeric import num_or, price_type

RECORD_FIELDS: tuple[str, ...] = ("name", "category", "rating", "reviews", "installs", "price")
RECORD_SCHEMA = ", ".join(f"{f} string" for f in RECORD_FIELDS)

OK_STATUS = 200


def distinct_lines(fetches: DataFrame) -> DataFrame:
    """The log with redelivered lines (exact copies, same fetch_id) counted once."""
    return fetches.dropDuplicates(["fetch_id"])


def _elements(body: Column, kind: Column) -> Column:
    """(elem_pos, payload) for every JSON object the body holds, in order."""
    listed = F.when(kind == "object", F.concat(F.lit("["), body, F.lit("]"))).when(kind == "array", body)
    items = parse(numbers_as_text(listed), "array<string>")
    shapes = parse(without_strings(listed), "array<string>")
    typed = F.zip_with(items, shapes, lambda item, shape: F.when(shape.startswith("{"), item))
    indexed = F.transform(typed, lambda e, i: F.struct(i.alias("elem_pos"), e.alias("payload")))
    return F.filter(indexed, lambda e: e["payload"].isNotNull())


def records(fetches: DataFrame, dedupe: bool = True, payload: bool = False) -> DataFrame:
    """One raw record per returned app; with `payload`, its whole JSON object is kept for flattening.

    Non-200 lines give one empty record (the store client answers failures with an empty
    object); a 200 object body gives one record, an array body one per object element;
    unparseable 200 bodies give none (see `quarantined`). Fields are text: strings as written,
    numbers in their JSON spelling (also inside nested values, where they become strings).
    Bodies are parsed before redelivered lines are removed, so only the record's own fields
    are shuffled. Pass `dedupe=False` when such lines were already removed.
    """
    empty = F.array(F.struct(F.lit(0).alias("elem_pos"), F.lit(None).cast("string").alias("payload")))
    elems = F.when(F.col("status") != OK_STATUS, empty).otherwise(_elements(F.col("body"), json_kind(F.col("body"))))
    fields = parse(F.col("payload"), RECORD_SCHEMA)
    found = fetches.select("fetch_id", "app_id", "status", F.inline(elems)).select(
        "fetch_id",
        F.col("elem_pos").cast("int"),
        "app_id",
        "status",
        *[fields[f].alias(f) for f in RECORD_FIELDS],
        *(["payload"] if payload else []),
    )
    return found.dropDuplicates(["fetch_id", "elem_pos"]) if dedupe else found


def quarantined(fetches: DataFrame, dedupe: bool = True) -> DataFrame:
    """Status-200 lines whose body is not JSON, kept with their fetch_id for inspection."""
    bad = fetches.where((F.col("status") == OK_STATUS) & json_kind(F.col("body")).isNull())
    return (distinct_lines(bad) if dedupe else bad).select("fetch_id", "app_id", "received_at", "body")


def clean(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records mapped to the Play schema with numeric rating, reviews and price.

    Columns named in `keep` (such as the raw `payload`) are carried along at the end.
    """
    price = num_or("price", 0.0)
    return recs.select(
        "fetch_id",
        "elem_pos",
        F.col("name").alias("App"),
        F.col("category").alias("Category"),
        num_or("rating", 0.0).alias("Rating"),
        num_or("reviews", 0.0).alias("Reviews"),
        F.col("installs").alias("Installs"),
        price.alias("Price"),
        price_type(price).alias("Type"),
        *keep,
    )


def latest_per_app(fetches: DataFrame) -> DataFrame:
    """Current App Store record per app id: the newest request that returned an object.

    Late arrivals do not matter (requested_at decides), failures and arrays are ignored,
    and redelivered lines count once. A partial aggregation per app keeps a very popular
    app from gathering its whole log in one task.
    """
    fields = parse(numbers_as_text(F.col("body")), RECORD_SCHEMA)
    usable = (F.col("status") == OK_STATUS) & (json_kind(F.col("body")) == "object")
    narrow = ("name", "category", "rating", "reviews", "price")
    lines = distinct_lines(
        fetches.select(
            "app_id", "fetch_id", "requested_at", F.coalesce(usable, F.lit(False)).alias("usable"),
            *[F.when(usable, fields[f]).alias(f) for f in narrow],
        )
    )
    per_app = lines.groupBy("app_id").agg(
        F.max_by(
            F.when(F.col("usable"), F.struct("fetch_id", "requested_at", *narrow)),
            F.when(F.col("usable"), F.struct("requested_at", "fetch_id")),
        ).alias("latest"),
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
    )
    price = num_or("price", 0.0)
    return per_app.where(F.col("latest").isNotNull()).select("app_id", "latest.*", "fetches").select(
        "app_id",
        "fetch_id",
        "requested_at",
        F.col("name").alias("App"),
        F.col("category").alias("Category"),
        num_or("rating", 0.0).alias("Rating"),
        num_or("reviews", 0.0).alias("Reviews"),
        price.alias("Price"),
        price_type(price).alias("Type"),
        "fetches",
    )
