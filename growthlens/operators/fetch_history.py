"""What the App Store fetch log tells over time: how retries went, and how listings changed.

One app can hold a large share of the log, so both jobs shrink its lines in pieces (per status,
per day) before anything is gathered for the whole app.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.json_text import json_kind, numbers_as_text, parse
from growthlens.functions.numeric import num_or, strip_ws
from growthlens.operators.appstore import OK_STATUS, distinct_lines

LISTING_FIELDS = ("App", "Category", "Price")
_VERSION_KEY = ("app_id", "country")


def retry_outcomes(fetches: DataFrame) -> DataFrame:
    """Per app id: requests made, how its retries ended, and how long the first success took.

    Redelivered lines count once. An app without a success has no success time.
    """
    lines = distinct_lines(fetches.select("fetch_id", "app_id", "status", "attempt", "requested_at", "received_at"))
    by_status = lines.groupBy("app_id", "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.min("requested_at").alias("requested_at"),
        F.min("received_at").alias("received_at"),
    )
    retried = F.when(F.col("retries") > 0, F.struct("status", "retries"))
    per_app = by_status.groupBy("app_id").agg(
        F.sum("lines").alias("attempts"),
        F.sort_array(F.collect_list(retried)).alias("retry_statuses"),
        F.min(F.when(F.col("status") == OK_STATUS, F.col("received_at"))).alias("first_success_at"),
        F.min("requested_at").alias("first_request_at"),
    )
    micros = F.unix_micros("first_success_at") - F.unix_micros("first_request_at")
    return per_app.withColumn("seconds_to_success", micros / 1e6).drop("first_request_at")


def _joined_runs(rows: DataFrame, within: tuple[str, ...]) -> DataFrame:
    """Neighbouring rows with equal listing fields made one, which keeps the first row's id and time."""
    order = Window.partitionBy(*within).orderBy("valid_from", "fetch_id")
    now = F.struct(*LISTING_FIELDS)
    starts = (~F.lag(now).over(order).eqNullSafe(now)).cast("long")
    numbered = rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    first = F.min(F.struct("valid_from", "fetch_id")).alias("first")
    runs = numbered.groupBy(*within, "_run", *LISTING_FIELDS).agg(first, F.sum("fetches").alias("fetches"))
    return runs.select(*within, *LISTING_FIELDS, "first.fetch_id", "first.valid_from", "fetches")


def listing_history(fetches: DataFrame) -> DataFrame:
    """The versions of every app's listing per storefront, each with the time it was valid.

    A version lasts while successive answers agree in name, category and price; a value that comes
    back later starts a new one. Only answers that name the app count, in the order of their
    requests. Runs are first found within each day, so that a much-requested app leaves few rows
    to compare across days.
    """
    body = F.col("body")
    usable = (F.col("status") == OK_STATUS) & (json_kind(body) == "object")
    fields = parse(numbers_as_text(body), "name string, category string, price string")
    answers = distinct_lines(
        fetches.where(usable)
        .select("app_id", F.lower(strip_ws("country")).alias("country"), "fetch_id", F.col("requested_at").alias("valid_from"), fields.alias("r"))
        .select(*_VERSION_KEY, "fetch_id", "valid_from", "r.*")
        .where(F.col("name").isNotNull())
    )
    listings = answers.select(
        *_VERSION_KEY, "fetch_id", "valid_from", F.col("name").alias("App"), F.col("category").alias("Category"),
        num_or("price", 0.0).alias("Price"), F.lit(1).cast("long").alias("fetches"), F.to_date("valid_from").alias("_day"),
    )
    versions = _joined_runs(_joined_runs(listings, (*_VERSION_KEY, "_day")), _VERSION_KEY)
    following = F.lead("valid_from").over(Window.partitionBy(*_VERSION_KEY).orderBy("valid_from", "fetch_id"))
    return versions.withColumn("valid_to", following).select(
        *_VERSION_KEY, "fetch_id", *LISTING_FIELDS, "valid_from", "valid_to", "fetches"
    )
