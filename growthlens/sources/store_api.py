"""Fetch App Store details for a table of app ids, spread over executors with bounded concurrency.

Each request row goes to a *transport*: a callable that takes the row (a mapping with at
least app_id and country) and returns (HTTP status, body text). A transport factory runs
once per Python worker, so connections and credentials are set up once. Concurrency is
bounded twice: by the number of partitions working at once and by `max_in_flight`
threads per partition. Results carry status, body and error as data; the raw log they
form is what `growthlens.operators.appstore` parses.

Task retries repeat requests, so save the result (for example with
`growthlens.operators.shared.saved`) before using it more than once.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from growthlens.session import factory_key

Transport = Callable[[Mapping[str, Any]], tuple[int, str]]
TransportFactory = Callable[[], Transport]

RETRY_STATUSES = (429, 500, 502, 503, 504)
DEFAULT_COUNTRY = "us"

_TRANSPORTS: dict[str, Transport] = {}


def http_transport(
    base_url: str,
    headers: Mapping[str, str] | None = None,
    timeout: float = 10.0,
    retries: int = 3,
    backoff: float = 1.0,
) -> TransportFactory:
    """GET `{base_url}/{app_id}?country=..` with a timeout and retries on throttling and 5xx."""
    fixed_headers = dict(headers or {})

    def factory() -> Transport:
        def call(row: Mapping[str, Any]) -> tuple[int, str]:
            url = f"{base_url.rstrip('/')}/{int(row['app_id'])}?country={row.get('country') or DEFAULT_COUNTRY}"
            attempt = 0
            while True:
                request = urllib.request.Request(url, headers=fixed_headers)
                try:
                    with urllib.request.urlopen(request, timeout=timeout) as resp:
                        return resp.status, resp.read().decode("utf-8", "replace")
                except urllib.error.HTTPError as err:
                    status, body = err.code, err.read().decode("utf-8", "replace")
                if status not in RETRY_STATUSES or attempt >= retries:
                    return status, body
                attempt += 1
                time.sleep(backoff * 2 ** (attempt - 1))

        return call

    return factory


def _transport_for(key: str, factory: TransportFactory) -> Transport:
    if key not in _TRANSPORTS:
        _TRANSPORTS[key] = factory()
    return _TRANSPORTS[key]


FETCH_COLUMNS = (
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("requested_at", TimestampType()),
    StructField("received_at", TimestampType()),
)


def fetch_app_details(
    requests: DataFrame,
    transport: TransportFactory,
    country: str = DEFAULT_COUNTRY,
    partitions: int | None = None,
    max_in_flight: int = 4,
) -> DataFrame:
    """One fetch result per distinct request row (app_id, country and any extra columns).

    A transport error becomes a row with NULL status and the error text, never a failed task.
    """
    if "country" not in requests.columns:
        requests = requests.withColumn("country", F.lit(country))
    source = requests.dropDuplicates(["app_id", "country"])
    if partitions:
        source = source.repartition(partitions, "app_id")
    schema = StructType([*source.schema.fields, *FETCH_COLUMNS])

    key = factory_key(transport)

    def one(call: Transport, row: Mapping[str, Any]) -> tuple:
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = call(row)
            error = None
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return status, body, error, started, finished

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = _transport_for(key, transport)
        with ThreadPoolExecutor(max_workers=max_in_flight) as pool:
            for pdf in batches:
                rows = pdf.to_dict("records")
                results = list(pool.map(lambda r: one(call, r), rows))
                out = pdf.copy()
                for i, name in enumerate(("status", "body", "error", "requested_at", "received_at")):
                    out[name] = [r[i] for r in results]
                out["status"] = out["status"].astype("Int32")
                yield out

    return source.mapInPandas(run, schema)


def empty_object_on_failure(body: str | None, status: int | None) -> str:
    """The store client's reading of a response: the body on 200, else an empty object."""
    return body if status == 200 and body is not None else json.dumps({})
