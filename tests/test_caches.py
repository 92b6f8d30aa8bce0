"""Models built in workers belong to their factory, and late first deliveries are kept."""

from __future__ import annotations

import datetime as dt

from growthlens.operators.generation import generate
from growthlens.session import factory_key


def _answering(word: str):
    return lambda: lambda prompts: [(word, None) for _ in prompts]


def test_each_factory_gives_only_its_own_answers(spark):
    prompts = spark.createDataFrame([(str(i),) for i in range(20)], "prompt string").repartition(4)
    for word in ("one", "two", "three", "four"):
        answers = generate(prompts, factory=_answering(word)).select("completion").distinct().collect()
        assert [a["completion"] for a in answers] == [word]


def test_factory_key_tells_factories_apart():
    assert factory_key(_answering("a")) == factory_key(_answering("a"))
    assert factory_key(_answering("a")) != factory_key(_answering("b"))


def test_stream_keeps_a_first_delivery_that_is_weeks_late(spark, tmp_path):
    from growthlens.sources.tables import SCHEMAS
    from growthlens.streaming.appstore import read_appstore_clean, start_appstore_clean

    def deliver(name: str, fetch_id: int, day: int) -> None:
        at = dt.datetime(2026, 3, day)
        line = {"fetch_id": fetch_id, "app_id": fetch_id, "country": "us", "requested_at": at, "received_at": at,
                "attempt": 1, "status": 200, "body": f'{{"name": "App {fetch_id}"}}'}
        schema = SCHEMAS["appstore_fetches"]
        row = tuple(line[c] for c in spark.createDataFrame([], schema).columns)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        start_appstore_clean(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()

    deliver("new", 1, 28)
    deliver("late", 2, 2)
    deliver("copy", 2, 2)
    assert read_appstore_clean(spark, str(tmp_path / "out")).count() == 2
