"""Streams over input landed in waves, with restarts, end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from growthlens.plans import campaigns, catalog
from growthlens.streaming.appstore import read_appstore_clean, start_appstore_clean
from growthlens.streaming.campaigns import read_campaign_metrics, start_campaign_metrics
from growthlens.streaming.listings import read_play_listings_clean, start_play_listings_clean


def _land(folder: str, table: pa.Table, wave: int) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"part-{wave:03d}.parquet"))


def _same(got, want) -> None:
    got = got.select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_play_stream_survives_restarts(spark, small_dir):
    table = pq.read_table(f"{small_dir}/play_listings.parquet").sort_by("loaded_at")
    root = tempfile.mkdtemp(prefix="play-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    third = table.num_rows // 3 + 1
    for wave in range(3):
        _land(landing, table.slice(wave * third, third), wave)
        start_play_listings_clean(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _same(read_play_listings_clean(spark, out), catalog.play_listings_ingest(spark, small_dir))


def test_appstore_stream_drops_redelivered_lines(spark, small_dir):
    table = pq.read_table(f"{small_dir}/appstore_fetches.parquet")
    root = tempfile.mkdtemp(prefix="appstore-stream-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    half = table.num_rows // 2
    first, second = table.slice(0, half), table.slice(half)
    # The second wave also carries copies of a few lines from the first.
    second = pa.concat_tables([second, first.slice(0, 10)])
    _land(landing, first, 0)
    start_appstore_clean(spark, landing, out, ckpt).awaitTermination()
    _land(landing, second, 1)
    start_appstore_clean(spark, landing, out, ckpt).awaitTermination()
    _same(read_appstore_clean(spark, out), catalog.appstore_clean(spark, small_dir))


def test_campaign_stream_upserts_by_workbook(spark, small_dir):
    sheets = pq.read_table(f"{small_dir}/workbook_sheets.parquet").sort_by("uploaded_at")
    rows = pq.read_table(f"{small_dir}/sheet_rows.parquet")
    files = pc.unique(sheets["file_id"]).to_pylist()
    waves = [files[i::3] for i in range(3)]
    root = tempfile.mkdtemp(prefix="campaign-stream-")
    out, work = f"{root}/out", f"{root}/work"
    for wave, ids in enumerate(waves):
        _land(f"{root}/sheets", sheets.filter(pc.is_in(sheets["file_id"], pa.array(ids))), wave)
        wave_rows = rows.filter(pc.is_in(rows["file_id"], pa.array(ids)))
        # Half of this wave's rows land now, the rest one wave later (rows after their sheet).
        n = wave_rows.num_rows // 2
        _land(f"{root}/rows", wave_rows.slice(0, n), 2 * wave)
        start_campaign_metrics(spark, f"{root}/sheets", f"{root}/rows", out, work).awaitTermination()
        _land(f"{root}/rows", wave_rows.slice(n), 2 * wave + 1)
    start_campaign_metrics(
        spark, f"{root}/sheets", f"{root}/rows", out, work, max_files_per_trigger=1
    ).awaitTermination()
    _same(read_campaign_metrics(spark, out), campaigns.campaign_metrics(spark, small_dir))


def test_campaign_batches_score_each_row_once(spark, small_dir):
    """A batch that runs again after a stop replaces its own rows, and others stay as they are."""
    root = tempfile.mkdtemp(prefix="campaign-once-")
    for name in ("workbook_sheets", "sheet_rows"):
        _land(f"{root}/{name}", pq.read_table(f"{small_dir}/{name}.parquet"), 0)
    places = (f"{root}/workbook_sheets", f"{root}/sheet_rows", f"{root}/out")
    start_campaign_metrics(spark, *places, f"{root}/first").awaitTermination()
    # Without its checkpoint the stream starts over, as after a stop before the first commit.
    start_campaign_metrics(spark, *places, f"{root}/second").awaitTermination()
    rows = spark.read.parquet(f"{root}/out/rows")
    assert rows.count() == pq.read_table(f"{small_dir}/sheet_rows.parquet").num_rows
    _same(read_campaign_metrics(spark, f"{root}/out"), campaigns.campaign_metrics(spark, small_dir))
