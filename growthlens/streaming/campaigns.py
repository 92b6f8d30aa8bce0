"""Incremental campaign metrics as workbook uploads arrive.

Both feeds (`workbook_sheets` and `sheet_rows`) are read as one stream. A row is conformed and scored once,
in the batch in which both the row and its sheet are there, and appended to the result:

- rows that arrive find their sheets among all sheets so far, a small table;
- rows that came before their sheet wait, and only those are read again when new sheets arrive.

Which export of a workbook is current, and which of its sheets has the data, can change with every upload.
That is therefore decided when the table is read, from the sheets alone. Rows of superseded exports
are then left out, and history is never rewritten.

Each batch writes to folders of its own and reads only those of earlier batches, so a batch that is
repeated after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from growthlens.operators.campaigns import add_campaign_metrics
from growthlens.operators.workbooks import conform_rows, current_data_sheets, header_layout
from growthlens.sources.tables import SCHEMAS, stream_table

_SHEET = ["file_id", "sheet_name"]


def _columns(table: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table].split(", ")]


def _earlier(spark: SparkSession, folder: str, table: str, batch_id: int) -> DataFrame:
    """What batches before this one wrote of a table."""
    if batch_id == 0:
        return spark.createDataFrame([], SCHEMAS[table])
    stored = spark.read.schema(f"{SCHEMAS[table]}, batch_id long").parquet(folder)
    return stored.where(F.col("batch_id") < batch_id).drop("batch_id")


def start_campaign_metrics(
    spark: SparkSession,
    sheets_source: str,
    rows_source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the scored campaign rows below `output` from two streams of landed files."""
    sheets = stream_table(spark, sheets_source, "workbook_sheets", max_files_per_trigger).withColumn("kind", F.lit("sheet"))
    rows = stream_table(spark, rows_source, "sheet_rows", max_files_per_trigger).withColumn("kind", F.lit("row"))
    both = sheets.unionByName(rows, allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def write(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")

        batch.persist()
        try:
            known = _earlier(session, f"{output}/sheets", "workbook_sheets", batch_id)
            arrived = batch.where("kind = 'sheet'").select(*_columns("workbook_sheets"))
            new_sheets = arrived.dropDuplicates(_SHEET).join(known, _SHEET, "left_anti")
            write(new_sheets, "sheets")
            new_sheets = session.read.schema(SCHEMAS["workbook_sheets"]).parquet(f"{output}/sheets/batch_id={batch_id}")
            every = known.unionByName(new_sheets)
            new_rows = batch.where("kind = 'row'").select(*_columns("sheet_rows"))
            write(new_rows.join(every, _SHEET, "left_anti"), "waiting")
            waiting = _earlier(session, f"{output}/waiting", "sheet_rows", batch_id)
            ready = [conform_rows(new_rows, header_layout(every), keep=("sheet_name",))]
            ready.append(conform_rows(waiting, header_layout(new_sheets), keep=("sheet_name",)))
            write(add_campaign_metrics(ready[0].unionByName(ready[1])), "rows")
        finally:
            batch.unpersist()

    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_campaign_metrics(spark: SparkSession, output: str) -> DataFrame:
    """The scored rows of all current exports, as of the last finished batch."""
    sheets = spark.read.schema(SCHEMAS["workbook_sheets"]).parquet(f"{output}/sheets")
    current = current_data_sheets(sheets).where(~F.col("collision"))
    rows = spark.read.parquet(f"{output}/rows").drop("batch_id")
    return rows.join(current, _SHEET, "left_semi").drop("sheet_name")
