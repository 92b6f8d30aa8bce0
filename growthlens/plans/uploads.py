"""Campaign workbooks as they are uploaded: raw .xlsx files in `workbook_files`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators.shared import saved
from growthlens.operators.workbooks import conform_cells, current_data_sheets
from growthlens.sources import xlsx
from growthlens.sources.tables import read_table


def _unzipped(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, data_dir, "workbook_files")
    return files, saved(xlsx.unzip_workbooks(files), "workbook_parts")


def workbook_ingest_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data sheets of all current workbook files as one typed campaign table.

    Files that can't be read count as never uploaded; `workbook_upload_problems` lists them, and the
    files whose headers collide.
    """
    files, parts = _unzipped(spark, data_dir)
    texts = xlsx.shared_texts(parts)
    sheets = saved(xlsx.workbook_sheets(files, parts, texts), "uploaded_sheets")
    layout = saved(
        current_data_sheets(sheets).where(~F.col("collision")).join(sheets.select("file_id", "sheet_name", "part"), ["file_id", "sheet_name"]),
        "uploaded_layouts",
    )
    cells = xlsx.sheet_cells(parts.join(layout, ["file_id", "part"], "left_semi"), texts)
    return conform_cells(cells, layout)


def workbook_upload_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that give no campaign rows for a fault of their own, and what is wrong with them."""
    files, parts = _unzipped(spark, data_dir)
    sheets = saved(xlsx.workbook_sheets(files, parts, xlsx.shared_texts(parts)), "uploaded_sheets")
    colliding = current_data_sheets(sheets).where("collision").select("file_id", "file_name", F.lit("colliding headers").alias("problem"))
    unreadable = xlsx.unreadable_workbooks(files, parts).select("file_id", "file_name", F.concat(F.lit("unreadable: "), "error").alias("problem"))
    return unreadable.unionByName(colliding)
