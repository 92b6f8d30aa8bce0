"""Uploaded .xlsx workbooks as tables of sheets and cells.

An .xlsx file is a zip of XML parts. Python only unzips it, checks that every part is whole, and cuts
long parts between rows, so that a large sheet is spread over tasks. Everything else is Spark's: the
XML is parsed with from_xml, and cells that name a text by its number are joined with the workbook's
shared texts.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.numeric import num

PIECE_BYTES = 1 << 22

BOOK, LINKS = "xl/workbook.xml", "xl/_rels/workbook.xml.rels"
_XML = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
_TEXT = "t: string, r: array<struct<t: string>>"
_BOOK_TYPE = "sheets struct<sheet: array<struct<_name: string, _id: string>>>"
_LINKS_TYPE = "Relationship array<struct<_Id: string, _Type: string, _Target: string>>"
_TEXTS_TYPE = f"si array<struct<{_TEXT}>>"
_ROWS_TYPE = f"row array<struct<_r: int, c: array<struct<_r: string, _t: string, v: string, `is`: struct<{_TEXT}>>>>>"

_PARTS_TYPE = "file_id long, part string, first long, xml string, error string"
_PARTS = pa.schema(
    [("file_id", pa.int64()), ("part", pa.string()), ("first", pa.int64()), ("xml", pa.string()), ("error", pa.string())]
)
# What long parts consist of: sheets of rows, and the shared texts.
_ITEMS = {b"worksheet": b"row", b"sst": b"si"}
_ROOT = re.compile(rb"<(?:\w+:)?(worksheet|sst)[\s/>]")


def read_workbook_folder(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """The workbooks below a folder in the `workbook_files` shape, dated by their last change."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    changed = F.col("modificationTime")
    return files.select(
        F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
        changed.alias("exported_at"), changed.alias("uploaded_at"), "content",
    )


def _xml_parts(archive: zipfile.ZipFile) -> list[str]:
    """Names of the workbook's XML parts, after every one of them proved whole."""
    archive.getinfo(BOOK), archive.getinfo(LINKS)
    names = [n for n in archive.namelist() if n == LINKS or (n.startswith("xl/") and n.endswith(".xml"))]
    for name in names:
        check = expat.ParserCreate()
        with archive.open(name) as part:
            check.ParseFile(part)
    return names


def _pieces(part: zipfile.ZipExtFile) -> Iterator[tuple[int, bytes]]:
    """(items before, XML) of a sheet or the shared texts, cut between items; nothing for other parts.

    The first item comes alone: in a sheet it is the row of headers.
    """
    rest, before, opened, closed = b"", 0, None, None
    while chunk := part.read(PIECE_BYTES):
        rest += chunk
        if not opened:
            root = _ROOT.search(rest)
            if not root:
                return
            opened, closed = (re.compile(rb"<%s(?:\w+:)?%s[\s/>]" % (slash, _ITEMS[root[1]])) for slash in (b"", b"/"))
        while ends := [m.end() for m in closed.finditer(rest)]:
            cut = ends[-1] if before else ends[0]
            piece = rest[opened.search(rest).start() : cut]
            yield before, b"<part>" + piece + b"</part>"
            rest, before = rest[cut:], before + len(opened.findall(piece))


def _unzip(content: bytes) -> Iterator[tuple[str | None, int | None, str | None, str | None]]:
    """(part, items before, XML, error) of one workbook: its pieces, or one row that says what is wrong."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = _xml_parts(archive)
    except (zipfile.BadZipFile, KeyError, expat.ExpatError, zlib.error, EOFError, NotImplementedError, RuntimeError) as exc:
        yield None, None, None, f"{type(exc).__name__}: {exc}"
        return
    for name in names:
        if name in (BOOK, LINKS):
            yield name, 0, archive.read(name).decode("utf-8-sig"), None
            continue
        with archive.open(name) as part:
            for before, piece in _pieces(part):
                yield name, before, piece.decode(), None


def unzip_workbooks(files: DataFrame) -> DataFrame:
    """(file_id, part, first, xml, error): the XML of each workbook in pieces, `first` items into their part.

    A file that can't be read as a workbook gives one row with its error and no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for row in _unzip(content.as_py() or b""):
                    rows.append((file_id, *row))
                    size += len(row[2] or "")
                    if size > PIECE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PARTS)], schema=_PARTS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PARTS)], schema=_PARTS)

    return files.select(F.col("file_id").cast("long"), "content").mapInArrow(run, _PARTS_TYPE)


def unreadable_workbooks(files: DataFrame, parts: DataFrame) -> DataFrame:
    """Files that can't be read as workbooks, with the reason."""
    return files.select("file_id", "file_name").join(parts.where("error IS NOT NULL").select("file_id", "error"), "file_id")


def _xml(schema: str) -> Column:
    return F.from_xml("xml", schema, _XML)


def _links(parts: DataFrame) -> DataFrame:
    """(file_id, link, kind, part): what each workbook's links lead to."""
    links = parts.where(F.col("part") == LINKS).select("file_id", F.inline(_xml(_LINKS_TYPE)["Relationship"]))
    target = F.col("_Target")
    path = F.when(target.startswith("/"), F.substring(target, 2, 1 << 20)).otherwise(F.concat(F.lit("xl/"), target))
    return links.select(
        "file_id", F.col("_Id").alias("link"), F.element_at(F.split("_Type", "/"), -1).alias("kind"), path.alias("part")
    )


def _joined_runs(text: Column) -> Column:
    """The text of a plain or a partly formatted entry."""
    return F.concat_ws("", text["t"], text["r"]["t"])


def shared_texts(parts: DataFrame) -> DataFrame:
    """(file_id, text_no, shared): the texts that cells refer to by number."""
    own = _links(parts).where(F.col("kind") == "sharedStrings").select("file_id", "part")
    texts = parts.join(own, ["file_id", "part"], "left_semi").select(
        "file_id", "first", F.posexplode(_xml(_TEXTS_TYPE)["si"]).alias("i", "si")
    )
    return texts.select("file_id", (F.col("first") + F.col("i")).alias("text_no"), _joined_runs(F.col("si")).alias("shared"))


def _column_no(reference: Column) -> Column:
    """The 0-based column of a cell reference such as AB12."""
    letters = F.split(F.regexp_extract(reference, "^[A-Z]+", 0), "")
    return F.aggregate(letters, F.lit(0), lambda had, x: had * 26 + F.ascii(x) - 64) - 1


def sheet_cells(sheets: DataFrame, texts: DataFrame) -> DataFrame:
    """(file_id, part, row, col, text, number) of every cell with a value.

    `sheets` are pieces of sheets. Rows count from 1, columns from 0. A formula counts by its saved
    result. Cells with an error or an empty text have no value. A text cell's `number` is NUM of its
    text; a number cell's `text` shows whole numbers without a point.
    """
    rows = sheets.select("file_id", "part", "first", F.posexplode(_xml(_ROWS_TYPE)["row"]).alias("i", "r"))
    row_no = F.coalesce(F.col("r._r"), F.col("first") + F.col("i") + 1).cast("int")
    cells = rows.select("file_id", "part", row_no.alias("row"), F.posexplode("r.c").alias("j", "c"))
    kind, value = F.coalesce("c._t", F.lit("n")), F.col("c.v")
    stored = F.when(kind.isin("n", "b"), value.try_cast("double"))
    cells = cells.select(
        "file_id", "part", "row",
        F.coalesce(_column_no(F.col("c._r")), F.col("j")).alias("col"),
        # Other cells get numbers that no text has, which also deals them evenly in the join.
        F.when(kind == "s", value.try_cast("long")).otherwise(-F.col("row")).alias("text_no"),
        F.when(kind == "inlineStr", _joined_runs(F.col("c.is"))).when(kind.isin("str", "d"), value).alias("own"),
        stored.alias("stored"),
        F.when(stored == F.rint(stored), stored.try_cast("long").cast("string")).otherwise(value).alias("shown"),
    )
    text = F.nullif(F.coalesce("shared", "own"), F.lit(""))
    return (
        cells.join(texts, ["file_id", "text_no"], "left")
        .withColumn("text", text)
        .where("text IS NOT NULL OR stored IS NOT NULL")
        .select(
            "file_id", "part", "row", "col",
            F.when(F.col("stored").isNotNull(), F.col("shown")).otherwise(F.col("text")).alias("text"),
            F.coalesce("stored", num("text")).alias("number"),
        )
    )


def workbook_sheets(files: DataFrame, parts: DataFrame, texts: DataFrame) -> DataFrame:
    """Every sheet of the readable files in the `workbook_sheets` shape, with the part that holds it.

    `headers` are the texts of row 1 by column, null where it has none.
    """
    book = parts.where(F.col("part") == BOOK).select("file_id", F.posexplode(_xml(_BOOK_TYPE)["sheets"]["sheet"]).alias("sheet_index", "s"))
    named = book.select("file_id", "sheet_index", F.col("s._name").alias("sheet_name"), F.col("s._id").alias("link"))
    listed = named.join(_links(parts), ["file_id", "link"]).where(F.col("kind") == "worksheet").drop("link", "kind")
    first_rows = parts.where(F.col("first") == 0).join(listed, ["file_id", "part"], "left_semi")
    heads = sheet_cells(first_rows, texts).where(F.col("row") == 1).groupBy("file_id", "part").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "text"))).alias("by_col"), F.max("col").alias("last")
    )
    headers = F.transform(F.sequence(F.lit(0), F.col("last")), lambda i: F.try_element_at("by_col", i))
    return (
        listed.join(heads, ["file_id", "part"], "left")
        .join(files.select("file_id", "file_name", "exported_at", "uploaded_at"), "file_id")
        .select(
            "file_id", "file_name", "sheet_name", "sheet_index",
            F.coalesce(headers, F.array().cast("array<string>")).alias("headers"), "exported_at", "uploaded_at", "part",
        )
    )
