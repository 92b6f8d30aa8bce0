"""Raw .xlsx uploads: workbooks written here for every kind of cell, through to the campaign table."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from growthlens.plans.uploads import workbook_ingest_xlsx, workbook_upload_problems
from growthlens.sources import xlsx
from growthlens.sources.tables import SCHEMAS

LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def text(value: str) -> str:
    return f't="inlineStr"><is><t xml:space="preserve">{value}</t></is>'


def sheet(rows: dict[int, list[str]]) -> str:
    """A sheet of rows of cell XML; an empty string leaves the cell out."""
    lines = []
    for number, cells in rows.items():
        body = "".join(f'<c r="{chr(65 + i)}{number}" {c}</c>' for i, c in enumerate(cells) if c)
        lines.append(f'<row r="{number}">{body}</row>')
    return f"<worksheet><sheetData>{''.join(lines)}</sheetData></worksheet>"


def workbook(sheets: dict[str, str], shared: str = "") -> bytes:
    """A minimal workbook; its sheet files are numbered backwards."""
    out, names = io.BytesIO(), list(sheets)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        listed = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names))
        archive.writestr("xl/workbook.xml", f'<workbook xmlns:r="{LINK}"><sheets>{listed}</sheets></workbook>')
        links = [(f"rId{i}", "worksheet", f"worksheets/sheet{9 - i}.xml") for i in range(len(names))]
        links.append(("rId99", "sharedStrings", "/xl/texts.xml"))
        items = "".join(f'<Relationship Id="{i}" Type="{LINK}/{kind}" Target="{target}"/>' for i, kind, target in links)
        archive.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{items}</Relationships>")
        archive.writestr("xl/texts.xml", f"<sst>{shared}</sst>")
        for i, name in enumerate(names):
            archive.writestr(f"xl/worksheets/sheet{9 - i}.xml", sheets[name])
    return out.getvalue()


HEADERS = [text(h) for h in (" Campaign ", "SPEND", "imps", "Category", "Notes", "Conv_Rate")]
SHARED = '<si><t>Home &amp; Garden</t></si><si><r><t xml:space="preserve">Home </t></r><r><rPr><b/></rPr><t>Fitness</t></r></si><si/>'
ROWS = {
    1: HEADERS,
    2: [' ><v>100251</v>', ' ><v>12.50</v>', text("1e3"), ' t="s"><v>0</v>', "", ' s="1"><v>0.025</v>'],
    3: [text(" x "), ' ><f>A1*2</f><v>7</v>', ' t="e"><v>#DIV/0!</v>', ' t="s"><v>1</v>', "", text("2.5%")],
    6: [' t="str"><f>B2</f><v>id-7</v>', text("1,613.32"), "", ' t="s"><v>2</v>', text("late note"), ' ><v>1.5E-2</v>'],
    8: [' s="2">', text("")],
}


@pytest.fixture
def run(spark, tmp_path):
    def write(*contents: bytes, names: tuple[str, ...] = ()):
        day = dt.datetime(2026, 3, 1)
        rows = [(i, names[i] if names else f"book{i}.xlsx", day, day, c) for i, c in enumerate(contents)]
        spark.createDataFrame(rows, SCHEMAS["workbook_files"]).write.parquet(str(tmp_path / "workbook_files.parquet"))
        return str(tmp_path)

    return write


def test_long_parts_are_cut_between_rows(monkeypatch):
    monkeypatch.setattr(xlsx, "PIECE_BYTES", 200)
    rows = {n: [text(f"cell {n}")] for n in range(1, 60)}
    content = workbook({"s": sheet(rows)}, "<si><t>a</t></si><si/><si><t>b</t></si>" * 20)
    pieces = [p for p in xlsx._unzip(content) if p[0] not in (xlsx.BOOK, xlsx.LINKS)]
    assert len(pieces) > 10 and not any(error for *_, error in pieces)
    for part, item, total in (("xl/worksheets/sheet9.xml", "<row", 59), ("xl/texts.xml", "<si", 60)):
        own = [(first, xml.count(item)) for name, first, xml, _ in pieces if name == part]
        assert own[0] == (0, 1)
        assert [first for first, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == total


def test_every_kind_of_cell(spark, run):
    folder = run(workbook({"Summary": sheet({1: [text("x")]}), "Sheet1": sheet(ROWS)}, SHARED))
    rows = workbook_ingest_xlsx(spark, folder).orderBy("row_no").collect()
    got = [(r.row_no, r.campaign_id, r.spend_usd, r.impressions, r.clicks, r.seo_category, r.conversion_rate) for r in rows]
    assert got == [
        (1, "100251", 12.5, 1000.0, 0.0, "Home & Garden", 0.025),
        (2, " x ", 7.0, 0.0, 0.0, "Home Fitness", None),
        (3, None, None, 0.0, 0.0, None, None),
        (4, None, None, 0.0, 0.0, None, None),
        (5, "id-7", None, 0.0, 0.0, None, 0.015),
    ]


def test_broken_files_count_as_never_uploaded(spark, run):
    good = workbook({"data": sheet({1: [text("spend")], 2: [" ><v>3</v>"]})})
    colliding = workbook({"data": sheet({1: [text("Spend"), text("spend ")], 2: [" ><v>3</v>"]})})
    unclosed = workbook({"data": "<worksheet><sheetData><row>"})
    names = ("a", "a", "a", "b", "a", "a")
    folder = run(good, good[:-40], b"not a workbook", colliding, unclosed, b"", names=names)
    assert [(r.file_id, r.spend_usd, r.seo_category) for r in workbook_ingest_xlsx(spark, folder).collect()] == [(0, 3.0, "Unknown")]
    problems = {r.file_id: r.problem.split(":")[0] for r in workbook_upload_problems(spark, folder).collect()}
    assert problems == {1: "unreadable", 2: "unreadable", 3: "colliding headers", 4: "unreadable", 5: "unreadable"}


def test_cells_without_references_and_with_a_prefix(spark, run):
    plain = "<row><c t='str'><v>spend</v></c><c t='str'><v>imps</v></c></row><row><c><v>1</v></c><c><v>2</v></c></row>"
    prefixed = plain.replace("</", "</x:").replace("<row", "<x:row").replace("<c", "<x:c").replace("<v", "<x:v")
    books = [workbook({"s": f"<worksheet><sheetData>{plain}</sheetData></worksheet>"})]
    books.append(workbook({"s": f"<x:worksheet xmlns:x='urn:x'><x:sheetData>{prefixed}</x:sheetData></x:worksheet>"}))
    got = workbook_ingest_xlsx(spark, run(*books)).orderBy("file_id").collect()
    assert [(r.file_id, r.row_no, r.spend_usd, r.impressions) for r in got] == [(0, 1, 1.0, 2.0), (1, 1, 1.0, 2.0)]


def test_folders_of_workbooks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.xlsx").write_bytes(workbook({"s": sheet({1: [text("spend")]})}))
    files = xlsx.read_workbook_folder(spark, str(tmp_path))
    parts = xlsx.unzip_workbooks(files)
    sheets = xlsx.workbook_sheets(files, parts, xlsx.shared_texts(parts)).collect()
    assert [(s.file_name, s.sheet_name, s.headers) for s in sheets] == [("a.xlsx", "s", ["spend"])]
