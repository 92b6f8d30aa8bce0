"""File readers and writers: CSV, whole-file JSON and text, missing paths."""

from __future__ import annotations

import os
import tempfile

from growthlens.operators import appstore, documents, listings
from growthlens.sources.files import (
    read_csv,
    read_creative_files,
    read_insight_files,
    read_optional,
    read_play_csv,
    read_store_responses,
    write_csv,
)


def test_play_csv_round_trip_and_cleaning(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up export lines for the test: quotes, commas, non-ASCII, a missing token.
    text = (
        "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver\n"
        '"Note, ""Pro""",TOOLS,4.1,159,19M,"10,000+",Free,0,Everyone,Tools,"May 1, 2024",1.0,4.1\n'
        "Café Ünlü,GAME,NaN,3.0M,512k,Free,Paid,$4.99,Teen,Action,x,1,2\n"
        '"Note, ""Pro""",TOOLS,4.1,159,19M,"10,000+",Free,0,Everyone,Tools,"May 1, 2024",1.0,4.1\n'
    )
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_play_csv(spark, folder).orderBy("row_id").collect()
    assert [r.app for r in rows] == ['Note, "Pro"', "Café Ünlü", 'Note, "Pro"']
    assert [r.line_no for r in rows] == [2, 3, 4] and rows[1].rating is None
    assert rows[0].row_id < rows[1].row_id < rows[2].row_id
    df = read_play_csv(spark, folder)
    light = {r.app: r for r in listings.light_clean(df).collect()}
    assert light['Note, "Pro"'].installs == 10000 and light["Café Ünlü"].price == 4.99
    assert listings.duplicate_groups(df).first().copies == 2
    out = tempfile.mkdtemp(prefix="csv-out-")
    write_csv(listings.light_clean(df), f"{out}/light")
    again = spark.read.option("header", "true").option("escape", '"').csv(f"{out}/light")
    assert sorted(r.app for r in again.collect()) == sorted(r.app for r in rows)


def test_each_csv_file_keeps_its_own_header(spark, tmp_path):
    # Made-up exports for the test: other headers, column order, missing values and line ends.
    (tmp_path / "a.csv").write_text("App,Category,Rating\nOne,TOOLS,4.1\n<NA>,GAME,nan\n")
    (tmp_path / "b.csv").write_bytes(b'Category,Rating,APP NAME,Extra\r\nGAME,#NA," Two ",x\r\nsocial,3\r\n')
    (tmp_path / "c.csv").write_text('Title,rating\n"a ""b"", c\nd \\",NULL\n')
    (tmp_path / "d.csv").write_text("")
    rows = read_play_csv(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [(r.feed_file[-5:], r.line_no, r.app, r.category, r.rating) for r in rows] == [
        ("a.csv", 2, "One", "TOOLS", "4.1"),
        ("a.csv", 3, None, "GAME", None),
        ("b.csv", 2, " Two ", "GAME", None),
        ("b.csv", 3, None, "social", "3"),
        ("c.csv", 2, 'a "b", c\nd \\', None, None),
    ]


def test_csv_tables_come_back_as_they_were(spark, tmp_path):
    # Made-up texts that CSV readers tend to change.
    texts = [None, "NA", "null", " x ", "a,b", 'say "hi"', '"', "\\", '\\"', "a\nb", "a\r\nb", "a\rb", "\t", "é 日本 😀", "#c", "'"]
    numbers = [0.1, 1e-300, 1.7976931348623157e308, -0.0, 12345678901234.567, None]
    rows = [(i, t, numbers[i % 6]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id long, text string, number double").repartition(3)
    for _ in range(2):
        write_csv(table, str(tmp_path / "out"))
        back = read_csv(spark, str(tmp_path / "out"), table.schema)
        assert sorted(tuple(r) for r in back.collect()) == rows


def test_whole_file_readers(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    # Made-up saved responses, insight document and ad-copy file for the test.
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write('[{"name": "A", "rating": 4.5, "price": "$0.99"}, {"name": "B"}]')
    with open(os.path.join(folder, "b.json"), "w") as fh:
        fh.write('{"X": {"insights": ["one"], "confidence": 0.9}, "Y": {"insights": []}, "X": {"insights": ["two"]}}')
    with open(os.path.join(folder, "c.txt"), "w") as fh:
        fh.write("draft\n=== Category: Pets ===\nmeta: hi\n")
    recs = appstore.records(read_store_responses(spark, f"{folder}/a.json", None)).collect()
    assert sorted(r.name for r in recs) == ["A", "B"]
    entries = {r.app: r for r in documents.insight_entries(read_insight_files(spark, f"{folder}/b.json", None)).collect()}
    assert entries["X"].key_pos == 0 and entries["X"].insights == ["two"] and entries["Y"].key_pos == 1
    blocks = documents.creative_blocks(read_creative_files(spark, folder)).collect()
    assert [(b.category, b.body) for b in blocks] == [("Pets", "meta: hi")]


def test_missing_path_gives_empty_frame(spark):
    df = read_optional(spark, lambda: spark.read.parquet("/nonexistent/growthlens/x"), "a int, b string")
    assert df.count() == 0 and df.columns == ["a", "b"]
