"""Text artifact parsers against plain-Python statements of the same rules."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from growthlens.plans import documents


def _python_entries(body: str):
    """Key order of first occurrence, value of the last occurrence; None when not an object."""
    try:
        pairs = json.loads(body, object_pairs_hook=lambda kv: kv)
    except ValueError:
        return None
    if not isinstance(pairs, list):
        return None
    order, last = [], {}
    for k, v in pairs:
        if k not in last:
            order.append(k)
        last[k] = v
    return [(i, k, last[k]) for i, k in enumerate(order)]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def test_insight_docs_scan_matches_python(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        table = pq.read_table(f"{data_dir}/insight_docs.parquet").to_pylist()
        want = {}
        for doc in table:
            entries = _python_entries(doc["body"])
            for pos, app, value in entries or []:
                fields = value if isinstance(value, list) is False and isinstance(value, list) is False else []
                fields = dict(value) if isinstance(value, list) else {}
                want[(doc["doc_id"], app)] = (pos, _text(fields.get("category")), sorted(fields))
        got = {
            (r.doc_id, r.app): (r.key_pos, r.category, r.field_present)
            for r in documents.insight_docs_scan(spark, data_dir).collect()
        }
        assert set(got) == set(want)
        for key, (pos, category, present) in want.items():
            g_pos, g_category, g_present = got[key]
            assert g_pos == pos
            assert g_category == category
            assert sorted(g_present) == sorted(f for f in present if f in documents.docs.INSIGHT_FIELDS)


def test_render_then_split_gives_blocks_back(spark, small_dir):
    from growthlens.operators import documents as ops

    drafts = spark.read.parquet(f"{small_dir}/creative_drafts.parquet")
    blocks = ops.creative_blocks(drafts)
    rendered = ops.render_blocks(drafts).select("draft_id", "file_text").distinct()
    again = ops.creative_blocks(rendered.withColumnRenamed("file_text", "text"))
    clean = blocks.where(~blocks.category.contains("===") & ~blocks.body.contains("==="))
    assert clean.exceptAll(again).count() == 0


def test_labelled_and_positional_parsing(spark):
    from growthlens.operators import documents as ops

    # Made-up ad-copy blocks for the test.
    blocks = spark.createDataFrame(
        [
            (1, 1, "x", 'Headlines: "A", "B"\nmeta: first\n  META: second'),
            (1, 2, "y", "one, two"),
            (1, 3, "z", " headlines : no\npdp:  kept  "),
        ],
        "draft_id bigint, block_no int, category string, body string",
    )
    lab = {r.block_no: r for r in ops.parse_labelled(blocks).collect()}
    assert (lab[1].headlines, lab[1].meta, lab[1].pdp) == ('"A", "B"', "second", "")
    assert (lab[3].headlines, lab[3].pdp) == ("", "kept")
    pos = {r.block_no: r for r in ops.parse_positional(blocks).collect()}
    assert (pos[2].headlines, pos[2].meta, pos[2].pdp) == ("one", "two", "")
