"""Channel reports and saved ad copy, on rows made up for the test with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from growthlens.operators.campaigns import SEO_COLUMNS, channel_opportunities
from growthlens.operators.documents import newest_copy, written_copy
from growthlens.operators.reports import campaign_report_rows


def metrics(spark, rows):
    """Campaign rows of (channel, category, opportunity, volume, position)."""
    columns = ["channel", "seo_category", "opportunity_score", "monthly_search_volume", "avg_position"]
    df = spark.createDataFrame(rows, "channel string, seo_category string, opportunity_score double, monthly_search_volume double, avg_position double")
    rest = [c for c in SEO_COLUMNS if c not in columns]
    return df.selectExpr("*", *[f"CAST(NULL AS DOUBLE) AS {c}" for c in rest])


def test_each_channel_is_ranked_and_scored_on_its_own(spark):
    rows = [
        ("ads", "A", 1.0, 10.0, 2.0), ("ads", "A", 2.0, None, 4.0), ("ads", "B", 9.0, 5.0, None), ("ads", None, 4.0, 1.0, 1.0),
        ("mail", "B", 7.0, 1.0, 1.0), ("mail", "A", 7.0, 1.0, 1.0), ("mail", "C", None, 1.0, 1.0),
        (None, "Z", 3.0, 2.0, 1.0), (None, None, 3.0, 2.0, 1.0),
        ("none", None, 5.0, 1.0, 1.0),
    ]
    channels = channel_opportunities(metrics(spark, rows).repartition(3), 2, 1)
    got = {r.channel: (r.rows_processed, [tuple(t) for t in r.top], [tuple(t) for t in r.recommendations]) for r in channels.collect()}
    # ads: mean 4 and deviation 3.082 over four rows; B is 5 above the mean, so z is 1.622.
    assert got == {
        "ads": (4, [("B", 9.0, 5.0, None), ("A", 3.0, 10.0, 3.0)], [("B", 9.0, 0.63)]),
        "mail": (3, [("A", 7.0, 1.0, 1.0), ("B", 7.0, 1.0, 1.0)], [("A", 7.0, 0.5)]),
        None: (2, [("Z", 3.0, 2.0, 1.0)], [("Z", 3.0, 0.5)]),
        "none": (1, [], []),
    }
    copy = spark.createDataFrame([("A", "copy of A", None), ("B", None, "refused"), ("Z", "copy of Z", None)], "seo_category string, block string, error string")
    reports = {r.channel: r.report for r in campaign_report_rows(channels, copy).collect()}
    assert "| 2 | A | 3.0 | 10 | 3.00 |" in reports["ads"] and "no copy: refused" in reports["ads"]
    assert "copy of A" in reports["mail"] and "copy of Z" in reports[None] and reports["none"].endswith("## Generated copy\n\n")


def test_only_copy_that_meets_the_brief_counts(spark):
    good = 'headlines: "One two", "Three"\nmeta: m\npdp: p'
    bodies = [
        good, 'Headlines: none quoted\nmeta: m\npdp: p', f'headlines: "{"w " * 13}"\nmeta: m\npdp: p', 'headlines: "a"\nmeta: m\npdp:  ',
        f'headlines: "a"\nmeta: {"x" * 161}\npdp: p', '{"headlines": ["J son"], "meta": "5", "pdp": "p"}',
        '{"headlines": ["J"], "meta": 5, "pdp": "p"}', '{"headlines": ["J", 1], "meta": "m", "pdp": "p"}', '{"headlines": "J", "meta": "m", "pdp": "p"}',
    ]
    text = "".join(f"=== Category: {'Pets' if i % 2 else ' pets '} ===\n{body}\n" for i, body in enumerate(bodies))
    day = dt.datetime(2026, 1, 2)
    drafts = spark.createDataFrame(
        [(7, day, text), (8, day - dt.timedelta(1), f"=== Category: PETS ===\n{good}"), (9, day, None)], "draft_id long, written_at timestamp, text string"
    )
    assert {(r.draft_id, r.block_no) for r in written_copy(drafts).where("usable").collect()} == {(7, 1), (7, 6), (8, 1)}
    best = newest_copy(drafts).collect()
    assert [(r.topic, r.draft_id, r.block_no, r.usable, r.headlines, r.meta) for r in best] == [("pets", 7, 6, 3, ["J son"], "5")]
