"""Writers and the incremental latest-fetch merge."""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from pathlib import Path

from growthlens.operators.appstore import latest_per_app
from growthlens.plans import campaigns, outputs
from growthlens.sources.tables import read_table


def test_merge_latest_fetches_in_slices_equals_one_pass(spark, small_dir):
    log = read_table(spark, small_dir, "appstore_fetches")
    whole = latest_per_app(log)
    cut = log.selectExpr("percentile_approx(received_at, 0.5) AS t").first().t
    early, late = log.where(log.received_at < cut), log.where(log.received_at >= cut)
    # The late slice also redelivers a few early lines.
    late = late.unionByName(early.limit(5))
    current = latest_per_app(early).checkpoint()
    seen = early.select("fetch_id").distinct().checkpoint()
    merged, _ = outputs.merge_latest_fetches(current, seen, late)
    assert sorted(merged.collect(), key=lambda r: r.app_id) == sorted(whole.collect(), key=lambda r: r.app_id)


def test_merge_current_versions_in_slices_equals_one_pass(spark, small_dir):
    sheets = read_table(spark, small_dir, "workbook_sheets")
    whole = campaigns.workbook_current_versions(spark, small_dir)
    parts = [sheets.where(f"pmod(hash(file_id), 3) = {i}") for i in (2, 0, 1)]
    exports = sheets.select("file_name", "file_id", "exported_at", "uploaded_at").limit(0)
    current = whole.limit(0)
    for part in [*parts, parts[0]]:  # the first slice arrives twice
        current, exports = (df.checkpoint() for df in outputs.merge_current_versions(current, exports, part))
    assert sorted(current.collect()) == sorted(whole.collect())


class _Moody:
    """A text model made up for the test that never answers twice alike."""

    def __call__(self, prompts):
        return [(f"headlines: copy {uuid.uuid4()}", None) for _ in prompts]


def test_report_and_block_file_hold_the_same_copy(spark, small_dir):
    out = tempfile.mkdtemp(prefix="report-")
    outputs.save_campaign_report(spark, small_dir, out, _Moody)
    found = []
    for folder in ("campaign_report", "category_creatives"):
        text = "".join(p.read_text() for p in sorted(Path(out, folder).glob("part-*")))
        found.append(re.findall(r"copy ([0-9a-f-]{36})", text))
    assert len(found[0]) == 3 and sorted(found[0]) == sorted(found[1])


def test_savers_write_json_with_nulls_and_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="outputs-")
    outputs.save_category_insights(spark, small_dir, out)
    outputs.save_category_report(spark, small_dir, out)
    lines = []
    for name in os.listdir(f"{out}/category_insights"):
        if name.endswith(".json"):
            with open(f"{out}/category_insights/{name}") as fh:
                lines += [json.loads(l) for l in fh if l.strip()]
    assert lines and all("confidence" in r and "metrics" in r for r in lines)
    texts = [n for n in os.listdir(f"{out}/category_report") if n.startswith("part-")]
    with open(f"{out}/category_report/{texts[0]}") as fh:
        report = fh.read()
    assert report.startswith("# App Catalog Report") and "Total apps: " in report


def test_category_report_totals(spark, small_dir, odd_dir):
    from growthlens.plans import catalog

    for data_dir in (small_dir, odd_dir):
        row = catalog.category_report(spark, data_dir).first()
        assert row.total_apps == catalog.unified_catalog(spark, data_dir).count()
        top = [(r.Category, r["count"]) for r in catalog.top_categories(spark, data_dir).orderBy("rank").collect()]
        assert [(t.Category, t["count"]) for t in row.top] == top
        assert f"Total apps: {row.total_apps}" in row.report
