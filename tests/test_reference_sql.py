"""Every job with reference SQL returns exactly what the SQL states, on two data sizes."""

from __future__ import annotations

import pytest

from growthlens.plans import campaigns, catalog, documents
from tests.reference import assert_matches

MODULES = (campaigns, catalog, documents)
CASES = [
    (mod, name[: -len("_SQL")].lower())
    for mod in MODULES
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("mod,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, mod, job):
    sql = getattr(mod, job.upper() + "_SQL")
    for data_dir in (small_dir, odd_dir):
        assert_matches(getattr(mod, job)(spark, data_dir), data_dir, sql)
