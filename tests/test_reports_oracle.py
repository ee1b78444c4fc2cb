"""Each job with a DuckDB statement against it, on the small input."""

from __future__ import annotations

import pytest

from sectorlake.jobs import audits as audit_jobs
from sectorlake.jobs import incremental as incremental_jobs
from sectorlake.jobs import model as model_jobs
from sectorlake.jobs import reports as report_jobs
from tests.oracle import assert_same_rows

ORDERED = {"sector_trend", "sector_trend_filtered", "top_companies", "top_companies_in_sector"}


def _pairs(module):
    for name in dir(module):
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None and callable(getattr(module, name)):
            yield name, getattr(module, name), sql


CASES = [case for module in (report_jobs, model_jobs, audit_jobs, incremental_jobs) for case in _pairs(module)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir, ordered=name in ORDERED)
