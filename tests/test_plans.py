"""Plan shape: reports stay in the JVM, no cartesian products, pruned scans, partial top-k."""

from __future__ import annotations

import pytest

from sectorlake.jobs import audits, reports
from sectorlake.plans import reports as R
from sectorlake.plans.star import StarView
from sectorlake.session import new_run_dir
from sectorlake.sources.lines import read_table
from sectorlake.streaming.tax_streams import TaxStagingStream

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.sector_trend, reports.top_companies, reports.top_companies_per_sector_year,
    reports.conversion_coefficients_all, reports.company_year_profile,
    reports.main_activity_vs_allocated, audits.tax_restatements, audits.register_restatements,
])
def test_reports_run_without_python_or_pairwise_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIRWISE_NODES), plan


def _sorts_before_dealing(df) -> bool:
    """Whether tasks that read the lines sort them to look for copies, before they are dealt by line."""
    return "SortAggregate" in _plan(df).split("Exchange hashpartitioning(source_file", 1)[1]


def test_staged_stream_lines_are_not_sorted_as_they_are_read(spark, small_dir):
    job = TaxStagingStream(spark, new_run_dir(spark, "tax-stream"))
    job.apply(read_table(spark, small_dir, "tax_lines"), 0)
    assert not _sorts_before_dealing(job.staged())


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.sector_trend(spark, small_dir))
    # The report-header scan never reads the unused filing-date column.
    assert "esitamise_kp" not in plan
    assert "ReadSchema" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    star = StarView.from_tables(spark, small_dir)
    plan = _plan(R.top_companies_per_sector_year(star.facts, star.dim_company))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_keeps_k_rows_per_task(spark, small_dir):
    star = StarView.from_tables(spark, small_dir)
    plan = _plan(R.top_companies(star.facts, star.dim_company, 2023))
    assert "TakeOrderedAndProject" in plan
