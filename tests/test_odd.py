"""Jobs on the small input with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from sectorlake.jobs import audits, model, reports
from sectorlake.operators.model import KeyViolation
from tests.oracle import assert_same_rows

MATCHED = [
    (reports.sector_trend, reports.SECTOR_TREND_SQL, True),
    (reports.top_companies_per_sector_year, reports.TOP_COMPANIES_PER_SECTOR_YEAR_SQL, False),
    (reports.nace_trend, reports.NACE_TREND_SQL, False),
    (reports.main_activity_vs_allocated, reports.MAIN_ACTIVITY_VS_ALLOCATED_SQL, False),
    (model.key_violations, model.KEY_VIOLATIONS_SQL, False),
    (model.fact_duplicate_groups, model.FACT_DUPLICATE_GROUPS_SQL, False),
    (audits.activity_code_anomalies, audits.ACTIVITY_CODE_ANOMALIES_SQL, False),
    (audits.orphan_report_lines, audits.ORPHAN_REPORT_LINES_SQL, False),
    (audits.register_restatements, audits.REGISTER_RESTATEMENTS_SQL, False),
    (audits.company_name_history, audits.COMPANY_NAME_HISTORY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", MATCHED, ids=[m[0].__name__ for m in MATCHED])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_null_activity_codes_are_reported_and_refused(spark, odd_dir):
    violations = {(r.key_name, r.key_value): r.rows
                  for r in model.key_violations(spark, odd_dir).collect()}
    assert violations.get(("activity.activity_code", None), 0) > 0
    with pytest.raises(KeyViolation):
        model.dim_activity(spark, odd_dir)


def test_null_codes_sort_last_in_the_trend(spark, odd_dir):
    codes = [r.activity_code for r in reports.sector_trend(spark, odd_dir).collect()]
    first_null = codes.index(None)
    assert first_null > 0 and all(c is None for c in codes[first_null:])
