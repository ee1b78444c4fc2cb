"""Approximate sizing jobs against exact answers, within their promised error."""

from __future__ import annotations

import math

from sectorlake.jobs import audits
from sectorlake.jobs.star_sql import with_star
from tests.oracle import duckdb_result


def test_company_counts_within_five_percent(spark, mid_dir):
    got = {(r.activity_code, r.report_year): r.companies
           for r in audits.approx_companies_per_sector(spark, mid_dir).collect()}
    exact = duckdb_result(with_star("""
        SELECT activity_code, report_year, COUNT(DISTINCT reg_code) AS n FROM facts
        GROUP BY 1, 2"""), mid_dir)
    want = {(r.activity_code, int(r.report_year)): int(r.n) for r in exact.itertuples()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= max(0.05 * n, 2), (key, got[key], n)


def test_quantiles_within_rank_error(spark, mid_dir):
    got = {(r.activity_code, r.report_year): r
           for r in audits.approx_revenue_quantiles(spark, mid_dir).collect()}
    values = duckdb_result(with_star("""
        SELECT activity_code, report_year, list(revenue ORDER BY revenue) AS v FROM facts
        WHERE revenue IS NOT NULL GROUP BY 1, 2"""), mid_dir)
    assert len(values) == len(got)
    for r in values.itertuples():
        vals = [float(x) for x in r.v]
        n = len(vals)
        row = got[(r.activity_code, int(r.report_year))]
        assert row.rows == n
        slack = max(1, int(0.01 * n))
        for q, est in ((0.5, float(row.median)), (0.9, float(row.p90))):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert est in vals[lo - 1:hi], (r.activity_code, r.report_year, q, est)


def test_heavy_codes_cover_the_hot_code(spark, mid_dir):
    rows = {r.activity_code: r.rows
            for r in audits.approx_heavy_activity_codes(spark, mid_dir).collect()}
    exact = duckdb_result(with_star("""
        SELECT activity_code, COUNT(*) AS n, (SELECT COUNT(*) FROM activity_revenue) AS total
        FROM activity_revenue GROUP BY activity_code"""), mid_dir)
    for r in exact.itertuples():
        share = r.n / r.total
        if share > 0.011:
            assert abs(rows[r.activity_code] - r.n) <= 0.001 * r.total
        if share < 0.009:
            assert r.activity_code not in rows
    assert "47191" in rows
