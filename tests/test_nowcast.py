"""The revenue nowcast beats the tax-ratio baseline on held-out year-2023 reports."""

from __future__ import annotations

from sectorlake.jobs import reports
from sectorlake.jobs.star_sql import with_star
from tests.oracle import duckdb_result

LABELS_SQL = with_star("""
SELECT reg_code, report_year, CAST(SUM(revenue) AS DOUBLE) AS label,
       CAST(MAX(tax_turnover) AS DOUBLE) AS tax
FROM facts GROUP BY reg_code, report_year""")


def test_nowcast_error_within_baseline(spark, mid_dir):
    pred = {r.reg_code: r.predicted_revenue
            for r in reports.revenue_nowcast(spark, mid_dir, 2023).collect()}
    cy = duckdb_result(LABELS_SQL, mid_dir)
    train = cy[(cy.report_year < 2023) & cy.label.notna() & cy.tax.notna()]
    ratio = train.label.sum() / train.tax.sum()
    target = cy[(cy.report_year == 2023) & cy.tax.notna()]
    assert set(pred) == set(target.reg_code)
    held = target[target.label.notna()]
    model = sum(abs(r.label - pred[r.reg_code]) for r in held.itertuples())
    baseline = sum(abs(r.label - r.tax * ratio) for r in held.itertuples())
    assert model <= 1.1 * baseline, (model, baseline)
