"""Business-report jobs over an input folder of line tables.

Each job takes ``(spark, tables_dir)`` plus optional parameters, derives the
star schema from the line tables in one lazy plan and returns the report.
The ``*_SQL`` constants state the same reports in DuckDB SQL for tests.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.jobs.star_sql import with_star
from sectorlake.operators import nowcast as NC
from sectorlake.plans import reports as R
from sectorlake.plans.star import StarView
from sectorlake.session import written


def sector_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per activity code and report year."""
    return R.sector_trend(StarView.from_tables(spark, tables_dir).facts)


SECTOR_TREND_SQL = with_star("""
SELECT activity_code, report_year, SUM(revenue) AS revenue FROM facts
GROUP BY activity_code, report_year
ORDER BY activity_code NULLS LAST, report_year NULLS LAST""")


def sector_trend_filtered(spark: SparkSession, tables_dir: str,
                          activity_code: str = R.DEFAULT_SECTOR,
                          years: Iterable[int] = R.DEFAULT_TREND_YEARS) -> DataFrame:
    """Sector trend of one activity code over chosen years."""
    return R.sector_trend(StarView.from_tables(spark, tables_dir).facts, activity_code, years)


SECTOR_TREND_FILTERED_SQL = with_star("""
SELECT activity_code, report_year, SUM(revenue) AS revenue FROM facts
WHERE activity_code = '47191' AND report_year IN (2019, 2020, 2021, 2022, 2023)
GROUP BY activity_code, report_year ORDER BY report_year""")


def top_companies(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Ten largest fact rows by revenue in a report year, with company names."""
    star = StarView.from_tables(spark, tables_dir)
    return R.top_companies(star.facts, star.dim_company, year)


TOP_COMPANIES_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY f.revenue DESC NULLS LAST, f.reg_code, f.report_id,
                                        f.activity_code) AS INTEGER) AS rank,
       f.reg_code, c.company_name, f.revenue, f.report_year
FROM facts f JOIN dim_company c ON f.reg_code = c.reg_code
WHERE f.report_year = 2023
ORDER BY rank LIMIT 10""")


def top_companies_in_sector(spark: SparkSession, tables_dir: str, year: int = 2023,
                            activity_code: str = R.DEFAULT_SECTOR) -> DataFrame:
    """Ten largest fact rows by revenue in a year and activity code."""
    star = StarView.from_tables(spark, tables_dir)
    return R.top_companies(star.facts, star.dim_company, year, activity_code)


TOP_COMPANIES_IN_SECTOR_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY f.revenue DESC NULLS LAST, f.reg_code, f.report_id)
            AS INTEGER) AS rank,
       f.reg_code, c.company_name, f.revenue, f.report_year
FROM facts f JOIN dim_company c ON f.reg_code = c.reg_code
WHERE f.report_year = 2023 AND f.activity_code = '47191'
ORDER BY rank LIMIT 10""")


def top_companies_per_sector_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten fact rows by revenue for every activity code and report year."""
    star = StarView.from_tables(spark, tables_dir)
    return R.top_companies_per_sector_year(star.facts, star.dim_company)


TOP_COMPANIES_PER_SECTOR_YEAR_SQL = with_star("""
SELECT * FROM (
  SELECT f.activity_code, f.report_year,
         CAST(row_number() OVER (PARTITION BY f.activity_code, f.report_year
              ORDER BY f.revenue DESC NULLS LAST, f.reg_code, f.report_id) AS INTEGER) AS rank,
         f.reg_code, c.company_name, f.revenue
  FROM facts f JOIN dim_company c ON f.reg_code = c.reg_code)
WHERE rank <= 10""")


def _default_company(star: StarView, years: Iterable[int]):
    """Smallest company code with facts in ``years``, a known tax total and a dimension row.

    Used only when no company is given, so a scheduled run still reports on a
    real company.  It is a scalar subquery, planned with the report itself.
    """
    return (star.facts.filter(F.col("report_year").isin(list(years))
                              & F.col("tax_turnover").isNotNull())
            .join(star.dim_company.select("reg_code"), "reg_code")
            .agg(F.min("reg_code")).scalar())


def conversion_coefficient(spark: SparkSession, tables_dir: str, reg_code: str | None = None,
                           years: Iterable[int] = R.DEFAULT_COEFFICIENT_YEARS) -> DataFrame:
    """One company's tax turnover over reported revenue, tax counted per activity row."""
    star = StarView.from_tables(spark, tables_dir)
    code = reg_code or _default_company(star, years)
    return R.conversion_coefficient(star.facts, star.dim_company, code, years)


CONVERSION_COEFFICIENT_SQL = with_star("""
SELECT c.company_name, c.reg_code,
       CAST(SUM(f.tax_turnover) AS DOUBLE) / NULLIF(CAST(SUM(f.revenue) AS DOUBLE), 0)
         AS coefficient
FROM facts f JOIN dim_company c ON c.reg_code = f.reg_code
WHERE f.report_year IN (2022, 2023)
  AND c.reg_code = (SELECT min(f2.reg_code) FROM facts f2 JOIN dim_company c2 USING (reg_code)
                    WHERE f2.report_year IN (2022, 2023) AND f2.tax_turnover IS NOT NULL)
GROUP BY c.company_name, c.reg_code""")


def conversion_coefficient_once_per_year(spark: SparkSession, tables_dir: str,
                                         reg_code: str | None = None,
                                         years: Iterable[int] = R.DEFAULT_COEFFICIENT_YEARS
                                         ) -> DataFrame:
    """One company's coefficient with each year's tax total counted once."""
    star = StarView.from_tables(spark, tables_dir)
    code = reg_code or _default_company(star, years)
    return R.conversion_coefficient(star.facts, star.dim_company, code, years,
                                    once_per_year=True)


CONVERSION_COEFFICIENT_ONCE_PER_YEAR_SQL = with_star("""
SELECT c.company_name, c.reg_code,
       CAST(SUM(y.tax) AS DOUBLE) / NULLIF(CAST(SUM(y.revenue) AS DOUBLE), 0) AS coefficient
FROM (SELECT reg_code, report_year, SUM(revenue) AS revenue, MAX(tax_turnover) AS tax
      FROM facts WHERE report_year IN (2022, 2023)
        AND reg_code = (SELECT min(f2.reg_code) FROM facts f2 JOIN dim_company c2 USING (reg_code)
                        WHERE f2.report_year IN (2022, 2023) AND f2.tax_turnover IS NOT NULL)
      GROUP BY reg_code, report_year) y
JOIN dim_company c ON c.reg_code = y.reg_code
GROUP BY c.company_name, c.reg_code""")


def conversion_coefficient_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly coefficient per company."""
    star = StarView.from_tables(spark, tables_dir)
    return R.conversion_coefficient_per_year(star.facts, star.dim_company)


CONVERSION_COEFFICIENT_PER_YEAR_SQL = with_star("""
SELECT y.reg_code, y.report_year, c.company_name, y.revenue, y.tax,
       CAST(y.tax AS DOUBLE) / NULLIF(CAST(y.revenue AS DOUBLE), 0) AS coefficient
FROM (SELECT reg_code, report_year, SUM(revenue) AS revenue, MAX(tax_turnover) AS tax
      FROM facts GROUP BY reg_code, report_year) y
JOIN dim_company c ON c.reg_code = y.reg_code""")


def conversion_coefficients_all(spark: SparkSession, tables_dir: str,
                                years: Iterable[int] = R.DEFAULT_COEFFICIENT_YEARS) -> DataFrame:
    """Coefficients for every company at once, each year's tax counted once."""
    star = StarView.from_tables(spark, tables_dir)
    return R.conversion_coefficients_all(star.facts, star.dim_company, years)


CONVERSION_COEFFICIENTS_ALL_SQL = with_star("""
SELECT c.company_name, c.reg_code, SUM(y.revenue) AS revenue, SUM(y.tax) AS tax,
       CAST(SUM(y.tax) AS DOUBLE) / NULLIF(CAST(SUM(y.revenue) AS DOUBLE), 0) AS coefficient
FROM (SELECT reg_code, report_year, SUM(revenue) AS revenue, MAX(tax_turnover) AS tax
      FROM facts WHERE report_year IN (2022, 2023) GROUP BY reg_code, report_year) y
JOIN dim_company c ON c.reg_code = y.reg_code
GROUP BY c.company_name, c.reg_code""")


def revenue_estimate_from_tax(spark: SparkSession, tables_dir: str, year: int = 2024,
                              base_years: Iterable[int] = R.DEFAULT_COEFFICIENT_YEARS
                              ) -> DataFrame:
    """A year's revenue per company from its tax turnover and precalculated coefficient."""
    star = StarView.from_tables(spark, tables_dir)
    coefficients = R.conversion_coefficients_all(star.facts, star.dim_company, base_years)
    return R.revenue_estimate_from_tax(coefficients, star.annual_tax, year)


REVENUE_ESTIMATE_FROM_TAX_SQL = with_star("""
, coef AS (
  SELECT c.reg_code,
         CAST(SUM(y.tax) AS DOUBLE) / NULLIF(CAST(SUM(y.revenue) AS DOUBLE), 0) AS coefficient
  FROM (SELECT reg_code, report_year, SUM(revenue) AS revenue, MAX(tax_turnover) AS tax
        FROM facts WHERE report_year IN (2022, 2023) GROUP BY reg_code, report_year) y
  JOIN dim_company c ON c.reg_code = y.reg_code GROUP BY c.reg_code)
SELECT t.reg_code, t.tax_year, t.turnover AS tax_turnover, k.coefficient,
       CAST(t.turnover AS DOUBLE) / NULLIF(k.coefficient, 0) AS estimated_revenue
FROM annual_tax t JOIN coef k ON k.reg_code = t.reg_code WHERE t.tax_year = 2024""")


def nace_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per NACE class and report year."""
    return R.nace_trend(StarView.from_tables(spark, tables_dir).facts)


NACE_TREND_SQL = with_star("""
SELECT substring(activity_code, 1, 4) AS nace_code, report_year, SUM(revenue) AS revenue,
       COUNT(DISTINCT activity_code) AS activity_codes
FROM facts GROUP BY 1, 2""")


def county_sector_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per county, NACE class and report year, with company counts."""
    star = StarView.from_tables(spark, tables_dir)
    return R.county_sector_revenue(star.facts, star.dim_company)


COUNTY_SECTOR_REVENUE_SQL = with_star("""
SELECT c.county, substring(f.activity_code, 1, 4) AS nace_code, f.report_year,
       SUM(f.revenue) AS revenue, COUNT(DISTINCT f.reg_code) AS companies
FROM facts f JOIN dim_company c ON c.reg_code = f.reg_code GROUP BY 1, 2, 3""")


def county_tax_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax turnover per county, year and quarter."""
    return R.county_tax_turnover(StarView.from_tables(spark, tables_dir).tax)


COUNTY_TAX_TURNOVER_SQL = with_star("""
SELECT county, tax_year, tax_quarter, SUM(turnover) AS turnover,
       COUNT(DISTINCT reg_code) AS companies, COUNT(*) AS rows
FROM tax_turnover GROUP BY 1, 2, 3""")


def sector_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth of each activity code's revenue."""
    facts = StarView.from_tables(spark, tables_dir).facts
    return R.sector_yoy_growth(R.sector_trend(facts))


SECTOR_YOY_GROWTH_SQL = with_star("""
, trend AS (SELECT activity_code, report_year, SUM(revenue) AS revenue FROM facts GROUP BY 1, 2)
SELECT c.activity_code, c.report_year, c.revenue, p.revenue AS previous_revenue,
       CAST(c.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) - 1 AS growth
FROM trend c JOIN trend p ON p.activity_code = c.activity_code
                          AND p.report_year = c.report_year - 1""")


def main_activity_vs_allocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocated sector totals vs. whole reports credited to their main activity."""
    star = StarView.from_tables(spark, tables_dir)
    return R.main_activity_vs_allocated(star.facts, star.activity)


MAIN_ACTIVITY_VS_ALLOCATED_SQL = with_star("""
, main AS (
  SELECT report_id, min(activity_code) AS main_code FROM activity_revenue
  WHERE main_activity = 'jah' GROUP BY report_id HAVING COUNT(DISTINCT activity_code) = 1),
alloc AS (SELECT activity_code, report_year, SUM(revenue) AS allocated FROM facts GROUP BY 1, 2),
mo AS (SELECT m.main_code AS activity_code, f.report_year, SUM(f.revenue) AS main_only
       FROM facts f JOIN main m ON m.report_id = f.report_id GROUP BY 1, 2)
SELECT COALESCE(a.activity_code, m.activity_code) AS activity_code,
       COALESCE(a.report_year, m.report_year) AS report_year, a.allocated, m.main_only
FROM alloc a FULL JOIN mo m ON a.activity_code = m.activity_code
                           AND a.report_year = m.report_year""")


def companies_without_tax_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies in the facts with no staged tax row at all."""
    star = StarView.from_tables(spark, tables_dir)
    return R.companies_without_tax_data(star.facts, star.tax)


COMPANIES_WITHOUT_TAX_DATA_SQL = with_star("""
SELECT reg_code, COUNT(DISTINCT report_id) AS reports, COUNT(DISTINCT report_year) AS years,
       SUM(revenue) AS revenue
FROM facts f WHERE NOT EXISTS (SELECT 1 FROM tax_turnover t WHERE t.reg_code = f.reg_code)
GROUP BY reg_code""")


def company_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and report year: activities, revenue, tax total, main activity."""
    star = StarView.from_tables(spark, tables_dir)
    return R.company_year_profile(star.facts, star.activity, star.header)


COMPANY_YEAR_PROFILE_SQL = with_star("""
, prof AS (SELECT reg_code, report_year, COUNT(DISTINCT activity_code) AS activities,
                  SUM(revenue) AS revenue, MAX(tax_turnover) AS tax_turnover
           FROM facts GROUP BY 1, 2),
flag AS (SELECT h.reg_code, h.report_year,
                CASE WHEN COUNT(DISTINCT a.activity_code) = 1 THEN min(a.activity_code) END
                  AS main_code
         FROM activity_revenue a JOIN report_header h ON h.report_id = a.report_id
         WHERE a.main_activity = 'jah' GROUP BY 1, 2)
SELECT p.reg_code, p.report_year, p.activities, p.revenue, p.tax_turnover, f.main_code
FROM prof p LEFT JOIN flag f ON f.reg_code = p.reg_code AND f.report_year = p.report_year""")


def revenue_nowcast(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Nowcast of each company's revenue for a year, trained on earlier years."""
    return NC.revenue_nowcast(StarView.from_tables(spark, tables_dir).facts, year)


def sector_share_of_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each NACE class's share of all reported revenue per year, with its rank."""
    return R.sector_share_of_economy(StarView.from_tables(spark, tables_dir).facts)


SECTOR_SHARE_OF_ECONOMY_SQL = with_star("""
, per_class AS (SELECT substring(activity_code, 1, 4) AS nace_code, report_year,
                       SUM(revenue) AS revenue FROM facts GROUP BY 1, 2)
SELECT nace_code, report_year, revenue,
       CAST(revenue AS DOUBLE)
         / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY report_year) AS DOUBLE), 0) AS share,
       CAST(row_number() OVER (PARTITION BY report_year
                               ORDER BY revenue DESC NULLS LAST, nace_code NULLS LAST)
            AS INTEGER) AS rank
FROM per_class""")


def sector_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many companies share each activity's market in a year, how unevenly, and who came and left."""
    competing = R.competing_companies(StarView.from_tables(spark, tables_dir).facts)
    return R.sector_competition(written(competing, "competing-companies"))


SECTOR_COMPETITION_SQL = with_star("""
, competing AS (
  SELECT activity_code, report_year, reg_code, SUM(revenue) AS revenue FROM facts
  GROUP BY ALL HAVING SUM(revenue) > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY activity_code, report_year ORDER BY revenue DESC) AS place,
         SUM(revenue) OVER (PARTITION BY activity_code, report_year) AS whole
  FROM competing)
SELECT r.activity_code, r.report_year, COUNT(*) AS companies, SUM(r.revenue) AS revenue,
       CAST(SUM(r.revenue) FILTER (r.place <= 10) AS DOUBLE) / CAST(SUM(r.revenue) AS DOUBLE) AS top10_share,
       SUM((CAST(r.revenue AS DOUBLE) / CAST(r.whole AS DOUBLE)) ** 2) AS concentration,
       CASE WHEN r.report_year - 1 IN (SELECT report_year FROM competing) THEN
         COUNT(*) FILTER (NOT EXISTS (
           SELECT 1 FROM competing b WHERE b.activity_code IS NOT DISTINCT FROM r.activity_code
             AND b.report_year = r.report_year - 1 AND b.reg_code = r.reg_code)) END AS entered,
       CASE WHEN r.report_year - 1 IN (SELECT report_year FROM competing) THEN
         (SELECT COUNT(*) FROM competing b WHERE b.activity_code IS NOT DISTINCT FROM r.activity_code
            AND b.report_year = r.report_year - 1 AND NOT EXISTS (
              SELECT 1 FROM competing c WHERE c.activity_code IS NOT DISTINCT FROM r.activity_code
                AND c.report_year = r.report_year AND c.reg_code = b.reg_code)) END AS left_market
FROM ranked r GROUP BY r.activity_code, r.report_year""")


def coefficient_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of each company's yearly conversion coefficient, 2019 to 2023."""
    star = StarView.from_tables(spark, tables_dir)
    return R.coefficient_stability(star.facts, star.dim_company)


COEFFICIENT_STABILITY_SQL = with_star("""
, yearly AS (
  SELECT y.reg_code, c.company_name,
         CAST(y.tax AS DOUBLE) / NULLIF(CAST(y.revenue AS DOUBLE), 0) AS coefficient
  FROM (SELECT reg_code, report_year, SUM(revenue) AS revenue, MAX(tax_turnover) AS tax
        FROM facts WHERE report_year IN (2019, 2020, 2021, 2022, 2023)
        GROUP BY reg_code, report_year) y
  JOIN dim_company c ON c.reg_code = y.reg_code)
SELECT reg_code, company_name, COUNT(*) AS years, min(coefficient) AS min_coefficient,
       max(coefficient) AS max_coefficient, avg(coefficient) AS mean_coefficient,
       max(coefficient) - min(coefficient) AS spread
FROM yearly WHERE coefficient IS NOT NULL GROUP BY reg_code, company_name""")


def sector_quarterly_estimate(spark: SparkSession, tables_dir: str,
                              base_years: Iterable[int] = R.DEFAULT_COEFFICIENT_YEARS) -> DataFrame:
    """Each activity's revenue in the quarters after the last annual reports, estimated.

    The facts of the base years are written once, as shares and coefficients both need them.
    """
    star = StarView.from_tables(spark, tables_dir)
    facts = written(star.facts.filter(F.col("report_year").isin(list(base_years))), "base-years")
    coefficients = R.conversion_coefficients_all(facts, star.dim_company, base_years)
    return R.sector_quarterly_estimate(facts, coefficients, star.tax, base_years)


SECTOR_QUARTERLY_ESTIMATE_SQL = with_star("""
, base AS (SELECT * FROM facts WHERE report_year IN (2022, 2023)),
coef AS (
  SELECT reg_code, CAST(SUM(revenue) AS DOUBLE) AS whole,
         CAST(SUM(tax) AS DOUBLE) / NULLIF(CAST(SUM(revenue) AS DOUBLE), 0) AS coefficient
  FROM (SELECT reg_code, report_year, SUM(revenue) AS revenue, MAX(tax_turnover) AS tax
        FROM base GROUP BY reg_code, report_year) GROUP BY reg_code),
shares AS (
  SELECT b.reg_code, b.activity_code, CAST(SUM(b.revenue) AS DOUBLE) / c.whole AS share, c.coefficient
  FROM base b JOIN coef c ON c.reg_code = b.reg_code AND c.coefficient > 0
  GROUP BY b.reg_code, b.activity_code, c.whole, c.coefficient HAVING SUM(b.revenue) IS NOT NULL),
quarters AS (
  SELECT reg_code, tax_year, tax_quarter, CAST(SUM(turnover) AS DOUBLE) AS turnover
  FROM tax_turnover WHERE tax_year > 2023 GROUP BY ALL HAVING SUM(turnover) IS NOT NULL)
SELECT s.activity_code, q.tax_year, q.tax_quarter,
       SUM(q.turnover / s.coefficient * s.share) AS estimated_revenue, COUNT(*) AS companies
FROM quarters q JOIN shares s ON s.reg_code = q.reg_code GROUP BY ALL""")
