"""Data-quality, history and sizing jobs over an input folder of line tables.

Each job takes ``(spark, tables_dir)``; ``*_SQL`` constants restate fixed
results in DuckDB SQL for tests.  Approximate jobs have no statement: their
tests compare against exact counts within the promised error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorlake.jobs.star_sql import with_star
from sectorlake.operators import approx as A
from sectorlake.operators import history as H
from sectorlake.operators import quality as Q
from sectorlake.plans.star import StarView
from sectorlake.sources.lines import LineTables


def orphan_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged activity rows without a header and headers without activity rows."""
    star = StarView.from_tables(spark, tables_dir)
    return Q.orphan_report_lines(star.activity, star.header)


ORPHAN_REPORT_LINES_SQL = with_star("""
SELECT 'activity' AS side, report_id, COUNT(*) AS rows FROM activity_revenue a
WHERE NOT EXISTS (SELECT 1 FROM report_header h WHERE h.report_id = a.report_id)
GROUP BY report_id
UNION ALL
SELECT 'header', report_id, COUNT(*) FROM report_header h
WHERE NOT EXISTS (SELECT 1 FROM activity_revenue a WHERE a.report_id = h.report_id)
GROUP BY report_id""")


def fiscal_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose period end is missing or falls outside the report year."""
    return Q.fiscal_year_mismatch(StarView.from_tables(spark, tables_dir).header)


FISCAL_YEAR_MISMATCH_SQL = with_star("""
SELECT DISTINCT report_id, reg_code, report_year, period_end FROM report_header
WHERE period_end IS NULL OR year(period_end) <> report_year""")


def activity_code_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity codes that are missing or not five digits."""
    return Q.activity_code_anomalies(StarView.from_tables(spark, tables_dir).activity)


ACTIVITY_CODE_ANOMALIES_SQL = with_star("""
SELECT activity_code, COUNT(*) AS rows, COUNT(DISTINCT report_id) AS reports
FROM activity_revenue
WHERE activity_code IS NULL OR NOT regexp_full_match(activity_code, '[0-9]{5}')
GROUP BY activity_code""")


def company_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name a company used, with its first and last quarter."""
    return H.company_name_history(StarView.from_tables(spark, tables_dir).tax)


COMPANY_NAME_HISTORY_SQL = with_star("""
SELECT reg_code, company_name,
       min({'y': tax_year, 'q': tax_quarter}).y AS first_year,
       min({'y': tax_year, 'q': tax_quarter}).q AS first_quarter,
       max({'y': tax_year, 'q': tax_quarter}).y AS last_year,
       max({'y': tax_year, 'q': tax_quarter}).q AS last_quarter,
       COUNT(DISTINCT (tax_year, tax_quarter)) AS quarters
FROM tax_turnover GROUP BY reg_code, company_name""")


def dim_company_stale_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose frozen dimension name differs from their latest tax name."""
    star = StarView.from_tables(spark, tables_dir)
    return H.dim_company_stale_names(star.tax, star.dim_company)


DIM_COMPANY_STALE_NAMES_SQL = with_star("""
, latest AS (
  SELECT DISTINCT ON (reg_code) reg_code, company_name AS latest_name,
         tax_year AS latest_year, tax_quarter AS latest_quarter
  FROM tax_turnover ORDER BY reg_code, tax_year DESC, tax_quarter DESC, company_name DESC NULLS LAST)
SELECT d.reg_code, d.company_name AS dim_name, l.latest_name, l.latest_year, l.latest_quarter
FROM dim_company d JOIN latest l ON l.reg_code = d.reg_code
WHERE d.company_name IS DISTINCT FROM l.latest_name""")


def _restatement_sql(table: str, keys: dict[str, str], value_raw: str, value_name: str) -> str:
    key_select = ", ".join(f"{src} AS {name}" for name, src in keys.items())
    key_names = ", ".join(keys)
    key_match = " AND ".join(f"n.{k} IS NOT DISTINCT FROM o.{k}" for k in keys)
    key_out = ", ".join(f"CASE WHEN n.present THEN n.{k} ELSE o.{k} END AS {k}" for k in keys)
    amount = (f"CAST(replace(replace(replace({value_raw}, ' ', ''), chr(160), ''), ',', '.') "
              f"AS DECIMAL(18,2))")
    return f"""
WITH once AS (SELECT DISTINCT ON (source_file, loaded_at, line_no) * FROM {table}
              ORDER BY source_file, loaded_at, line_no),
dl AS (SELECT source_file, loaded_at,
              row_number() OVER (PARTITION BY source_file ORDER BY loaded_at) AS delivery_no
       FROM (SELECT DISTINCT source_file, loaded_at FROM {table})),
v AS (SELECT o.source_file, d.delivery_no, {key_select}, SUM({amount}) AS v, true AS present
      FROM once o JOIN dl d USING (source_file, loaded_at)
      GROUP BY o.source_file, d.delivery_no, {key_names}),
n AS (SELECT * FROM v),
o AS (SELECT source_file, delivery_no + 1 AS delivery_no, {key_names}, v, present FROM v),
j AS (SELECT COALESCE(n.source_file, o.source_file) AS source_file,
             COALESCE(n.delivery_no, o.delivery_no) AS delivery_no, {key_out},
             CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed'
                  WHEN n.v IS DISTINCT FROM o.v THEN 'changed' END AS change,
             o.v AS old_{value_name}, n.v AS new_{value_name}
      FROM n FULL JOIN o ON n.source_file = o.source_file AND n.delivery_no = o.delivery_no
                         AND {key_match})
SELECT j.source_file, dl.loaded_at, {key_names}, change, old_{value_name}, new_{value_name}
FROM j JOIN dl ON dl.source_file = j.source_file AND dl.delivery_no = j.delivery_no
WHERE change IS NOT NULL AND j.delivery_no > 1
"""


def tax_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change capture between successive deliveries of each quarterly tax file."""
    return H.tax_restatements(LineTables.read(spark, tables_dir).tax)


TAX_RESTATEMENTS_SQL = _restatement_sql("tax_lines", {"reg_code": "registrikood"},
                                        "kaive", "turnover")


def register_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change capture between successive deliveries of each register revenue file."""
    return H.register_restatements(LineTables.read(spark, tables_dir).activity)


REGISTER_RESTATEMENTS_SQL = _restatement_sql(
    "activity_lines", {"report_id": "report_id", "activity_code": "emtak"},
    "jaotatud_myygitulu", "revenue")


def late_tax_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from quarter end to each tax file delivery, late first deliveries flagged."""
    return H.late_tax_deliveries(LineTables.read(spark, tables_dir).tax)


LATE_TAX_DELIVERIES_SQL = r"""
WITH d AS (
  SELECT source_file, loaded_at, COUNT(DISTINCT line_no) AS rows,
         CAST(split_part(source_file, '_', 3) AS INTEGER) AS y,
         regexp_replace(split_part(source_file, '_', 4), '\.csv$', '') AS q
  FROM tax_lines GROUP BY source_file, loaded_at),
e AS (
  SELECT *, last_day(make_date(y, CASE q WHEN 'i' THEN 3 WHEN 'ii' THEN 6 WHEN 'iii' THEN 9
                                         WHEN 'iv' THEN 12 END, 1)) AS quarter_end,
         CAST(row_number() OVER (PARTITION BY source_file ORDER BY loaded_at) AS INTEGER)
           AS delivery_no
  FROM d)
SELECT source_file, loaded_at, quarter_end, delivery_no,
       CAST(date_diff('day', quarter_end, CAST(loaded_at AS DATE)) AS INTEGER) AS days_after,
       delivery_no = 1 AND date_diff('day', quarter_end, CAST(loaded_at AS DATE)) > 10 AS late,
       rows
FROM e
"""


def approx_companies_per_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct companies per activity code and report year."""
    return A.approx_companies_per_sector(StarView.from_tables(spark, tables_dir).facts)


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of revenue per code and year."""
    return A.approx_revenue_quantiles(StarView.from_tables(spark, tables_dir).facts)


def approx_heavy_activity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity codes carrying at least 1% of staged activity rows."""
    return A.heavy_activity_codes(StarView.from_tables(spark, tables_dir).activity)


APPROX_HEAVY_ACTIVITY_CODES_SQL = with_star("""
SELECT activity_code, COUNT(*) AS rows FROM activity_revenue GROUP BY activity_code
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM activity_revenue)""")
