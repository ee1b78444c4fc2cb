"""DuckDB statements for the staged rows, facts and dimensions, used by the tests.

These common table expressions restate, in plain SQL over the line tables
``activity_lines``, ``report_lines`` and ``tax_lines``, what the Spark jobs
compute.  Tests run them in DuckDB and compare with the Spark results; they are
not used by the jobs themselves.
"""

# Current lines (latest delivery per file, landed copies once) and the three
# typed staging tables.
STAGED_CTES = r"""
act_cur AS (
  SELECT DISTINCT a.* FROM activity_lines a
  JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM activity_lines GROUP BY source_file) m
    USING (source_file, loaded_at)),
rep_cur AS (
  SELECT DISTINCT r.* FROM report_lines r
  JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM report_lines GROUP BY source_file) m
    USING (source_file, loaded_at)),
tax_cur AS (
  SELECT DISTINCT t.* FROM tax_lines t
  JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM tax_lines GROUP BY source_file) m
    USING (source_file, loaded_at)),
activity_revenue AS (
  SELECT report_id, emtak AS activity_code,
         CAST(replace(replace(replace(jaotatud_myygitulu, ' ', ''), chr(160), ''), ',', '.')
              AS DECIMAL(18,2)) AS revenue,
         pohitegevusala AS main_activity
  FROM act_cur),
report_header AS (
  SELECT report_id, registrikood AS reg_code, CAST(aruandeaast AS INTEGER) AS report_year,
         CASE WHEN period_end LIKE '%-%' THEN CAST(strptime(period_end, '%Y-%m-%d') AS DATE)
              ELSE CAST(strptime(period_end, '%d.%m.%Y') AS DATE) END AS period_end
  FROM rep_cur),
tax_turnover AS (
  SELECT registrikood AS reg_code, nimi AS company_name,
         CAST(replace(replace(replace(kaive, ' ', ''), chr(160), ''), ',', '.') AS DECIMAL(18,2))
           AS turnover,
         maakond AS county,
         CAST(split_part(source_file, '_', 3) AS INTEGER) AS tax_year,
         regexp_replace(split_part(source_file, '_', 4), '\.csv$', '') AS tax_quarter
  FROM tax_cur)
"""

# Annual tax totals, fact rows before and after de-duplication, dimensions.
STAR_CTES = STAGED_CTES + r""",
annual_tax AS (
  SELECT reg_code, tax_year, SUM(turnover) AS turnover FROM tax_turnover GROUP BY reg_code, tax_year),
fact_rows AS (
  SELECT a.report_id, a.activity_code, a.revenue, h.reg_code, h.report_year, h.period_end,
         CAST(t.turnover AS DECIMAL(18,2)) AS tax_turnover
  FROM activity_revenue a
  JOIN report_header h ON a.report_id = h.report_id
  LEFT JOIN annual_tax t ON t.reg_code = h.reg_code AND t.tax_year = h.report_year),
facts AS (SELECT DISTINCT * FROM fact_rows),
dim_company AS (
  SELECT DISTINCT ON (reg_code) reg_code, company_name, county FROM tax_turnover
  ORDER BY reg_code, tax_year, tax_quarter NULLS LAST, company_name NULLS LAST, county NULLS LAST),
dim_activity AS (
  SELECT DISTINCT activity_code, substring(activity_code, 1, 4) AS nace_code FROM activity_revenue)
"""


def with_star(select: str) -> str:
    """A full statement: the star CTEs followed by ``select``."""
    return "WITH " + STAR_CTES + "\n" + select.strip() + "\n"


# Refresh times of the quarterly schedule (01:00 UTC on the 11th of January,
# April, July and October) spanning the landed lines.
QUARTERLY_RUNS_CTE = """
all_times AS (SELECT loaded_at FROM activity_lines UNION ALL SELECT loaded_at FROM report_lines
              UNION ALL SELECT loaded_at FROM tax_lines),
bounds AS (SELECT min(loaded_at) AS lo, max(loaded_at) AS hi FROM all_times),
candidate_runs AS (
  SELECT make_timestamptz(y, m, 11, 1, 0, 0, 'UTC') AS run
  FROM range(1990, 2100) AS years(y), (VALUES (1), (4), (7), (10)) AS months(m)),
runs AS (
  SELECT run FROM candidate_runs, bounds
  WHERE run >= lo AND run <= (SELECT min(run) FROM candidate_runs, bounds WHERE run >= hi))
"""

# Every distinct delivery time of the three line tables.
DELIVERY_TIMES_CTE = """
runs AS (SELECT DISTINCT loaded_at AS run FROM (
  SELECT loaded_at FROM activity_lines UNION ALL SELECT loaded_at FROM report_lines
  UNION ALL SELECT loaded_at FROM tax_lines))
"""


def _as_of(table: str) -> str:
    return f"""
{table}_r AS (
  SELECT DISTINCT r.run, x.* FROM runs r
  JOIN {table} x ON x.loaded_at <= r.run
  JOIN (SELECT r2.run, y.source_file, max(y.loaded_at) AS latest
        FROM runs r2 JOIN {table} y ON y.loaded_at <= r2.run GROUP BY r2.run, y.source_file) l
    ON l.run = r.run AND l.source_file = x.source_file AND l.latest = x.loaded_at)"""


def facts_per_run_sql(runs_cte: str) -> str:
    """CTEs ``tax_turnover_r`` and ``facts_r``: staging and facts as built at each run."""
    amount = "CAST(replace(replace(replace({0}, ' ', ''), chr(160), ''), ',', '.') AS DECIMAL(18,2))"
    return runs_cte.strip() + "," + ",".join(_as_of(t) for t in (
        "activity_lines", "report_lines", "tax_lines")) + f""",
activity_revenue_r AS (
  SELECT run, report_id, emtak AS activity_code,
         {amount.format("jaotatud_myygitulu")} AS revenue FROM activity_lines_r),
report_header_r AS (
  SELECT run, report_id, registrikood AS reg_code, CAST(aruandeaast AS INTEGER) AS report_year,
         CASE WHEN period_end LIKE '%-%' THEN CAST(strptime(period_end, '%Y-%m-%d') AS DATE)
              ELSE CAST(strptime(period_end, '%d.%m.%Y') AS DATE) END AS period_end
  FROM report_lines_r),
tax_turnover_r AS (
  SELECT run, registrikood AS reg_code, nimi AS company_name,
         {amount.format("kaive")} AS turnover, maakond AS county,
         CAST(split_part(source_file, '_', 3) AS INTEGER) AS tax_year,
         regexp_replace(split_part(source_file, '_', 4), '\\.csv$', '') AS tax_quarter
  FROM tax_lines_r),
annual_tax_r AS (
  SELECT run, reg_code, tax_year, SUM(turnover) AS turnover FROM tax_turnover_r
  GROUP BY run, reg_code, tax_year),
facts_r AS (
  SELECT DISTINCT a.run, a.report_id, a.activity_code, a.revenue, h.reg_code, h.report_year,
         h.period_end, CAST(t.turnover AS DECIMAL(18,2)) AS tax_turnover
  FROM activity_revenue_r a
  JOIN report_header_r h ON h.run = a.run AND h.report_id = a.report_id
  LEFT JOIN annual_tax_r t ON t.run = h.run AND t.reg_code = h.reg_code
                          AND t.tax_year = h.report_year)
"""
