"""Staging, dimension, fact and warehouse jobs over an input folder of line tables.

Jobs that must persist tables write them into a fresh warehouse folder under the
cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.  The ``*_SQL`` constants restate the results in DuckDB SQL for tests
where a result is fixed (ids are open, so id-carrying outputs have none).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake import schemas as S
from sectorlake.jobs.star_sql import with_star
from sectorlake.operators import model as M
from sectorlake.operators import staging as ST
from sectorlake.plans.star import StarView
from sectorlake.plans.warehouse import StagingArea, Warehouse, append_facts, refresh, remove_repeated_facts
from sectorlake.session import new_run_dir
from sectorlake.sources.lines import LineTables, delivery_audit as audit_deliveries


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def _stage_and_read(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a staging table into a fresh warehouse and return it read back."""
    staging = StagingArea(_fresh_warehouse(spark))
    return staging.write(name, df)


def activity_revenue_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage activity_revenue from the current activity lines (written, then read back)."""
    lines = LineTables.read(spark, tables_dir).current()
    return _stage_and_read(spark, "activity_revenue", ST.stage_activity(lines.activity))


ACTIVITY_REVENUE_STAGING_SQL = with_star("SELECT * FROM activity_revenue")


def report_header_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage report_header from the current report lines."""
    lines = LineTables.read(spark, tables_dir).current()
    return _stage_and_read(spark, "report_header", ST.stage_header(lines.report))


REPORT_HEADER_STAGING_SQL = with_star("SELECT * FROM report_header")


def tax_turnover_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage tax_turnover from the current tax lines."""
    lines = LineTables.read(spark, tables_dir).current()
    return _stage_and_read(spark, "tax_turnover", ST.stage_tax(lines.tax))


TAX_TURNOVER_STAGING_SQL = with_star("SELECT * FROM tax_turnover")


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file version: row counts, delivery order, whether current."""
    lines = LineTables.read(spark, tables_dir)
    return audit_deliveries(lines.activity, lines.report, lines.tax)


DELIVERY_AUDIT_SQL = """
WITH d AS (
  SELECT 'activity_lines' AS table_name, source_file, loaded_at, COUNT(*) AS rows,
         COUNT(DISTINCT line_no) AS lines FROM activity_lines GROUP BY 2, 3
  UNION ALL
  SELECT 'report_lines', source_file, loaded_at, COUNT(*), COUNT(DISTINCT line_no)
  FROM report_lines GROUP BY 2, 3
  UNION ALL
  SELECT 'tax_lines', source_file, loaded_at, COUNT(*), COUNT(DISTINCT line_no)
  FROM tax_lines GROUP BY 2, 3)
SELECT table_name, source_file, loaded_at,
       CAST(row_number() OVER (PARTITION BY table_name, source_file ORDER BY loaded_at) AS INTEGER)
         AS delivery_no,
       rows, lines,
       loaded_at = max(loaded_at) OVER (PARTITION BY table_name, source_file) AS is_current
FROM d
"""


def unparseable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values that would fail typing, written to a quarantine table."""
    lines = LineTables.read(spark, tables_dir).current()
    bad = ST.unparseable_values(lines.activity, lines.report, lines.tax)
    return _stage_and_read(spark, "quarantine", bad)


UNPARSEABLE_VALUES_SQL = with_star(r"""
, amounts AS (
  SELECT 'activity_lines' AS table_name, source_file, line_no,
         'jaotatud_myygitulu' AS column_name, jaotatud_myygitulu AS value FROM act_cur
  UNION ALL
  SELECT 'tax_lines', source_file, line_no, 'kaive', kaive FROM tax_cur)
SELECT * FROM amounts
WHERE value IS NOT NULL AND NOT (
  regexp_full_match(replace(replace(replace(value, ' ', ''), chr(160), ''), ',', '.'),
                    '-?[0-9]+([.][0-9]+)?')
  AND TRY_CAST(replace(replace(replace(value, ' ', ''), chr(160), ''), ',', '.')
               AS DECIMAL(18,2)) IS NOT NULL)
UNION ALL
SELECT 'report_lines', source_file, line_no, 'aruandeaast', aruandeaast FROM rep_cur
WHERE aruandeaast IS NOT NULL
  AND NOT (regexp_full_match(aruandeaast, '-?[0-9]+') AND TRY_CAST(aruandeaast AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'report_lines', source_file, line_no, 'period_end', period_end FROM rep_cur
WHERE period_end IS NOT NULL
  AND NOT COALESCE(
    (regexp_full_match(period_end, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
       AND try_strptime(period_end, '%d.%m.%Y') IS NOT NULL)
    OR (regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND try_strptime(period_end, '%Y-%m-%d') IS NOT NULL), false)""")


def dim_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company dimension loaded insert-only into a fresh warehouse."""
    star = StarView.from_tables(spark, tables_dir)
    warehouse = _fresh_warehouse(spark)
    rows = M.company_dimension(star.tax)
    M.require_unique_key(rows, ["reg_code"], "dim_company")
    warehouse.create_if_absent("dim_company")
    stored = warehouse.read("dim_company").select("reg_code")
    warehouse.append("dim_company", rows.join(stored, "reg_code", "left_anti"))
    return warehouse.read("dim_company")


DIM_COMPANY_SQL = with_star("SELECT * FROM dim_company")


def dim_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity dimension loaded insert-only into a fresh warehouse."""
    star = StarView.from_tables(spark, tables_dir)
    warehouse = _fresh_warehouse(spark)
    rows = M.activity_dimension(star.activity)
    M.require_unique_key(rows, ["activity_code"], "dim_activity")
    warehouse.create_if_absent("dim_activity")
    stored = warehouse.read("dim_activity").select("activity_code")
    warehouse.append("dim_activity", rows.join(stored, "activity_code", "left_anti"))
    return warehouse.read("dim_activity")


DIM_ACTIVITY_SQL = with_star("SELECT * FROM dim_activity")


def annual_tax_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-year tax turnover per company."""
    return StarView.from_tables(spark, tables_dir).annual_tax


ANNUAL_TAX_TURNOVER_SQL = with_star("SELECT * FROM annual_tax")


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or conflicting keys in the staged rows; no rows means the load may proceed."""
    star = StarView.from_tables(spark, tables_dir)
    return M.key_violations(star.activity, star.header, star.tax)


KEY_VIOLATIONS_SQL = with_star("""
SELECT 'tax.reg_code' AS key_name, CAST(NULL AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM tax_turnover WHERE reg_code IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'activity.activity_code', NULL, COUNT(*)
FROM activity_revenue WHERE activity_code IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'header.report_id', report_id, COUNT(*) FROM report_header GROUP BY report_id
HAVING report_id IS NULL
    OR COUNT(DISTINCT (reg_code, report_year, period_end)) > 1""")


def fact_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated fact table with ids, written partitioned by report_year."""
    star = StarView.from_tables(spark, tables_dir)
    warehouse = _fresh_warehouse(spark)
    staging = StagingArea(warehouse)
    try:
        append_facts(warehouse, staging, star.fact_rows)
    finally:
        staging.drop()
    return warehouse.read("fact_turnover")


def fact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical fact rows before de-duplication, with their copies."""
    return M.duplicate_fact_groups(StarView.from_tables(spark, tables_dir).fact_rows)


FACT_DUPLICATE_GROUPS_SQL = with_star("""
SELECT report_id, activity_code, revenue, reg_code, report_year, period_end, tax_turnover,
       COUNT(*) AS copies
FROM fact_rows GROUP BY ALL HAVING COUNT(*) > 1""")


# Lines landed before this instant form the first of the two loads in
# fact_surrogate_ids.
FIRST_LOAD_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def fact_surrogate_ids(spark: SparkSession, tables_dir: str,
                       cutoff: dt.datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    """Two loads into one warehouse: lines landed before ``cutoff``, then all lines.

    Ids of the second load continue after the stored maximum.  Output: every
    stored fact row with the number of the load that appended it.
    """
    lines = LineTables.read(spark, tables_dir)
    warehouse = _fresh_warehouse(spark)
    boundaries = []
    for as_of, inclusive in ((cutoff, False), (None, True)):
        staging = StagingArea(warehouse)
        try:
            staged = staging.stage(lines, as_of, inclusive)
            append_facts(warehouse, staging,
                         M.fact_rows(staged.activity, staged.header, staged.tax))
        finally:
            staging.drop()
        boundaries.append(warehouse.max_fact_id())
    facts = warehouse.read("fact_turnover")
    load_no = F.when(F.col("id") <= F.lit(boundaries[0]), 1).otherwise(2).cast("int")
    return facts.select(load_no.alias("load_no"), *facts.columns)


def fact_duplicate_removal(spark: SparkSession, tables_dir: str,
                           cutoff: dt.datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    """Clean a fact table that two loads filled without checks; the rows removed.

    The loads see what those of ``fact_surrogate_ids`` see, but append every fact row.
    Of equal rows the one with the lowest id stays.
    """
    lines = LineTables.read(spark, tables_dir)
    warehouse = _fresh_warehouse(spark)
    added = []
    for as_of, inclusive in ((cutoff, False), (None, True)):
        star = StarView(lines, as_of, inclusive)
        staging = StagingArea(warehouse)
        try:
            added.append(append_facts(warehouse, staging, star.fact_rows, only_new=False))
        finally:
            staging.drop()
    load_no = F.when(F.col("id") <= added[0], 1).otherwise(2).cast("int")
    return remove_repeated_facts(warehouse).select(load_no.alias("load_no"), "id", "kept_id", *S.FACT_COLUMNS)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refresh into an empty warehouse; returns the stored fact table."""
    warehouse = _fresh_warehouse(spark)
    refresh(warehouse, LineTables.read(spark, tables_dir))
    return warehouse.read("fact_turnover")


def table_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of the six warehouse tables, as stored.

    The staging tables are written from the current lines and the dimension
    and fact tables created if absent, then every table's stored schema is
    listed; no key validation is involved, so the description is available
    even when a load would be refused.
    """
    warehouse = _fresh_warehouse(spark)
    staging = StagingArea(warehouse)
    staged = staging.stage(LineTables.read(spark, tables_dir))
    for name in ("dim_company", "dim_activity", "fact_turnover"):
        warehouse.create_if_absent(name)
    described = warehouse.describe({"activity_revenue": staged.activity,
                                    "report_header": staged.header,
                                    "tax_turnover": staged.tax})
    staging.drop()
    return described


TABLE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {pos} AS position, '{field.name}' AS column_name, "
    f"'{field.dataType.simpleString()}' AS data_type"
    for table, schema in S.WAREHOUSE_TABLES.items()
    for pos, field in enumerate(schema.fields, start=1))


def table_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Any five fact rows, as a quick look after a load."""
    return StarView.from_tables(spark, tables_dir).facts.limit(n)
