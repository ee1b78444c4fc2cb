"""Replay and streaming jobs over an input folder of line tables and landed files.

Each job takes ``(spark, tables_dir)``, writes into a fresh folder under the
shared folder (warehouse, stream state and checkpoints) and returns the final
table read back.  The ``*_SQL`` constants state the results in DuckDB SQL by
brute force: staging and facts evaluated at every refresh time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.jobs.star_sql import (DELIVERY_TIMES_CTE, QUARTERLY_RUNS_CTE, facts_per_run_sql,
                                      with_star)
from sectorlake.operators.snapshots import facts_at_snapshots
from sectorlake.plans.history import refresh_costs, year_completeness
from sectorlake.plans.replay import (replay_company_dimension, replay_fact_refreshes,
                                     schedule_for)
from sectorlake.plans.warehouse import StagingArea, Warehouse, append_facts, rebuild
from sectorlake.plans.upkeep import FactLog, replay_upkeep
from sectorlake.schemas import FACT_COLUMNS
from sectorlake.session import new_run_dir
from sectorlake.sources.lines import LineTables
from sectorlake.streaming.tax_streams import (FactAppendStream, LandedTaxFileStream,
                                              TaxStagingStream, stream_table)


def warehouse_refresh_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts after replaying every quarterly refresh over the delivery history."""
    warehouse = Warehouse(spark, new_run_dir(spark, "replay"))
    replay_fact_refreshes(warehouse, LineTables.read(spark, tables_dir))
    return warehouse.read("fact_turnover").select(*FACT_COLUMNS)


def fact_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quarterly refresh adds to the facts and takes out of them, to follow the deliveries."""
    warehouse = Warehouse(spark, new_run_dir(spark, "upkeep"))
    replay_upkeep(warehouse, LineTables.read(spark, tables_dir))
    return FactLog(warehouse).changes().drop("id")


def dim_company_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company dimension after the quarterly refresh replay (first run that saw a code wins)."""
    lines = LineTables.read(spark, tables_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "replay"))
    replay_company_dimension(warehouse, lines.tax, schedule_for(lines))
    return warehouse.read("dim_company")


def fact_conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report and activity pairs stored more than once after the refresh replay.

    The replayed facts are the distinct rows built at the run times, which the
    snapshot operator derives in one plan instead of one refresh per run.
    """
    lines = LineTables.read(spark, tables_dir)
    facts = facts_at_snapshots(lines.activity, lines.report, lines.tax, schedule_for(lines))
    return (facts.groupBy("report_id", "activity_code")
                 .agg(F.count(F.lit(1)).alias("versions"),
                      F.count_distinct("revenue").alias("revenues"),
                      F.count_distinct("tax_turnover").alias("tax_totals"))
                 .filter(F.col("versions") > 1))


def refresh_history_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarterly refresh: rows staged, facts appended and facts already stored."""
    lines = LineTables.read(spark, tables_dir)
    return refresh_costs(lines, schedule_for(lines))


def report_year_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each report year was at every quarterly refresh."""
    lines = LineTables.read(spark, tables_dir)
    return year_completeness(lines, schedule_for(lines))


def warehouse_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a warehouse that holds superseded facts; each former fact and whether it stays.

    The history is loaded as a backfill: in one plan, the facts that all quarterly
    refreshes would have stored.
    """
    lines = LineTables.read(spark, tables_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "rebuild"))
    staging = StagingArea(warehouse)
    try:
        append_facts(warehouse, staging, facts_at_snapshots(
            lines.activity, lines.report, lines.tax, schedule_for(lines)))
    finally:
        staging.drop()
    before = warehouse.read("fact_turnover")
    rebuild(warehouse, lines)
    after = warehouse.read("fact_turnover").select("id", F.lit(True).alias("in_both"))
    return before.join(after, "id", "left").select(
        *FACT_COLUMNS, F.coalesce("in_both", F.lit(False)).alias("kept"))


def tax_stream_staging_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax lines read as a stream; each delivery replaces its file's staged rows."""
    job = TaxStagingStream(spark, new_run_dir(spark, "tax-stream"))
    job.run(stream_table(spark, tables_dir, "tax_lines", None))
    return job.staged()


def tax_stream_quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-quarter tax totals, corrected when a quarter file is re-published."""
    job = TaxStagingStream(spark, new_run_dir(spark, "tax-stream"))
    job.run(stream_table(spark, tables_dir, "tax_lines", None))
    return job.quarter_totals()


def tax_files_stream_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed tax CSVs read as a stream; the latest fetch of each name is staged."""
    job = LandedTaxFileStream(spark, new_run_dir(spark, "landing-stream"))
    job.run(stream_table(spark, tables_dir, "landed_files", None))
    return job.staged()


def fact_stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts appended once each, as the three line tables arrive as streams."""
    job = FactAppendStream(spark, new_run_dir(spark, "fact-stream"))
    job.run(tables_dir)
    return job.facts()


WAREHOUSE_REFRESH_REPLAY_SQL = "WITH " + facts_per_run_sql(QUARTERLY_RUNS_CTE) + """
SELECT DISTINCT report_id, activity_code, revenue, reg_code, report_year, period_end,
       tax_turnover FROM facts_r"""

DIM_COMPANY_REPLAY_SQL = "WITH " + facts_per_run_sql(QUARTERLY_RUNS_CTE) + """,
first_run AS (SELECT reg_code, min(run) AS run FROM tax_turnover_r GROUP BY reg_code)
SELECT DISTINCT ON (t.reg_code) t.reg_code, t.company_name, t.county
FROM tax_turnover_r t JOIN first_run f ON f.reg_code = t.reg_code AND f.run = t.run
ORDER BY t.reg_code, t.tax_year, t.tax_quarter NULLS LAST, t.company_name NULLS LAST,
         t.county NULLS LAST"""

FACT_CONFLICTING_VERSIONS_SQL = "WITH " + facts_per_run_sql(QUARTERLY_RUNS_CTE) + """,
stored AS (SELECT DISTINCT report_id, activity_code, revenue, reg_code, report_year, period_end,
                  tax_turnover FROM facts_r)
SELECT report_id, activity_code, COUNT(*) AS versions, COUNT(DISTINCT revenue) AS revenues,
       COUNT(DISTINCT tax_turnover) AS tax_totals
FROM stored GROUP BY report_id, activity_code HAVING COUNT(*) > 1"""

FACT_STREAM_APPEND_SQL = "WITH " + facts_per_run_sql(DELIVERY_TIMES_CTE) + """
SELECT DISTINCT report_id, activity_code, revenue, reg_code, report_year, period_end,
       tax_turnover FROM facts_r"""

TAX_STREAM_STAGING_UPSERT_SQL = with_star("""
SELECT source_file, registrikood AS reg_code, nimi AS company_name,
       CAST(replace(replace(replace(kaive, ' ', ''), chr(160), ''), ',', '.') AS DECIMAL(18,2))
         AS turnover,
       maakond AS county, CAST(split_part(source_file, '_', 3) AS INTEGER) AS tax_year,
       regexp_replace(split_part(source_file, '_', 4), '\\.csv$', '') AS tax_quarter
FROM tax_cur""")

TAX_STREAM_QUARTER_TOTALS_SQL = with_star("""
, staged AS (
  SELECT source_file, registrikood AS reg_code,
         CAST(replace(replace(replace(kaive, ' ', ''), chr(160), ''), ',', '.') AS DECIMAL(18,2))
           AS turnover,
         CAST(split_part(source_file, '_', 3) AS INTEGER) AS tax_year,
         regexp_replace(split_part(source_file, '_', 4), '\\.csv$', '') AS tax_quarter
  FROM tax_cur)
SELECT tax_year, tax_quarter, SUM(turnover) AS turnover, COUNT(DISTINCT reg_code) AS companies,
       COUNT(DISTINCT source_file) AS files
FROM staged GROUP BY tax_year, tax_quarter""")

REFRESH_HISTORY_COSTS_SQL = "WITH " + facts_per_run_sql(QUARTERLY_RUNS_CTE) + """,
built AS (
  SELECT run, run = min(run) OVER (PARTITION BY report_id, activity_code, revenue, reg_code,
                                   report_year, period_end, tax_turnover) AS is_first
  FROM facts_r)
SELECT run AS run_at,
       (SELECT COUNT(*) FROM activity_revenue_r x WHERE x.run = runs.run) AS activity_rows,
       (SELECT COUNT(*) FROM report_header_r x WHERE x.run = runs.run) AS header_rows,
       (SELECT COUNT(*) FROM tax_turnover_r x WHERE x.run = runs.run) AS tax_rows,
       (SELECT COUNT(*) FROM built x WHERE x.run = runs.run AND is_first) AS facts_appended,
       (SELECT COUNT(*) FROM built x WHERE x.run = runs.run AND NOT is_first) AS facts_already_stored
FROM runs"""

REPORT_YEAR_COMPLETENESS_SQL = "WITH " + facts_per_run_sql(QUARTERLY_RUNS_CTE) + """,
years AS (SELECT run, report_year, COUNT(DISTINCT report_id) AS reports, SUM(revenue) AS revenue
          FROM facts_r GROUP BY run, report_year)
SELECT y.run AS run_at, y.report_year, y.reports, y.revenue,
       CAST(y.revenue AS DOUBLE) / NULLIF(CAST(l.revenue AS DOUBLE), 0) AS revenue_share
FROM years y LEFT JOIN years l
  ON l.report_year IS NOT DISTINCT FROM y.report_year AND l.run = (SELECT max(run) FROM runs)"""

WAREHOUSE_REBUILD_SQL = "WITH " + facts_per_run_sql(QUARTERLY_RUNS_CTE) + """
SELECT report_id, activity_code, revenue, reg_code, report_year, period_end, tax_turnover,
       bool_or(run = (SELECT max(run) FROM runs)) AS kept
FROM facts_r GROUP BY ALL"""
