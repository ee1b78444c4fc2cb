"""Data-quality checks on staged rows: orphans, fiscal-year mismatches, odd codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlake.functions import values as V


def orphan_report_lines(activity: DataFrame, header: DataFrame) -> DataFrame:
    """Activity rows without a header ('activity') and headers without activity rows.

    One row per (side, report_id) with the number of that side's rows.  A NULL
    report id never matches, so it is reported with report_id NULL.  Both
    sides are counted per report first, so the anti joins run on one row per
    report.
    """
    act = activity.groupBy("report_id").agg(F.count(F.lit(1)).alias("rows"))
    hdr = header.groupBy("report_id").agg(F.count(F.lit(1)).alias("rows"))
    act_side = (act.join(hdr.select("report_id"), "report_id", "left_anti")
                   .select(F.lit("activity").alias("side"), "report_id", "rows"))
    hdr_side = (hdr.join(act.select("report_id"), "report_id", "left_anti")
                   .select(F.lit("header").alias("side"), "report_id", "rows"))
    return act_side.unionByName(hdr_side)


def fiscal_year_mismatch(header: DataFrame) -> DataFrame:
    """Distinct header rows whose period end is missing or in another year."""
    return (header.filter(F.col("period_end").isNull()
                          | (F.year("period_end") != F.col("report_year")))
                  .select("report_id", "reg_code", "report_year", "period_end")
                  .distinct())


def activity_code_anomalies(activity: DataFrame) -> DataFrame:
    """Codes that are NULL or not exactly five digits, with row and report counts."""
    odd = activity.filter(F.col("activity_code").isNull()
                          | ~V.is_five_digit_code("activity_code"))
    return (odd.groupBy("activity_code")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("report_id").alias("reports")))
