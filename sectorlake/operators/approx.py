"""Approximate sizing: distinct companies, revenue quantiles, heavy activity codes.

All three are single aggregates with partial (map-side) merging of sketches, so
a hot group sends one sketch per map task rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# HyperLogLog++ relative standard deviation for company counts: 1% keeps each
# estimate within 5% of the truth by a margin of five standard deviations.
COMPANY_COUNT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_companies_per_sector(facts: DataFrame, rsd: float = COMPANY_COUNT_RSD) -> DataFrame:
    """Estimated distinct companies per (activity_code, report_year)."""
    return (facts.groupBy("activity_code", "report_year")
                 .agg(F.approx_count_distinct("reg_code", rsd).alias("companies")))


def approx_revenue_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count, approximate median and 90th percentile of revenue per code and year."""
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (facts.filter(F.col("revenue").isNotNull())
                 .groupBy("activity_code", "report_year")
                 .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
                 .select("activity_code", "report_year", "rows",
                         F.col("q")[0].cast("decimal(18,2)").alias("median"),
                         F.col("q")[1].cast("decimal(18,2)").alias("p90")))


def heavy_activity_codes(activity: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes carrying at least ``share`` of all staged activity rows, with their counts.

    The per-code count is an aggregate whose shuffle is bounded by the number
    of distinct codes per map task, so the counts are exact at no extra cost;
    the share is then taken over the (small) per-code table.
    """
    counts = activity.groupBy("activity_code").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("_total", total)
                  .filter(F.col("rows") >= F.col("_total") * F.lit(share))
                  .select("activity_code", "rows"))
