"""What each refresh of a schedule sees, builds and stores, without running it.

Both reports count changes between refresh times and add them up, so their work is
linear in the lines, whatever the number of refreshes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlake.functions import values as V
from sectorlake.operators import snapshots as N
from sectorlake.schemas import FACT_COLUMNS
from sectorlake.session import written
from sectorlake.sources.lines import LineTables

COSTS = ["activity_rows", "header_rows", "tax_rows", "facts", "facts_appended"]


def run_table(spark: SparkSession, runs: list[dt.datetime]) -> DataFrame:
    """(k, run_at): the refresh times in order, from 0."""
    return spark.createDataFrame(list(enumerate(runs)), "k int, run_at timestamp")


def refresh_costs(lines: LineTables, runs: list[dt.datetime]) -> DataFrame:
    """Per refresh: rows staged, facts appended, and facts built that were stored before."""
    runs = sorted(set(runs))

    def counts(**found: F.Column) -> list[F.Column]:
        return [F.sum(found.get(name, F.lit(0))).cast("long").alias(name) for name in COSTS]

    parts = []
    for name, table in zip(COSTS, (lines.activity, lines.report, lines.tax), strict=False):
        seen = N.interval_ends(N.versioned_lines(table, runs), [], "v_start", "v_end")
        parts.append(seen.groupBy("k").agg(*counts(**{name: F.col("change")})))
    facts = N.fact_intervals(lines.activity, lines.report, lines.tax, runs)
    changes = N.presence_changes(
        N.interval_ends(facts, FACT_COLUMNS, "seen_from", "seen_to"), FACT_COLUMNS)
    parts.append(changes.groupBy("k").agg(*counts(
        facts=F.col("change"), facts_appended=F.col("is_first").cast("int"))))
    table = run_table(lines.activity.sparkSession, runs)
    for part in parts[1:]:
        parts[0] = parts[0].unionByName(part)
    per_run = table.join(parts[0].groupBy("k").agg(*counts(**{n: F.col(n) for n in COSTS})), "k", "left")
    # One row per refresh by now, so a window over all of them is small.
    until = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {name: F.coalesce(F.sum(name).over(until), F.lit(0)) for name in COSTS[:4]}
    appended = F.coalesce("facts_appended", F.lit(0))
    return per_run.select("run_at", *[total[name].alias(name) for name in COSTS[:3]],
                          appended.alias("facts_appended"),
                          (total["facts"] - appended).alias("facts_already_stored"))


def year_completeness(lines: LineTables, runs: list[dt.datetime]) -> DataFrame:
    """Per refresh and report year: reports, revenue, and its share of the last refresh's."""
    runs = sorted(set(runs))
    facts = N.fact_intervals(lines.activity, lines.report, lines.tax, runs)
    changes = written(N.presence_changes(
        N.interval_ends(facts, FACT_COLUMNS, "seen_from", "seen_to"), FACT_COLUMNS), "fact-changes")
    amount = F.when(F.col("change") > 0, F.col("revenue")).otherwise(-F.col("revenue"))
    revenue = changes.groupBy("report_year", "k").agg(
        F.sum("change").alias("facts"), F.sum(amount).alias("revenue"),
        F.sum(F.when(F.col("revenue").isNotNull(), F.col("change"))).alias("amounts"),
        F.lit(0).cast("long").alias("reports"))
    key = ["report_year", "report_id"]
    reports = (N.presence_changes(changes.select(*key, "k", "change"), key)
               .groupBy("report_year", "k").agg(F.sum("change").alias("reports")))
    # From here on there is at most one row per report year and refresh.
    points = (revenue.unionByName(reports, allowMissingColumns=True).groupBy("report_year", "k")
              .agg(*[F.sum(c).alias(c) for c in ("facts", "revenue", "amounts", "reports")]))
    order = Window.partitionBy("report_year").orderBy("k")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = points.select("report_year", "k", F.lead("k", 1, len(runs)).over(order).alias("next_k"),
                         *[F.sum(c).over(until).alias(c) for c in ("facts", "revenue", "amounts", "reports")])
    per_run = (held.filter((F.col("facts") > 0) & (F.col("k") < F.col("next_k")))
               .withColumn("k", F.explode(F.sequence("k", F.col("next_k") - 1)))
               .withColumn("revenue", F.when(F.col("amounts") > 0, F.col("revenue")).cast("decimal(28,2)")))
    last = F.max(F.when(F.col("k") == len(runs) - 1, F.col("revenue"))).over(Window.partitionBy("report_year"))
    return (per_run.withColumn("last", last).join(run_table(lines.activity.sparkSession, runs), "k")
            .select("run_at", "report_year", "reports", "revenue",
                    V.ratio("revenue", "last").alias("revenue_share")))
