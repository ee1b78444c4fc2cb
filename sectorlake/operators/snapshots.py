"""Facts and dimensions as seen at a series of snapshot times, in one plan.

A refresh at time ``s`` sees, per source file, the latest delivery landed at
or before ``s``.  So every delivery is visible for an interval of snapshots:
from the first snapshot at or after its landing up to (not including) the
first snapshot at or after the next delivery of the same file.  With snapshot
indices, a line version is visible for ``[start, end)``.

The union of the fact rows built at every snapshot is then a set of interval
joins instead of one rebuild per snapshot:

- activity and header versions join on report_id where their intervals
  overlap;
- a company-year's tax total is piecewise constant between the snapshots where
  one of its tax lines appears or disappears; a running sum over those change
  points (a window per company-year, a handful of rows each) gives its
  segments, and facts join the segments they overlap.

Work is linear in the lines, whatever the number of snapshots; the snapshot
list itself (run times or delivery times, at most a few thousand) travels as a
literal array in the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlake.functions import values as V
from sectorlake.operators.model import company_dimension
from sectorlake.schemas import FACT_COLUMNS

# Lines for which one task joins and groups, and up to which Spark's own partitions do.
LINES_PER_TASK = 100_000
FEW_LINES = 1_000_000


def dealt(rows: DataFrame, lines: int, *keys: str) -> DataFrame:
    """Rows made from so many lines, dealt by key over tasks whose number grows with the lines.

    So the memory of a task doesn't grow with the tables.
    """
    if lines <= FEW_LINES:
        return rows
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, lines // LINES_PER_TASK), *keys)


def _count_before(times: list[dt.datetime], t: Column) -> Column:
    """Number of snapshot times strictly before ``t`` (NULL ``t`` counts all)."""
    arr = F.array(*[F.lit(x) for x in times]) if times else F.array().cast("array<timestamp>")
    return F.when(t.isNull(), F.lit(len(times))).otherwise(
        F.size(F.filter(arr, lambda s: s < t)))


def versioned_lines(lines: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Lines (copies once) with the snapshot interval [v_start, v_end) of their delivery.

    Lines of deliveries replaced before any snapshot saw them are dropped.
    """
    deliveries = lines.select("source_file", "loaded_at").distinct()
    # One row per delivery of a yearly or quarterly file, so this stays small enough to
    # window and to broadcast.
    nxt = F.lead("loaded_at").over(Window.partitionBy("source_file").orderBy("loaded_at"))
    spans = (deliveries.withColumn("next_loaded_at", nxt)
             .select("source_file", "loaded_at",
                     _count_before(times, F.col("loaded_at")).alias("v_start"),
                     _count_before(times, F.col("next_loaded_at")).alias("v_end"))
             .filter(F.col("v_start") < F.col("v_end")))
    return (dealt(lines, lines.count(), "source_file", "line_no")
                 .dropDuplicates(["source_file", "loaded_at", "line_no"])
                 .join(F.broadcast(spans), ["source_file", "loaded_at"]))


def _tax_rows(tax_versions: DataFrame) -> DataFrame:
    """Typed tax line versions: reg_code, tax_year, tax_quarter, name, county, amount, span."""
    return tax_versions.select(
        F.col("registrikood").alias("reg_code"),
        V.parse_int(V.tax_file_year("source_file"), F.col("source_file"),
                    "tax year").alias("tax_year"),
        V.quarter_label("source_file").alias("tax_quarter"),
        F.col("nimi").alias("company_name"),
        F.col("maakond").alias("county"),
        V.parse_amount("kaive").alias("turnover"),
        "v_start", "v_end")


def tax_total_segments(tax_versions: DataFrame, lines: int) -> DataFrame:
    """Piecewise-constant yearly tax totals: (reg_code, tax_year, seg_start, seg_end, total).

    Each visible tax line adds its amount at ``v_start`` and removes it at
    ``v_end``; running sums over those change points give the total of every
    segment.  ``total`` is NULL where no visible line of the company-year has
    an amount; the first segment starts at snapshot 0.

    Company-years are dealt over as many tasks as ``lines`` asks for, and stay there.
    """
    rows = dealt(_tax_rows(tax_versions).select("reg_code", "tax_year", "turnover", "v_start", "v_end"),
                 lines, "reg_code", "tax_year")
    has_value = F.when(F.col("turnover").isNotNull(), 1).otherwise(0)
    events = rows.select(
        "reg_code", "tax_year",
        F.explode(F.array(
            F.struct(F.col("v_start").alias("k"), F.col("turnover").alias("d_sum"),
                     has_value.alias("d_vals")),
            F.struct(F.col("v_end").alias("k"), (-F.col("turnover")).alias("d_sum"),
                     (-has_value).alias("d_vals")),
        )).alias("e"))
    per_point = (events.groupBy("reg_code", "tax_year", F.col("e.k").alias("k"))
                 .agg(F.sum(F.coalesce(F.col("e.d_sum"), F.lit(0))).alias("d_sum"),
                      F.sum("e.d_vals").alias("d_vals")))
    # A company-year has a handful of change points, so these windows are small.
    order = Window.partitionBy("reg_code", "tax_year").orderBy("k")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_end = F.lit(2 ** 31 - 1)
    running = (per_point
               .withColumn("total", F.sum("d_sum").over(upto))
               .withColumn("vals", F.sum("d_vals").over(upto))
               .withColumn("next_k", F.coalesce(F.lead("k").over(order), open_end))
               .withColumn("is_first", F.row_number().over(order) == 1)
               .withColumn("total", F.when(F.col("vals") > 0, F.col("total"))))

    def segment(start: Column, end: Column, total: Column) -> Column:
        return F.struct(start.alias("seg_start"), end.alias("seg_end"), total.alias("total"))

    own = segment(F.col("k"), F.col("next_k"), F.col("total"))
    before = segment(F.lit(0), F.col("k"), F.lit(None))
    return (running.select("reg_code", "tax_year", F.inline(
                F.when(F.col("is_first"), F.array(before, own)).otherwise(F.array(own))))
                   .filter(F.col("seg_start") < F.col("seg_end")))


def fact_intervals(activity_lines: DataFrame, report_lines: DataFrame,
                   tax_lines: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Fact rows with the snapshots [seen_from, seen_to) that build them.

    A fact row can have several intervals, and they can overlap.
    """
    times = sorted(set(times))
    lines = sum(table.count() for table in (activity_lines, report_lines, tax_lines))
    act = versioned_lines(activity_lines, times)
    hdr = versioned_lines(report_lines, times)
    tax = versioned_lines(tax_lines, times)
    a = act.select("report_id", F.col("emtak").alias("activity_code"),
                   V.parse_amount("jaotatud_myygitulu").alias("revenue"),
                   F.col("v_start").alias("a_s"), F.col("v_end").alias("a_e"))
    h = hdr.select(F.col("report_id").alias("h_report_id"),
                   F.col("registrikood").alias("reg_code"),
                   V.parse_int("aruandeaast", what="report year").alias("report_year"),
                   V.parse_date("period_end").alias("period_end"),
                   F.col("v_start").alias("h_s"), F.col("v_end").alias("h_e"))
    pairs = (dealt(a, lines, "report_id")
              .join(dealt(h, lines, "h_report_id"), (F.col("report_id") == F.col("h_report_id"))
                    & (F.col("a_s") < F.col("h_e")) & (F.col("h_s") < F.col("a_e")))
              .select("report_id", "activity_code", "revenue", "reg_code", "report_year",
                      "period_end",
                      F.greatest("a_s", "h_s").alias("lo"), F.least("a_e", "h_e").alias("hi")))
    segs = tax_total_segments(tax, lines).select(
        F.col("reg_code").alias("t_reg"), F.col("tax_year").alias("t_year"),
        "seg_start", "seg_end", F.col("total").cast("decimal(18,2)").alias("tax_turnover"))
    # Equal facts have one company and year, so what groups them later needs no other exchange.
    joined = dealt(pairs, lines, "reg_code", "report_year").join(
        segs, (F.col("reg_code") == F.col("t_reg")) & (F.col("report_year") == F.col("t_year"))
        & (F.col("seg_start") < F.col("hi")) & (F.col("lo") < F.col("seg_end")), "left")
    # Without tax lines of the company-year there is no segment: greatest and least skip NULLs.
    return joined.select(*FACT_COLUMNS, F.greatest("lo", "seg_start").alias("seen_from"),
                         F.least("hi", "seg_end").alias("seen_to"))


def facts_at_snapshots(activity_lines: DataFrame, report_lines: DataFrame,
                       tax_lines: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Every distinct fact row that a refresh at one of ``times`` would build."""
    rows = fact_intervals(activity_lines, report_lines, tax_lines, times)
    return rows.select(*FACT_COLUMNS).dropDuplicates(FACT_COLUMNS)


def interval_ends(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Each interval as two changes: +1 at snapshot ``k`` = start, -1 at its end."""
    ends = F.array(F.struct(F.col(start).alias("k"), F.lit(1).alias("change")),
                   F.struct(F.col(end).alias("k"), F.lit(-1).alias("change")))
    return rows.select(*keys, F.inline(ends))


def presence_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """When each distinct key appears (+1) and disappears (-1), however often it occurs.

    ``changes`` has rows of ``keys``, ``k`` and ``change``.  They are summed per key and
    snapshot first, so a key repeated a million times has no more rows in the window than
    there are snapshots.  ``is_first`` marks a key's first appearance.
    """
    per_point = changes.groupBy(*keys, "k").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(*keys).orderBy("k")
    here = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = per_point.select(*keys, "k", "change", here.alias("here"),
                               (F.row_number().over(order) == 1).alias("is_first"))
    before = F.col("here") - F.col("change")
    return (counted.withColumn("change", F.when((before == 0) & (F.col("here") > 0), 1)
                               .when((before > 0) & (F.col("here") == 0), -1))
            .filter(F.col("change").isNotNull()).drop("here"))


def company_dimension_at_snapshots(tax_lines: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Insert-only company dimension after refreshes at ``times``.

    A company enters at the first snapshot that sees one of its lines, with
    the name and county of its smallest row visible then; later snapshots
    never change it.
    """
    rows = _tax_rows(versioned_lines(tax_lines, sorted(set(times))))
    first_seen = rows.groupBy("reg_code").agg(F.min("v_start").alias("first_k"))
    visible = (rows.join(first_seen, "reg_code")
                   .filter((F.col("v_start") <= F.col("first_k"))
                           & (F.col("first_k") < F.col("v_end"))))
    return company_dimension(visible)
