"""Stored facts that follow the current deliveries, by changing only what new ones touch.

A scheduled refresh appends, so restated reports stay stored beside their new version.
Upkeep also takes out what the current deliveries no longer give.  The facts are kept as a
log of changes: a run adds one folder with the rows it added and removed, and the facts are
the added rows that no later run removed.  A run thus takes effect as a whole or not at
all, untouched facts keep their ids, and the log tells what each delivery changed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlake import schemas as S
from sectorlake.functions import values as V
from sectorlake.operators import model as M
from sectorlake.operators import snapshots as N
from sectorlake.operators import staging as ST
from sectorlake.plans.replay import schedule_for
from sectorlake.plans.warehouse import ConsumedDeliveries, StagingArea, Warehouse, touched_lines
from sectorlake.session import path_exists
from sectorlake.sources.lines import DELIVERY_KEY, LineTables, current_deliveries

CHANGE_SCHEMA = ("run_at timestamp, change string, id long, "
                 + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.WAREHOUSE_TABLES["fact_turnover"].fields
                             if f.name in S.FACT_COLUMNS))


class FactLog:
    """The changes of all runs, in a folder per run."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.path = f"{warehouse.root}/fact_changes"

    def changes(self) -> DataFrame:
        """What the runs added and removed (run_at, change, id and the seven fact columns)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.path}/run_no=*")

    def facts(self) -> DataFrame:
        """The facts as the last run left them."""
        changes = self.changes()
        removed = changes.where("change = 'removed'").select("id")
        return changes.where("change = 'added'").join(removed, "id", "left_anti").select("id", *S.FACT_COLUMNS)

    def has(self, number: int) -> bool:
        return path_exists(self.spark, f"{self.path}/run_no={number}/_SUCCESS")

    def write(self, changes: DataFrame, number: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.path}/run_no={number}")


def touched(lines: LineTables, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and company-years (reg_code, tax_year) with a line in one of the deliveries."""
    def lines_of(table: DataFrame, name: str) -> DataFrame:
        return table.join(deliveries.where(F.col("table_name") == name).select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi")

    reports = (lines_of(lines.activity, "activity_lines").select("report_id")
               .union(lines_of(lines.report, "report_lines").select("report_id")).distinct())
    years = lines_of(lines.tax, "tax_lines").select(
        F.col("registrikood").alias("reg_code"), V.try_int(V.tax_file_year("source_file")).alias("tax_year")).distinct()
    return reports, years


def touched_facts(staging: StagingArea, lines: LineTables, deliveries: DataFrame,
                  as_of: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    """Stage the facts of all reports that the deliveries touch; returns them and the reports.

    A report is touched by its own lines and by its company's tax lines of the year.  Only
    lines of touched reports and their companies are typed.
    """
    own, reports = touched_lines(staging, lines, *touched(lines, deliveries), as_of)
    facts = M.fact_rows(ST.stage_activity(own.activity), ST.stage_header(own.report), ST.stage_tax(own.tax))
    return staging.write("fact_built", M.dedup_facts(facts)), reports


def keep_up(warehouse: Warehouse, lines: LineTables, as_of: dt.datetime | None = None) -> bool:
    """Make the stored facts equal to those of the deliveries landed by ``as_of`` (default: all).

    Returns False, without staging or writing anything, if no delivery is new since the last
    run.  A run that was stopped is done again by the next one.  The driver compares the lists of
    deliveries, which have a row per file.
    """
    spark, log, consumed = warehouse.spark, FactLog(warehouse), ConsumedDeliveries(warehouse)
    columns = ["table_name", *DELIVERY_KEY]
    deliveries = {tuple(x) for x in current_deliveries(lines, as_of).select(columns).collect()}
    previous, number = consumed.latest()
    different = deliveries ^ ({tuple(x) for x in previous.select(columns).collect()} if previous is not None else set())
    if not different:
        return False
    schema = "table_name string, source_file string, loaded_at timestamp"
    staging = StagingArea(warehouse)
    try:
        if not log.has(number + 1):
            built, reports = touched_facts(staging, lines, spark.createDataFrame(sorted(different), schema), as_of)
            stored = log.facts().join(reports, "report_id", "left_semi")
            fresh = staging.write("fact_new", M.not_yet_stored(built, stored))
            last_id = log.changes().agg(F.max("id")).first()[0] or 0
            added = M.with_sequential_ids(fresh, last_id).withColumn("change", F.lit("added"))
            removed = M.not_yet_stored(stored, built).withColumn("change", F.lit("removed"))
            run_at = F.current_timestamp() if as_of is None else F.lit(as_of)
            log.write(added.unionByName(removed).select(run_at.alias("run_at"), "change", "id", *S.FACT_COLUMNS), number + 1)
        consumed.record(spark.createDataFrame(sorted(deliveries), schema).coalesce(1), number + 1)
    finally:
        staging.drop()
    return True


def deliveries_at(lines: LineTables, runs: list[dt.datetime]) -> list[set[tuple[str, str, int]]]:
    """The current deliveries at each run: table, file and landing time in microseconds.

    One row per delivery of a yearly or quarterly file comes to the driver.
    """
    tables = {"activity_lines": lines.activity, "report_lines": lines.report, "tax_lines": lines.tax}
    landed = reduce(DataFrame.union, [table.select(F.lit(name), "source_file", F.unix_micros("loaded_at").alias("at"))
                                      .where("source_file IS NOT NULL AND at IS NOT NULL").distinct()
                                      for name, table in tables.items()]).collect()
    landed = sorted(map(tuple, landed), key=lambda x: x[2])
    return [{(*key, at) for key, at in {(name, file): at for name, file, at in landed if at <= run.timestamp() * 1e6}.items()}
            for run in runs]


def history_changes(staging: StagingArea, lines: LineTables, runs: list[dt.datetime], log: FactLog) -> DataFrame:
    """What each of the runs adds to the logged facts and removes, staged in a part for each ``run_no``.

    A fact that is stored before the first run counts as built by a run before it.
    """
    facts = N.fact_intervals(lines.activity, lines.report, lines.tax, runs)
    ends = N.interval_ends(facts, S.FACT_COLUMNS, "seen_from", "seen_to")
    stored, last_id = None, 0
    if path_exists(log.spark, log.path):
        stored, last_id = log.facts(), log.changes().agg(F.max("id")).first()[0] or 0
        before = stored.withColumns({"seen_from": F.lit(-1), "seen_to": F.lit(0)})
        ends = ends.unionByName(N.interval_ends(before, S.FACT_COLUMNS, "seen_from", "seen_to"))
    order = Window.partitionBy(*S.FACT_COLUMNS).orderBy("k")
    spans = staging.write("fact_spans", N.presence_changes(ends, S.FACT_COLUMNS)
                          .withColumn("until", F.lead("k").over(order)).where("change = 1")
                          .select(*S.FACT_COLUMNS, "k", "until"))
    known = M.with_sequential_ids(spans.where("k >= 0"), last_id)
    if stored is not None:
        gone = spans.where((F.col("k") < 0) & (F.col("until") < len(runs)))
        same = reduce(Column.__and__, [stored[c].eqNullSafe(gone[c]) for c in S.FACT_COLUMNS])
        known = known.unionByName(gone.join(stored, same).select(*[gone[c] for c in spans.columns], "id"))
    both = F.array(F.struct(F.col("k").alias("run_no"), F.lit("added").alias("change")),
                   F.struct(F.col("until").alias("run_no"), F.lit("removed").alias("change")))
    changes = known.select("id", *S.FACT_COLUMNS, F.inline(both)).where(F.col("run_no").between(0, len(runs) - 1))
    return staging.write_parts("fact_changes", changes, "run_no")


def replay_upkeep(warehouse: Warehouse, lines: LineTables, runs: list[dt.datetime] | None = None) -> int:
    """Keep the facts up at each scheduled time; returns how many runs found new deliveries.

    The changes of all runs are derived together, so the lines are read and joined once, and
    then logged run by run.  A replay that was stopped goes on after its last finished run: the
    runs before it see nothing newer than what is stored and are passed over.
    """
    spark, log, consumed = warehouse.spark, FactLog(warehouse), ConsumedDeliveries(warehouse)
    last = log.changes().agg(F.max("run_at").alias("last")).select(F.unix_micros("last")).first()[0]
    runs = [run for run in (schedule_for(lines) if runs is None else runs)
            if last is None or run.timestamp() * 1e6 >= last]
    record, number = consumed.latest()
    previous = set() if record is None else {
        tuple(x) for x in record.select("table_name", "source_file", F.unix_micros("loaded_at")).collect()}
    due = []
    for run, current in zip(runs, deliveries_at(lines, runs), strict=True):
        if current != previous:
            due.append((run, current))
        previous = current
    if not due:
        return 0
    if log.has(number + 1):  # logged by a run that was stopped before it noted its deliveries
        return keep_up(warehouse, lines, due[0][0]) + replay_upkeep(warehouse, lines, runs)
    staging = StagingArea(warehouse)
    try:
        changes = history_changes(staging, lines, [run for run, _ in due], log)
        for i, (run, current) in enumerate(due):
            log.write(changes.where(F.col("run_no") == i).select(
                F.lit(run).alias("run_at"), "change", "id", *S.FACT_COLUMNS), number + i + 1)
            seen = spark.createDataFrame(sorted(current), "table_name string, source_file string, at long")
            consumed.record(seen.select("table_name", "source_file", F.timestamp_micros("at").alias("loaded_at"))
                            .coalesce(1), number + i + 1)
            staging.drop_part("fact_changes", "run_no", i)
    finally:
        staging.drop()
    return len(due)
