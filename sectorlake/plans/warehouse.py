"""The warehouse: typed Parquet tables and the repeatable refresh.

Tables live in folders under one root on shared storage.  Dimensions are
insert-only (anti join, then append), facts are appended with ids continuing
after the stored maximum and partitioned by ``report_year``.  Staging tables
live in a folder of their own per refresh run and are dropped at its end.

A refresh is safe to repeat and to restart: every write step either commits as
a whole or not at all, and every insert first removes what is already stored,
so running a stopped refresh again leaves the same tables as an uninterrupted
one (apart from which row holds which id).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake import schemas as S
from sectorlake.operators import model as M
from sectorlake.operators import staging as ST
from sectorlake.session import (delete_path, list_dirs, list_files, path_exists, read_text,
                                write_text, written)
from sectorlake.functions import values as V
from sectorlake.sources.lines import LineTables, current_deliveries, latest_lines, without_copies

PARTITION_COLUMNS = {"fact_turnover": ["report_year"]}


class Warehouse:
    """Typed Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Folder of a table: its latest complete replacement, or the first one."""
        versions = f"{self.root}/_replaced/{name}"
        complete = [v for v in list_dirs(self.spark, versions)
                    if path_exists(self.spark, f"{versions}/{v}/_SUCCESS")]
        return f"{versions}/{max(complete)}" if complete else f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows; ``df`` may read the table.

        The rows go to a new folder, which counts from the moment Spark has written it
        whole: a stop before leaves the table as it was.  The former folder stays, for
        those who still read it.
        """
        versions = f"{self.root}/_replaced/{name}"
        number = max(map(int, list_dirs(self.spark, versions)), default=0) + 1
        self._writer(self._typed(name, df), name).parquet(f"{versions}/{number:08d}")

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def create_if_absent(self, name: str) -> None:
        """Create an empty typed table unless one exists (CREATE TABLE IF NOT EXISTS)."""
        if not self.exists(name):
            empty = self.spark.createDataFrame([], S.WAREHOUSE_TABLES[name])
            self._writer(empty, name).mode("ignore").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table in declared column order; empty and typed when absent."""
        schema = S.WAREHOUSE_TABLES[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(self._typed(name, df), name).mode("append").parquet(self.path(name))

    @staticmethod
    def _typed(name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in S.WAREHOUSE_TABLES[name].fields])

    def _writer(self, df: DataFrame, name: str):
        writer = df.write
        if name in PARTITION_COLUMNS:
            writer = writer.partitionBy(*PARTITION_COLUMNS[name])
        return writer

    def describe(self, tables: dict[str, DataFrame] | None = None) -> DataFrame:
        """Each warehouse column's name and Spark SQL type, in declared order.

        Stored tables report the schema read from storage, tables not yet
        created their declared schema; ``tables`` supplies tables stored
        elsewhere (such as a run's staging tables).
        """
        tables = tables or {}
        rows = [(table, position, field.name, field.dataType.simpleString())
                for table in S.WAREHOUSE_TABLES
                for position, field in enumerate(
                    tables.get(table, self.read(table)).schema.fields, start=1)]
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string")

    def register_views(self) -> list[str]:
        """Expose the stored tables to SQL as temporary views under their names."""
        names = [name for name in S.WAREHOUSE_TABLES if self.exists(name)]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def max_fact_id(self) -> int:
        """The stored maximum fact id, 0 for an empty table (one scalar to the driver).

        Each load leaves a high-water mark; only ids above the latest mark
        are read, and Parquet statistics skip every row group whose largest
        id is below it, so the fact table is not scanned.  A mark missing
        after a stopped load is harmless: the ids above the older mark are
        still found.
        """
        mark = self._id_mark()
        facts = self.read("fact_turnover")
        if mark:
            facts = facts.filter(F.col("id") > F.lit(mark))
        value = facts.agg(F.max("id")).first()[0]
        return int(value) if value is not None else mark

    def mark_ids(self, max_id: int) -> None:
        """Record a high-water mark of the fact ids (a new small file per load)."""
        write_text(self.spark, f"{self.root}/_id_marks/{uuid.uuid4().hex}", str(max_id))

    def _id_mark(self) -> int:
        marks = [read_text(self.spark, path) for path in
                 list_files(self.spark, f"{self.root}/_id_marks")]
        return max((int(m) for m in marks if m and m.strip().isdigit()), default=0)


@dataclass
class Staged:
    activity: DataFrame
    header: DataFrame
    tax: DataFrame


class StagingArea:
    """Staging tables of one refresh run, in a folder only that run uses."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex
        self.root = f"{warehouse.root}/_staging/{self.run_id}"
        self._created = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_parts(self, name: str, df: DataFrame, by: str) -> DataFrame:
        """Write a staging table with a folder for each value of ``by``, in files of even size."""
        self._created = True
        df.hint("rebalance", by).write.partitionBy(by).parquet(self.path(name))
        return self.warehouse.spark.read.schema(df.schema).parquet(self.path(name))

    def drop_part(self, name: str, by: str, value: int) -> None:
        """Drop one folder of a table that ``write_parts`` wrote."""
        delete_path(self.warehouse.spark, f"{self.path(name)}/{by}={value}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a staging table and return it read back.

        A typing error raises inside the write job, which then commits
        nothing.  Reading back gives later steps a fixed partitioning and
        cuts the lineage to the raw lines.
        """
        self._created = True
        df.write.mode("overwrite").parquet(self.path(name))
        schema = S.WAREHOUSE_TABLES.get(name)
        back = self.warehouse.spark.read.parquet(self.path(name))
        return back.select(*schema.fieldNames()) if schema else back

    def stage(self, lines: LineTables, as_of: dt.datetime | None = None,
              inclusive: bool = True) -> Staged:
        """Stage the lines current as of ``as_of`` (all lines when None)."""
        return self.stage_current(lines.current(as_of, inclusive))

    def stage_current(self, current: LineTables) -> Staged:
        """Type the given lines and write them as the three staging tables."""
        return Staged(
            activity=self.write("activity_revenue", ST.stage_activity(current.activity)),
            header=self.write("report_header", ST.stage_header(current.report)),
            tax=self.write("tax_turnover", ST.stage_tax(current.tax)),
        )

    def drop(self) -> None:
        """Drop this run's staging tables (the folder this run created)."""
        if self._created:
            delete_path(self.warehouse.spark, self.root)
            self._created = False


def load_dimensions(warehouse: Warehouse, staged: Staged) -> None:
    """Validate keys, then insert dimension rows for keys not yet present."""
    companies = M.company_dimension(staged.tax)
    activities = M.activity_dimension(staged.activity)
    M.require_unique_key(companies, ["reg_code"], "dim_company")
    M.require_unique_key(activities, ["activity_code"], "dim_activity")
    for name, rows, key in (("dim_company", companies, ["reg_code"]),
                            ("dim_activity", activities, ["activity_code"])):
        warehouse.create_if_absent(name)
        stored = warehouse.read(name).select(*key)
        warehouse.append(name, rows.join(stored, key, "left_anti"))


def append_facts(warehouse: Warehouse, staging: StagingArea, rows: DataFrame,
                 only_new: bool = True) -> int:
    """Append fact rows not yet stored, with ids after the stored maximum.

    The new rows are written to staging first so that their partitioning is
    fixed while ids are derived; returns the number of rows appended.  With
    ``only_new`` false, all rows are appended, stored or not.
    """
    warehouse.create_if_absent("fact_turnover")
    if only_new:
        rows = M.not_yet_stored(M.dedup_facts(rows), warehouse.read("fact_turnover"))
    fresh = staging.write("fact_new", rows)
    start = warehouse.max_fact_id()
    with_ids = M.with_sequential_ids(fresh, start_after=start)
    warehouse.append("fact_turnover", with_ids)
    # Counting the small staging table needs only its Parquet footers.
    added = fresh.count()
    warehouse.mark_ids(start + added)
    return added


def refresh_from(warehouse: Warehouse, stage: Callable[[StagingArea], Staged],
                 drop_staging: bool = True, run_id: str | None = None) -> int:
    """One warehouse refresh from staged rows; returns the facts appended.

    ``stage`` writes the three staging tables into the run's staging area.
    Keys are validated, new dimension rows inserted, new facts appended with
    continuing ids, and the staging tables dropped.
    """
    staging = StagingArea(warehouse, run_id)
    try:
        staged = stage(staging)
        load_dimensions(warehouse, staged)
        added = append_facts(warehouse, staging,
                             M.fact_rows(staged.activity, staged.header, staged.tax))
    finally:
        if drop_staging:
            staging.drop()
    return added


class ConsumedDeliveries:
    """The deliveries each completed refresh consumed, kept beside the warehouse.

    One partition per completed refresh (``refresh_no``), written once and
    never rewritten; the latest partition tells the next refresh which
    deliveries are new since then.  A refresh that stops before recording
    leaves the previous record in place, so its rerun sees the same changes.
    Refreshes of the facts alone have a record of their own (``with_dims``
    false), as the dimensions still lack what those consumed.
    """

    def __init__(self, warehouse: Warehouse, with_dims: bool = True):
        self.spark = warehouse.spark
        self.path = f"{warehouse.root}/_consumed{'' if with_dims else '_facts'}"

    def latest(self) -> tuple[DataFrame | None, int]:
        """The latest complete record and its number, found by listing (no Spark job)."""
        numbers = [int(name.split("=", 1)[1]) for name in list_dirs(self.spark, self.path)
                   if name.startswith("refresh_no=") and name.split("=", 1)[1].isdigit()
                   and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")]
        if not numbers:
            return None, 0
        number = max(numbers)
        return self.spark.read.parquet(f"{self.path}/refresh_no={number}"), number

    def record(self, deliveries: DataFrame, number: int) -> None:
        deliveries.write.mode("ignore").parquet(f"{self.path}/refresh_no={number}")


def same_deliveries(one: DataFrame, other: DataFrame) -> bool:
    """Whether two lists of deliveries are equal."""
    key = ["table_name", "source_file", "loaded_at"]
    return one.select(key).union(other.select(key)).groupBy(key).count().where("count = 1").isEmpty()


def changed_keys(lines: LineTables, current: DataFrame,
                 previous: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and company-years whose facts may differ from the previous refresh's.

    Reports with lines in activity or header deliveries that are new since
    then; company-years with lines in tax deliveries that are new or that
    were replaced (a company dropped from a re-published file changes its
    total too).  Deliveries are one row per file, so AQE broadcasts them
    into the line scans.
    """
    key = ["table_name", "source_file", "loaded_at"]
    new = current.join(previous, key, "left_anti")
    replaced = previous.join(current, key, "left_anti")

    def lines_of(table: DataFrame, name: str, deliveries: DataFrame) -> DataFrame:
        chosen = deliveries.filter(F.col("table_name") == name).select("source_file", "loaded_at")
        return table.join(chosen, ["source_file", "loaded_at"], "left_semi")

    reports = (lines_of(lines.activity, "activity_lines", new).select("report_id")
               .unionByName(lines_of(lines.report, "report_lines", new).select("report_id"))
               .distinct())
    company_years = (lines_of(lines.tax, "tax_lines", new.unionByName(replaced))
                     .select(F.col("registrikood").alias("reg_code"),
                             V.try_int(V.tax_file_year("source_file")).alias("tax_year"))
                     .distinct())
    return reports, company_years


def touched_lines(staging: StagingArea, lines: LineTables, reports: DataFrame, company_years: DataFrame,
                  as_of: dt.datetime | None = None, inclusive: bool = True) -> tuple[LineTables, DataFrame]:
    """The current lines that facts of the given reports and company-years are built from.

    A company-year stands for the reports with its tax total.  The companies' tax lines of
    all years are taken, since a new company's name comes from its earliest.  Returns the
    lines and the reports.  The lines are chosen before copies are removed, so only the
    chosen ones are shuffled.
    """
    activity, report, tax = (latest_lines(x, as_of, inclusive) for x in (lines.activity, lines.report, lines.tax))
    years = staging.write("touched_years", company_years)
    keyed = report.withColumns({"reg_code": F.col("registrikood"), "tax_year": V.try_int("aruandeaast")})
    of_years = keyed.join(years, ["reg_code", "tax_year"], "left_semi").select("report_id")
    reports = staging.write("touched_reports", reports.union(of_years).distinct())
    headers = report.join(reports, "report_id", "left_semi")
    companies = staging.write("touched_companies", headers.select(F.col("registrikood").alias("company"))
                              .union(years.select("reg_code")).distinct())
    # A line without a company code must reach the key check.
    own = F.col("registrikood").eqNullSafe(F.col("company"))
    chosen = activity.join(reports, "report_id", "left_semi"), headers, tax.join(companies, own, "left_semi")
    return LineTables(*map(without_copies, chosen)), reports


def refresh(warehouse: Warehouse, lines: LineTables, drop_staging: bool = True,
            run_id: str | None = None, as_of: dt.datetime | None = None,
            inclusive: bool = True, incremental: bool = True,
            load_dims: bool = True) -> int:
    """One warehouse refresh from the lines current as of ``as_of`` (default: all).

    Stages the three extracts, validates keys and inserts new dimension rows
    (unless ``load_dims`` is false), appends new facts and drops staging.
    With ``incremental`` (the default), only lines of reports and companies
    touched by deliveries that arrived since the last completed refresh are
    staged, and none if there are no such deliveries: every other row was
    built by that refresh and is stored already, so the result is the same as
    that of a full refresh.  The rebuilt rows are few enough for AQE to
    broadcast them against the stored facts instead of reshuffling the whole
    fact table.  Returns the number of facts appended.
    """
    staging = StagingArea(warehouse, run_id)
    consumed = ConsumedDeliveries(warehouse, load_dims)
    current = written(current_deliveries(lines, as_of, inclusive), "deliveries")
    previous, number = consumed.latest()
    try:
        if incremental and previous is not None and warehouse.exists("fact_turnover"):
            if same_deliveries(current, previous):
                return 0
            changed = changed_keys(lines, current, previous)
            staged = staging.stage_current(touched_lines(staging, lines, *changed, as_of, inclusive)[0])
        else:
            staged = staging.stage(lines, as_of, inclusive)
        if load_dims:
            load_dimensions(warehouse, staged)
        added = append_facts(warehouse, staging, M.fact_rows(staged.activity, staged.header, staged.tax))
        consumed.record(current, number + 1)
    finally:
        if drop_staging:
            staging.drop()
    return added


def rebuild(warehouse: Warehouse, lines: LineTables) -> None:
    """Replace the stored facts by those of the current deliveries.

    Refreshes only append, so a restated report or tax total leaves its former facts
    stored, and sums count them twice.  A rebuild drops those.  Facts that stay keep
    their ids, missing ones get new ids, and the dimensions are left as they are; the
    next refresh adds what they lack.
    """
    staging = StagingArea(warehouse)
    try:
        staged = staging.stage(lines)
        current = staging.write("fact_current", M.dedup_facts(
            M.fact_rows(staged.activity, staged.header, staged.tax)))
        stored = warehouse.read("fact_turnover")
        fresh = staging.write("fact_new", M.not_yet_stored(current, stored))
        start = warehouse.max_fact_id()
        kept = M.still_built(stored, current)
        warehouse.replace("fact_turnover", kept.unionByName(M.with_sequential_ids(fresh, start)))
        warehouse.mark_ids(start + fresh.count())
    finally:
        staging.drop()


def remove_repeated_facts(warehouse: Warehouse) -> DataFrame:
    """Drop stored facts that repeat a row of lower id; returns them with that id."""
    stored = warehouse.read("fact_turnover")
    repeated = written(M.repeated_facts(stored), "repeated-facts")
    warehouse.replace("fact_turnover", stored.join(repeated.select("id"), "id", "left_anti"))
    return repeated
