"""Warehouse refresh: idempotence, restart, continuing ids, key validation."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sectorlake.jobs import model as jobs
from sectorlake.operators import model as M
from sectorlake.plans.star import StarView
from sectorlake.plans.warehouse import (StagingArea, Warehouse, changed_keys, load_dimensions,
                                        rebuild, refresh)
from sectorlake.schemas import FACT_COLUMNS, FACT_TURNOVER
from sectorlake.sources.lines import LineTables, current_deliveries


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


def _tables(warehouse):
    return {name: sorted(map(tuple, warehouse.read(name).select(*cols).collect()))
            for name, cols in (("dim_company", ["reg_code", "company_name", "county"]),
                               ("dim_activity", ["activity_code", "nace_code"]),
                               ("fact_turnover", FACT_COLUMNS))}


def test_refresh_twice_changes_nothing(spark, small_dir):
    warehouse = _warehouse(spark)
    lines = LineTables.read(spark, small_dir)
    first = refresh(warehouse, lines)
    before = _tables(warehouse)
    ids = sorted(r.id for r in warehouse.read("fact_turnover").collect())
    assert ids == list(range(1, first + 1))
    assert refresh(warehouse, lines) == 0
    assert _tables(warehouse) == before
    expected = sorted(map(tuple, StarView(lines).facts.collect()))
    assert before["fact_turnover"] == expected


def test_restart_after_a_stop_equals_one_refresh(spark, small_dir):
    lines = LineTables.read(spark, small_dir)
    whole = _warehouse(spark)
    refresh(whole, lines)
    stopped = _warehouse(spark)
    staging = StagingArea(stopped)
    load_dimensions(stopped, staging.stage(lines))
    # The run stops here, before facts are appended and staging is dropped.
    refresh(stopped, lines)
    assert _tables(stopped) == _tables(whole)


def test_two_loads_continue_ids(spark, small_dir):
    rows = jobs.fact_surrogate_ids(spark, small_dir).collect()
    first = sorted(r.id for r in rows if r.load_no == 1)
    second = sorted(r.id for r in rows if r.load_no == 2)
    assert first == list(range(1, len(first) + 1))
    assert second == list(range(len(first) + 1, len(first) + len(second) + 1))
    keys = [tuple(r[c] for c in FACT_COLUMNS) for r in rows]
    assert len(keys) == len(set(keys))
    lines = LineTables.read(spark, small_dir)
    cutoff = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    early = set(map(tuple, StarView(lines, cutoff, inclusive=False).facts.collect()))
    late = set(map(tuple, StarView(lines).facts.collect()))
    assert set(keys) == early | late


def test_null_company_code_fails_before_writing(spark, small_dir):
    lines = LineTables.read(spark, small_dir)
    # A made-up tax line without a company code.
    bad = spark.createDataFrame(
        [("tasutud_maksud_2023_i_kvartal.csv", dt.datetime(2030, 1, 1), 2, None, "X OÜ",
          "1,00", "Harju")], lines.tax.schema)
    warehouse = _warehouse(spark)
    with pytest.raises(M.KeyViolation):
        refresh(warehouse, LineTables(lines.activity, lines.report, lines.tax.unionByName(bad)))
    assert not warehouse.exists("dim_company")
    assert not warehouse.exists("fact_turnover")


def test_unparseable_amount_fails_staging_without_output(spark, small_dir):
    lines = LineTables.read(spark, small_dir)
    # A made-up activity line whose amount is not a number.
    bad = spark.createDataFrame(
        [("aruannete_EMTAK_2099.csv", dt.datetime(2030, 1, 1), 2, "r1", "62011", "12x", "jah")],
        lines.activity.schema)
    warehouse = _warehouse(spark)
    with pytest.raises(Exception, match="unparseable amount"):
        refresh(warehouse, LineTables(lines.activity.unionByName(bad), lines.report, lines.tax))
    assert not warehouse.exists("fact_turnover")


def test_fact_table_is_partitioned_by_report_year(spark, small_dir):
    warehouse = _warehouse(spark)
    refresh(warehouse, LineTables.read(spark, small_dir))
    plan = warehouse.read("fact_turnover").filter("report_year = 2023")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_year" in plan


def test_incremental_refresh_rebuilds_only_changed_keys(spark, small_dir):
    lines = LineTables.read(spark, small_dir)
    cutoff = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    current = current_deliveries(lines)
    reports, company_years = changed_keys(lines, current, current)
    assert reports.count() == 0 and company_years.count() == 0
    earlier = current_deliveries(lines, cutoff, inclusive=False)
    reports, company_years = changed_keys(lines, current, earlier)
    landed_later = (lines.activity.filter(F.col("loaded_at") >= F.lit(cutoff))
                    .select("report_id").distinct())
    assert reports.count() > 0
    assert landed_later.join(reports, "report_id", "left_anti").count() == 0
    incremental, full = _warehouse(spark), _warehouse(spark)
    for warehouse, flag in ((incremental, True), (full, False)):
        refresh(warehouse, lines, as_of=cutoff, inclusive=False, incremental=flag)
        refresh(warehouse, lines, incremental=flag)
    assert _tables(incremental) == _tables(full)


def test_refresh_without_new_deliveries_stages_nothing(spark, small_dir, monkeypatch):
    warehouse, lines = _warehouse(spark), LineTables.read(spark, small_dir)
    cutoff = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    refresh(warehouse, lines, as_of=cutoff)
    staged, write = {}, StagingArea.write

    def counted(self, name, df):
        found = write(self, name, df)
        staged[name] = found.count()
        return found

    monkeypatch.setattr(StagingArea, "write", counted)
    assert refresh(warehouse, lines, as_of=cutoff) == 0 and not staged
    # A late delivery of one made-up report stages that report and its company alone.
    header = lines.report.limit(1).withColumns({
        "source_file": F.lit("yldandmed_late.csv"), "report_id": F.lit("made-up"),
        "loaded_at": F.lit(cutoff), "registrikood": F.lit("made-up company")})
    activity = lines.activity.limit(1).withColumns({
        "source_file": F.lit("EMTAK_late.csv"), "report_id": F.lit("made-up"), "loaded_at": F.lit(cutoff)})
    more = LineTables(lines.activity.union(activity), lines.report.union(header), lines.tax)
    assert refresh(warehouse, more, as_of=cutoff) == 1
    assert (staged["activity_revenue"], staged["report_header"], staged["tax_turnover"]) == (1, 1, 0)


def test_dimensions_follow_after_refreshes_of_facts_alone(spark, small_dir):
    lines = LineTables.read(spark, small_dir)
    late, whole = _warehouse(spark), _warehouse(spark)
    refresh(late, lines, load_dims=False)
    refresh(late, lines)
    refresh(whole, lines)
    assert _tables(late) == _tables(whole)


def test_id_mark_skips_the_fact_scan_and_survives_a_missing_mark(spark, small_dir):
    warehouse = _warehouse(spark)
    lines = LineTables.read(spark, small_dir)
    cutoff = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    first = refresh(warehouse, lines, as_of=cutoff, inclusive=False)
    assert warehouse.max_fact_id() == first
    plan = (warehouse.read("fact_turnover").filter(F.col("id") > F.lit(first))
            ._jdf.queryExecution().executedPlan().toString())
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id," in plan
    # Facts appended without a mark, as after a load stopped before marking.
    later = StarView(lines).facts
    extra = (M.not_yet_stored(later, warehouse.read("fact_turnover"))
             .withColumn("id", F.lit(first + 1) + F.monotonically_increasing_id()))
    warehouse.append("fact_turnover", extra)
    true_max = warehouse.read("fact_turnover").agg(F.max("id")).first()[0]
    assert true_max > first and warehouse.max_fact_id() == true_max


def test_keep_lowest_ids_and_rows_to_drop(spark):
    # Made-up stored facts: ids 1 and 3 repeat one row (NULL tax on both), id 2 is unique.
    rows = [(1, "r1", "62011", None, "c1", 2023, None, None),
            (3, "r1", "62011", None, "c1", 2023, None, None),
            (2, "r2", "47191", None, "c2", 2022, None, None)]
    facts = spark.createDataFrame(rows, FACT_TURNOVER)
    kept = sorted(r.id for r in M.keep_lowest_ids(facts).collect())
    assert kept == [1, 2]
    assert [r.id for r in M.repeated_facts(facts).collect()] == [3]


def test_rebuild_drops_superseded_facts(spark, small_dir):
    lines = LineTables.read(spark, small_dir)
    warehouse = _warehouse(spark)
    refresh(warehouse, lines, as_of=dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))
    refresh(warehouse, lines)
    before, dims = warehouse.read("fact_turnover").collect(), _tables(warehouse)
    # What a stopped rebuild leaves, a folder without _SUCCESS, changes nothing.
    (Path(warehouse.root) / "_replaced/fact_turnover/00000001").mkdir(parents=True)
    assert _tables(warehouse) == dims
    for _ in range(2):
        rebuild(warehouse, lines)
        after = warehouse.read("fact_turnover").collect()
        assert sorted(tuple(r)[1:] for r in after) == sorted(map(tuple, StarView(lines).facts.collect()))
        assert len({r.id for r in after}) == len(after) < len(before)
        assert set(after) <= set(before)
    assert {**_tables(warehouse), "fact_turnover": 0} == {**dims, "fact_turnover": 0}
    assert refresh(warehouse, lines) == 0


def test_repeated_facts_removed(spark, small_dir):
    removed = jobs.fact_duplicate_removal(spark, small_dir).collect()
    checked = jobs.fact_surrogate_ids(spark, small_dir).count()
    lines = LineTables.read(spark, small_dir)
    loaded = sum(StarView(lines, as_of, inclusive).fact_rows.count() for as_of, inclusive in (
        (jobs.FIRST_LOAD_CUTOFF, False), (None, True)))
    ids, kept = {r.id for r in removed}, {r.kept_id for r in removed}
    assert len(removed) == len(ids) == loaded - checked
    assert not ids & kept and all(r.kept_id < r.id for r in removed)
    assert {r.load_no for r in removed} == {1, 2}
