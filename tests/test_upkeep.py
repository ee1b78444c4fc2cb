"""Stored facts follow the deliveries: after each run they are those of a full build."""

from __future__ import annotations

import datetime as dt

import pytest

from sectorlake.operators import snapshots
from sectorlake.plans.history import refresh_costs
from sectorlake.plans.star import StarView
from sectorlake.plans.upkeep import FactLog, keep_up, replay_upkeep
from sectorlake.plans.warehouse import StagingArea, Warehouse
from sectorlake.schemas import FACT_COLUMNS
from sectorlake.session import list_dirs, new_run_dir
from sectorlake.sources.lines import LineTables

RUNS = [dt.datetime(year, 7, 11, 1, tzinfo=dt.timezone.utc) for year in (2020, 2023, 2024, 2026)]


def rows(df):
    return sorted(map(tuple, df.select(*FACT_COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def kept(spark, small_dir):
    """A warehouse after four runs, with the facts and ids that each left."""
    lines, warehouse, states = LineTables.read(spark, small_dir), Warehouse(spark, new_run_dir(spark, "upkeep")), []
    for run in RUNS:
        assert keep_up(warehouse, lines, run)
        facts = FactLog(warehouse).facts()
        states.append((rows(facts), {tuple(r)[1:]: r.id for r in facts.collect()}))
    return lines, warehouse, states


def test_each_run_leaves_the_facts_of_a_full_build(kept):
    lines, warehouse, states = kept
    for run, (facts, _) in zip(RUNS, states, strict=True):
        assert facts == rows(StarView(lines, run).facts)
    changes = FactLog(warehouse).changes()
    assert {r.change for r in changes.select("change").distinct().collect()} == {"added", "removed"}


def test_untouched_facts_keep_their_ids(kept):
    _, _, states = kept
    for (_, before), (_, after) in zip(states, states[1:], strict=False):
        assert sum(before[x] == after[x] for x in before.keys() & after.keys()) > 0
        assert all(before[x] == after[x] for x in before.keys() & after.keys())
        assert len(set(after.values())) == len(after)


def test_no_new_delivery_changes_nothing(spark, kept):
    lines, warehouse, _ = kept
    runs = list_dirs(spark, FactLog(warehouse).path)
    assert not keep_up(warehouse, lines) and replay_upkeep(warehouse, lines, RUNS) == 0
    assert list_dirs(spark, FactLog(warehouse).path) == runs
    assert list_dirs(spark, f"{warehouse.root}/_staging") == []


@pytest.fixture
def staged(monkeypatch):
    """Names of the staging tables that are written."""
    names = []
    for method in ("write", "write_parts"):
        def noted(area, name, *args, write=getattr(StagingArea, method), **kwargs):
            names.append(name)
            return write(area, name, *args, **kwargs)
        monkeypatch.setattr(StagingArea, method, noted)
    return names


def logged(warehouse):
    return sorted(map(tuple, FactLog(warehouse).changes().drop("id").collect()), key=str)


def test_replay_logs_what_single_runs_do(spark, kept, staged):
    lines, warehouse, _ = kept
    replayed = Warehouse(spark, new_run_dir(spark, "upkeep"))
    assert replay_upkeep(replayed, lines, RUNS[:2]) == 2
    assert replay_upkeep(replayed, lines, RUNS) == 2
    assert logged(replayed) == logged(warehouse)
    # However many runs there are, the lines are joined once in each replay.
    assert staged == ["fact_spans", "fact_changes"] * 2
    changes = FactLog(replayed).changes()
    added, removed = (changes.where(f"change = '{x}'").drop("run_at", "change") for x in ("added", "removed"))
    assert removed.count() and removed.exceptAll(added).isEmpty()
    assert added.select("id").distinct().count() == added.count()
    assert list_dirs(spark, f"{replayed.root}/_staging") == []


def test_tasks_that_join_facts_grow_in_number_with_the_lines(spark, small_dir, monkeypatch):
    lines = LineTables.read(spark, small_dir)
    tables = lines.activity, lines.report, lines.tax
    usual = rows(snapshots.facts_at_snapshots(*tables, RUNS))
    monkeypatch.setattr(snapshots, "FEW_LINES", 0)
    monkeypatch.setattr(snapshots, "LINES_PER_TASK", 200)
    facts = snapshots.facts_at_snapshots(*tables, RUNS)
    assert facts.rdd.getNumPartitions() == sum(x.count() for x in tables) // 200 > 8
    assert rows(facts) == usual


def test_tasks_that_add_up_tax_grow_in_number_with_the_lines(spark, small_dir, monkeypatch):
    lines, made = LineTables.read(spark, small_dir), []
    tables = lines.activity, lines.report, lines.tax

    def noted(*args, add_up=snapshots.tax_total_segments):
        made.append(add_up(*args))
        return made[-1]

    monkeypatch.setattr(snapshots, "tax_total_segments", noted)
    monkeypatch.setattr(snapshots, "FEW_LINES", 0)
    monkeypatch.setattr(snapshots, "LINES_PER_TASK", 200)
    snapshots.fact_intervals(*tables, RUNS)
    assert made[0].rdd.getNumPartitions() == sum(x.count() for x in tables) // 200 > 16


def test_refresh_costs_are_the_same_over_many_tasks(spark, small_dir, monkeypatch):
    lines = LineTables.read(spark, small_dir)
    usual = sorted(map(tuple, refresh_costs(lines, RUNS).collect()))
    monkeypatch.setattr(snapshots, "FEW_LINES", 0)
    monkeypatch.setattr(snapshots, "LINES_PER_TASK", 200)
    versions = snapshots.versioned_lines(lines.activity, RUNS)
    assert versions.rdd.getNumPartitions() == max(8, lines.activity.count() // 200)
    assert sorted(map(tuple, refresh_costs(lines, RUNS).collect())) == usual
