"""Streaming jobs fed delivery by delivery equal the batch results; replays agree."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sectorlake.jobs import landing as landing_jobs
from sectorlake.jobs.incremental import tax_stream_quarter_totals
from sectorlake.operators import staging as ST
from sectorlake.operators.snapshots import facts_at_snapshots
from sectorlake.schemas import FACT_COLUMNS
from sectorlake.sources.lines import LineTables, current_lines, read_table
from sectorlake.streaming.tax_streams import (FactAppendStream, LandedTaxFileStream,
                                              TaxStagingStream, stream_table)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land_in_order(tables_dir: str, target: str, tables: dict[str, str], first: int = 0,
                   count: int | None = None) -> int:
    """Write one Parquet file per delivery into ``target``, oldest delivery first."""
    parts = []
    for table, time_col in tables.items():
        data = pq.read_table(os.path.join(tables_dir, f"{table}.parquet"))
        times = sorted(set(data.column(time_col).to_pylist()))
        parts += [(t, table, data.filter(pa.compute.equal(data.column(time_col), t)))
                  for t in times]
    parts.sort(key=lambda p: (p[0], p[1]))
    chosen = parts[first:None if count is None else first + count]
    for i, (_, table, part) in enumerate(chosen, start=first):
        pq.write_table(part, os.path.join(target, f"{table}_{i:05d}.parquet"))
    return len(parts)


def _bag(df, columns=None):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_tax_stream_upsert_and_totals_equal_batch(spark, small_dir):
    source = _scratch()
    total = _land_in_order(small_dir, source, {"tax_lines": "loaded_at"}, 0, 10)
    job = TaxStagingStream(spark, _scratch())
    job.run(stream_table(spark, source, "tax_lines"))
    # Restart with the rest of the deliveries landed later.
    _land_in_order(small_dir, source, {"tax_lines": "loaded_at"}, 10, total)
    job.run(stream_table(spark, source, "tax_lines"))
    batch = ST.stage_tax(current_lines(read_table(spark, small_dir, "tax_lines")),
                         keep_source=True).drop("loaded_at", "line_no")
    assert _bag(job.staged()) == _bag(batch, job.staged().columns)
    got = {(r.tax_year, r.tax_quarter): (r.turnover, r.companies, r.files)
           for r in job.quarter_totals().collect()}
    want = {(r.tax_year, r.tax_quarter): (r.t, r.c, r.f) for r in batch.groupBy(
        "tax_year", "tax_quarter").agg(F.sum("turnover").alias("t"),
                                       F.count_distinct("reg_code").alias("c"),
                                       F.count_distinct("source_file").alias("f")).collect()}
    assert got == want


def test_quarter_labels_that_are_numbers_stay_text(spark):
    # A made-up delivery.
    batch = spark.sql("""SELECT 'tasutud_maksud_2024_1_kvartal.csv' AS source_file, TIMESTAMP '2024-04-10' AS loaded_at,
                         2L AS line_no, '7' AS registrikood, 'A' AS nimi, '1,5' AS kaive, 'Tartu' AS maakond""")
    job = TaxStagingStream(spark, _scratch())
    job.apply(batch, 0)
    assert [(r.tax_year, r.tax_quarter, r.reg_code) for r in job.staged().collect()] == [(2024, "1", "7")]


def test_many_waiting_files_are_one_batch(spark, monkeypatch):
    # Made-up lines: a file of the first quarter is delivered twice, and each delivery lies in several parts.
    folder, batches = _scratch(), []
    spark.sql("""SELECT concat('tasutud_maksud_2024_', q, '_kvartal.csv') AS source_file, id AS line_no,
                        TIMESTAMP '2024-04-10' + make_dt_interval(day) AS loaded_at, string(id) AS registrikood,
                        'A' AS nimi, string(day + 1) AS kaive, 'Tartu' AS maakond
                 FROM range(6), VALUES ('i', 0), ('i', 9), ('ii', 99) AS d(q, day)
                 WHERE day <> 9 OR id < 4""").repartition(5).write.parquet(f"{folder}/tax_lines.parquet")
    apply = TaxStagingStream.apply
    monkeypatch.setattr(TaxStagingStream, "apply", lambda job, rows, n: (batches.append(n), apply(job, rows, n))[1])
    totals = tax_stream_quarter_totals(spark, folder)
    assert _bag(totals) == [(2024, "i", 40, 4, 1), (2024, "ii", 600, 6, 1)]
    assert len(batches) == 1


def test_landed_tax_stream_equals_tax_ingestion(spark, mid_dir):
    source = _scratch()
    _land_in_order(mid_dir, source, {"landed_files": "fetched_at"})
    job = LandedTaxFileStream(spark, _scratch())
    job.run(stream_table(spark, source, "landed_files"))
    batch = landing_jobs.tax_ingestion(spark, mid_dir)
    assert _bag(job.staged()) == _bag(batch)
    rejected = {tuple(r) for r in job.rejected().collect()}
    assert rejected == {tuple(r) for r in landing_jobs.rejected_tax_files(spark, mid_dir).collect()}


def test_fact_stream_equals_facts_at_every_boundary(spark, small_dir):
    source = _scratch()
    tables = {"activity_lines": "loaded_at", "report_lines": "loaded_at", "tax_lines": "loaded_at"}
    total = _land_in_order(small_dir, source, tables, 0, 0)
    job = FactAppendStream(spark, _scratch())
    # Deliveries land in time order in three rounds; the stream restarts after each.
    step = total // 3 + 1
    for first in range(0, total, step):
        _land_in_order(small_dir, source, tables, first, step)
        job.run(source)
    lines = LineTables.read(spark, small_dir)
    times = sorted({r[0] for t in (lines.activity, lines.report, lines.tax)
                    for r in t.select("loaded_at").distinct().collect()})
    expected = facts_at_snapshots(lines.activity, lines.report, lines.tax, times)
    got = _bag(job.facts())
    assert got == _bag(expected)
    assert len(got) == len(set(got))
