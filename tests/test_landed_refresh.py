"""Refreshes from landed files: over their history, from the portal pages, and by command."""

from __future__ import annotations

import tempfile
from sectorlake.jobs import landing as jobs
from sectorlake.plans.warehouse import Warehouse
from sectorlake.schemas import FACT_COLUMNS
from sectorlake.sources.lines import read_table


def _facts(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*FACT_COLUMNS).collect()), key=str)


def test_replay_holds_all_facts_of_one_refresh(spark, small_dir):
    rows = jobs.landed_refresh_replay(spark, small_dir).collect()
    facts = {tuple(r)[1:] for r in rows}
    assert len(facts) == len(rows) and all(r.first_run for r in rows)
    assert set(_facts(jobs.landing_warehouse_refresh(spark, small_dir))) <= facts


def test_portal_refresh_equals_landing_the_files_by_hand(spark, mid_dir):
    manifest = jobs.download_manifest(spark, mid_dir).toPandas()
    answers = read_table(spark, mid_dir, "mirror_files").toPandas().sort_values("mirror_id")
    by_url = {r.url: r for r in answers.itertuples()}
    chosen = {}
    for url, name in sorted(zip(manifest.url, manifest.file_name), reverse=True):
        answer = by_url.get(url)
        if answer is not None and answer.http_status == 200 and answer.content is not None:
            chosen[name] = (answer.mirror_id, url, name, 200, bytearray(answer.content))
    landed = spark.createDataFrame(list(chosen.values()), "file_id long, url string, file_name string, "
                                   "http_status int, content binary").selectExpr("*", "now() AS fetched_at")
    by_hand = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    jobs.refresh_landed(by_hand, landed)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    pages, mirror = jobs._pages(spark, mid_dir), read_table(spark, mid_dir, "mirror_files")
    added = jobs.refresh_from_portal(warehouse, pages, mirror)
    assert added and _facts(warehouse.read("fact_turnover")) == _facts(by_hand.read("fact_turnover"))
    assert jobs.refresh_from_portal(warehouse, pages, mirror) == 0
    failed = {r.url for r in spark.read.parquet(warehouse.path("failed_fetches")).collect()}
    assert failed == {u for u in manifest.url if u not in by_url or by_url[u].http_status != 200
                      or by_url[u].content is None}
