"""Fetching, folder landing, the native CSV reader and SQL views, on made-up files."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest

from sectorlake.plans.warehouse import Warehouse, refresh
from sectorlake.sources.fetch import fetch_files
from sectorlake.sources.lines import LineTables

# Made-up bodies served by a stand-in fetcher; "missing.csv" fails like a 404.
BODIES = {"https://files.example/a.csv": b"x;y\n1;2\n", "https://files.example/b.csv": b"x\n"}


def fake_fetch(url):
    if url in BODIES:
        return 200, BODIES[url], None
    return 404, None, "HTTP 404 Not Found"


def _manifest(spark):
    urls = list(BODIES) + ["https://files.example/missing.csv"]
    return spark.createDataFrame([(u, u.rsplit("/", 1)[1]) for u in urls], "url string, file_name string")


def test_fetch_records_an_error_per_failed_url(spark):
    rows = {r.file_name: r for r in fetch_files(_manifest(spark), fake_fetch).collect()}
    assert bytes(rows["a.csv"].content) == BODIES["https://files.example/a.csv"]
    assert rows["missing.csv"].http_status == 404 and rows["missing.csv"].content is None
    assert rows["missing.csv"].error == "HTTP 404 Not Found"


def test_fetch_can_fail_the_job(spark):
    with pytest.raises(Exception, match="missing.csv"):
        fetch_files(_manifest(spark), fake_fetch, on_error="raise").collect()


def test_stored_tables_as_sql_views(spark, small_dir):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    added = refresh(warehouse, LineTables.read(spark, small_dir))
    assert set(warehouse.register_views()) == {"dim_company", "dim_activity", "fact_turnover"}
    assert spark.sql("SELECT COUNT(*) AS n FROM fact_turnover").first().n == added
