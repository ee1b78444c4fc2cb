"""Inputs that once lost data: long fields, damaged files, deliveries in parts, restarts.

All rows and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sectorlake.functions import values as V
from sectorlake.sources import decoders as D
from sectorlake.sources.fetch import fetch_files
from sectorlake.sources.lines import LineTables, current_lines
from sectorlake.streaming.tax_streams import LandedTaxFileStream, TaxStagingStream

TAX_NAME = "tasutud_maksud_2023_i_kvartal.csv"
TAX_HEADER = "Registrikood;Nimi;Kaive;Maakond\n"
ACTIVITY_HEADER = "report_id;emtak;Jaotatud müügitulu;põhitegevusala\n"


def archive(text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as file:
        file.writestr("data.csv", text)
    return out.getvalue()


def landed(spark, files: dict[str, bytes]):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, f"https://example.org/{name}", name, at, 200, body, None)
            for i, (name, body) in enumerate(files.items())]
    return spark.createDataFrame(rows, "file_id long, url string, file_name string, fetched_at timestamp, "
                                       "http_status int, content binary, error string")


def test_byte_order_mark_before_a_quoted_header():
    body = ("\ufeff" + '"Registrikood";Nimi;Kaive;Maakond\n1;a;2;b\n').encode()
    assert next(D.csv_records(D.text_of(body))) == ["Registrikood", "Nimi", "Kaive", "Maakond"]


def test_values_with_a_final_newline_or_more_decimals_do_not_fit(spark):
    texts = spark.createDataFrame([("12\n",), ("1,239",), ("1,230",), ("12",)], "amount string")
    found = texts.select(V.try_amount("amount").cast("string"), V.try_int("amount")).collect()
    assert [r[0] for r in found] == [None, None, "1.23", "12.00"]
    assert found[0][1] is None


def test_links_without_a_value_are_kept():
    page = "<div><a href>x</a><a href='b.zip'>y</a><a name='z'>z</a></div>"
    assert D.links_in_container(page) == ["", "b.zip"]


def test_lines_are_not_shuffled_to_find_their_delivery(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        lines = current_lines(LineTables.read(spark, small_dir).tax)
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_tax_stream_reads_deliveries_in_parts_and_repeats_batches(spark, small_dir, tmp_path):
    tax = LineTables.read(spark, small_dir).tax
    folder = f"{tmp_path}/tax_lines.parquet"
    tax.repartition(3).write.parquet(folder)
    stream = TaxStagingStream(spark, f"{tmp_path}/state")
    parts = [tax.where(F.pmod(F.xxhash64("line_no"), F.lit(3)) == i) for i in range(3)]
    for number, part in enumerate(parts):
        stream.apply(part, number)
        stream.apply(part, number)  # as after a stop
    expected = current_lines(tax)
    assert stream.staged().count() == expected.count()
    by_quarter = {(r.tax_year, r.tax_quarter): r.turnover for r in stream.quarter_totals().collect()}
    totals = stream.staged().groupBy("tax_year", "tax_quarter").agg(F.sum("turnover").alias("t")).collect()
    assert by_quarter == {(r.tax_year, r.tax_quarter): r.t for r in totals}


def test_archives_may_land_before_tax_files(spark, tmp_path):
    stream = LandedTaxFileStream(spark, str(tmp_path))
    stream.apply(landed(spark, {"aruannete_EMTAK_2023.zip": archive(ACTIVITY_HEADER)}), 0)
    stream.apply(landed(spark, {TAX_NAME: f"{TAX_HEADER}10000001;a;1,5;Harju\n".encode()}), 1)
    assert [r.reg_code for r in stream.staged().collect()] == ["10000001"]
