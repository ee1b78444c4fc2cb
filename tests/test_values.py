"""Typing rules on small made-up values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sectorlake.functions import values as V


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("1 234,50", Decimal("1234.50")),
    ("-12,5", Decimal("-12.50")),
    ("1\u00a0234", Decimal("1234.00")),
    ("1 000 000", Decimal("1000000.00")),
    ("0", Decimal("0.00")),
    ("123456789.12", Decimal("123456789.12")),
    (None, None),
])
def test_amounts(spark, text, expected):
    assert _one(spark, V.parse_amount, text) == expected


@pytest.mark.parametrize("text", ["1.234,50", "abc", "1e5", "12,3,4", "--1", "1 234,5x"])
def test_bad_amounts_fail_and_are_reported(spark, text):
    assert _one(spark, V.is_amount, text) is False
    assert _one(spark, V.try_amount, text) is None
    with pytest.raises(PySparkException, match="unparseable amount"):
        _one(spark, V.parse_amount, text)


@pytest.mark.parametrize("text", ["01.06.2023", "1.6.2023", "2023-06-01"])
def test_dates(spark, text):
    assert _one(spark, V.parse_date, text) == dt.date(2023, 6, 1)


@pytest.mark.parametrize("text", ["31.02.2023", "2023-6-1", "06/01/2023", "29.02.2023"])
def test_bad_dates(spark, text):
    assert _one(spark, V.try_date, text) is None
    with pytest.raises(PySparkException, match="unparseable date"):
        _one(spark, V.parse_date, text)


def test_years(spark):
    assert _one(spark, V.parse_int, "2023") == 2023
    assert _one(spark, V.try_int, "20x3") is None
    assert _one(spark, V.try_int, "99999999999") is None


@pytest.mark.parametrize("name,year,quarter", [
    ("tasutud_maksud_2023_ii.csv", "2023", "ii"),
    ("tasutud_maksud_2023_iv_kvartal.csv", "2023", "iv"),
    ("tasutud_maksud_2023.csv", "2023.csv", None),
])
def test_file_name_tokens(spark, name, year, quarter):
    assert _one(spark, V.tax_file_year, name) == year
    assert _one(spark, V.quarter_label, name) == quarter


@pytest.mark.parametrize("code,nace", [("01111", "0111"), ("620", "620"), ("62011", "6201"),
                                       (None, None)])
def test_nace_prefix(spark, code, nace):
    assert _one(spark, V.nace_code, code) == nace


def test_quarter_end_and_ratio(spark):
    row = (spark.createDataFrame([(2023, "i", 10.0, 0.0), (2024, "iv", 3.0, 2.0)],
                                 "y int, q string, a double, b double")
           .select(V.quarter_end("y", "q").alias("end"), V.ratio("a", "b").alias("r"))
           .collect())
    assert [r.end for r in row] == [dt.date(2023, 3, 31), dt.date(2024, 12, 31)]
    assert row[0].r is None and row[1].r == pytest.approx(1.5)


def test_file_name_of_keeps_query(spark):
    assert _one(spark, V.file_name_of, "../x/y/other.csv?v=1") == "other.csv?v=1"
