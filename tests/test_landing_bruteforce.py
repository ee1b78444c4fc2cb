"""Landed-file jobs against a plain-Python reading of the same landed files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from sectorlake.jobs import landing


def _usable(tables_dir: str) -> list[dict]:
    rows = pq.read_table(os.path.join(tables_dir, "landed_files.parquet")).to_pylist()
    latest = {}
    for r in rows:
        key = (r["fetched_at"], r["file_id"])
        if r["file_name"] not in latest or key > latest[r["file_name"]][0]:
            latest[r["file_name"]] = (key, r)
    return [r for _, r in latest.values() if r["http_status"] == 200 and r["content"] is not None]


def _records(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""), delimiter=";"))


def _amount(text: str | None) -> Decimal | None:
    if not text:
        return None
    clean = (text.replace(" ", "").replace("\u00a0", "").replace("\ufffd", "")
             .replace(",", "."))
    return Decimal(clean).quantize(Decimal("0.01"))


def _date(text: str | None) -> dt.date | None:
    if not text:
        return None
    if "-" in text:
        return dt.date.fromisoformat(text)
    d, m, y = text.split(".")
    return dt.date(int(y), int(m), int(d))


def _member_rows(r: dict, wanted: list[str]):
    try:
        archive = zipfile.ZipFile(io.BytesIO(r["content"]))
    except zipfile.BadZipFile:
        return []
    text = archive.read(archive.infolist()[0]).decode("utf-8", errors="replace")
    header, *body = _records(text)
    pos = [header.index(c) if c in header else None for c in wanted]
    return [[(rec[p] or None) if p is not None else None for p in pos] for rec in body if rec]


def _bag(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def usable(mid_dir):
    return _usable(mid_dir)


def test_register_ingestion(spark, mid_dir, usable):
    want = []
    for r in usable:
        if r["file_name"].endswith(".zip") and "EMTAK" in r["file_name"]:
            cols = ["report_id", "emtak", "Jaotatud müügitulu", "põhitegevusala"]
            want += [(a, b, _amount(c), d) for a, b, c, d in _member_rows(r, cols)]
    got = [tuple(x) for x in landing.register_ingestion(spark, mid_dir).collect()]
    assert want and _bag(got) == _bag(want)


def test_archive_report_header(spark, mid_dir, usable):
    want = []
    for r in usable:
        if r["file_name"].endswith(".zip") and "yldandmed" in r["file_name"]:
            cols = ["report_id", "registrikood", "aruandeaast", "period_end"]
            want += [(a, b, int(c), _date(d)) for a, b, c, d in _member_rows(r, cols)]
    got = [tuple(x) for x in landing.archive_report_header(spark, mid_dir).collect()]
    assert want and _bag(got) == _bag(want)


def test_tax_ingestion_and_rejects(spark, mid_dir, usable):
    want, rejected = [], []
    cols = ["Registrikood", "Nimi", "Kaive", "Maakond"]
    for r in usable:
        name = r["file_name"]
        if not (name.endswith(".csv") and "tasutud_maksud" in name):
            continue
        tokens = name.split("_")
        if len(tokens) < 4:
            rejected.append((name, "short_name"))
            continue
        header, *body = _records(r["content"].decode("utf-8", errors="replace"))
        if any(c not in header for c in cols):
            rejected.append((name, "missing_column"))
            continue
        pos = [header.index(c) for c in cols]
        for rec in body:
            if rec:
                code, nimi, kaive, county = [rec[p] or None for p in pos]
                want.append((code, nimi, _amount(kaive), county, int(tokens[2]),
                             tokens[3].removesuffix(".csv")))
    got = [tuple(x) for x in landing.tax_ingestion(spark, mid_dir).collect()]
    assert want and _bag(got) == _bag(want)
    got_rejects = [tuple(x) for x in landing.rejected_tax_files(spark, mid_dir).collect()]
    assert sorted(got_rejects) == sorted(rejected)


def test_archive_members(spark, mid_dir, usable):
    want = []
    for r in usable:
        if r["file_name"].endswith(".zip"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(r["content"]))
            except zipfile.BadZipFile:
                continue
            want += [(r["file_name"], i, info.filename, info.file_size)
                     for i, info in enumerate(archive.infolist())]
    got = [tuple(x) for x in landing.archive_members(spark, mid_dir).collect()]
    assert sorted(got) == sorted(want)
