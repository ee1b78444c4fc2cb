"""CSV files that several tasks read give the same rows as one that reads them whole; all rows are made up."""

from __future__ import annotations

import csv
import random

import pytest

from sectorlake.sources.csv_blocks import block_starts, lines_in_blocks, read_csv_files

HEADER = ["Nimi", "muu", "Registrikood", "Maakond", "Kaive"]


@pytest.fixture
def small_blocks(spark):
    """Blocks of 700 bytes instead of 128 MB."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {x: spark.conf.get(x) for x in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write(path, records, newline="\n"):
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, delimiter=";", lineterminator=newline, quoting=csv.QUOTE_ALL if newline == "\n" else csv.QUOTE_MINIMAL).writerows(records)


def test_many_tasks_read_one_file(spark, tmp_path, small_blocks):
    rng = random.Random(1)
    pieces = ["a", "õ", ";", '"', "\n", "\r\n", "\r", " ", "1", "\ufeff", "\n\n"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([0, 1, 5, 30]))) for _ in range(600)]
    texts[100] = "one field\n" * 400  # lies in many blocks
    expected = []
    for number, newline in enumerate(["\n", "\r\n"]):
        records = [[x, "", f"{number}{i}", "Tartu", " 1,5 "] for i, x in enumerate(texts)]
        write(tmp_path / f"tasutud_maksud_2020_{number}_.csv", [HEADER, *records], newline)
        expected += [(f"tasutud_maksud_2020_{number}_.csv", x[2], x[0] or None, " 1,5 ", "Tartu") for x in records]
    write(tmp_path / "other.csv", [HEADER, ["x"] * 5])
    starts = block_starts(lines_in_blocks(spark, str(tmp_path), "*tasutud*.csv")).collect()
    assert len(starts) > 20 and any(r.inside for r in starts)
    found = read_csv_files(spark, str(tmp_path), "*tasutud*.csv", "tax").select("file_name", "c0", "c1", "c2", "c3")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_short_files(spark, tmp_path):
    (tmp_path / "a_EMTAK.csv").write_text("\ufeffemtak;report_id\n0111;7\n\n62011\n", encoding="utf-8")
    (tmp_path / "b_EMTAK.csv").write_text("report_id;emtak", encoding="utf-8")
    (tmp_path / "c_EMTAK.csv").write_text("", encoding="utf-8")
    found = read_csv_files(spark, str(tmp_path), "*EMTAK*", "activity").select("c0", "c1", "c2")
    assert sorted(map(tuple, found.collect()), key=str) == [("7", "0111", None), (None, "62011", None)]
    assert read_csv_files(spark, str(tmp_path), "*none*", "activity").collect() == []


@pytest.mark.parametrize("text", ['report_id;emtak\n1;2;3\n', 'report_id;emtak\n1;"2\n'])
def test_a_broken_file_fails_with_its_name(spark, tmp_path, text):
    (tmp_path / "broken.csv").write_text(text)
    with pytest.raises(Exception, match="broken.csv"):
        read_csv_files(spark, str(tmp_path), "*.csv", "activity").collect()
