"""Golden pipeline: made-up landed bytes through staging, warehouse and the three answers.

All files, names, codes and amounts below are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import zipfile
from decimal import Decimal

import pytest

from sectorlake import schemas as S
from sectorlake.jobs.landing import stage_landed
from sectorlake.plans import reports as R
from sectorlake.plans.warehouse import Warehouse, refresh_from
from sectorlake.sources import portal as P

ACTIVITY_CSV = """report_id;emtak;Jaotatud müügitulu;põhitegevusala
1;62011;1000;jah
1;63111;500;ei
2;62011;3000;jah
3;62011;2000;jah
3;62011;2000;jah
4;01111;700;jah
5;62011;0;jah
6;63111;;jah
9;62011;50;jah
"""

HEADER_CSV = """report_id;registrikood;aruandeaast;period_end;extra
1;10000001;2022;31.12.2022;x
2;10000001;2023;31.12.2023;x
3;10000002;2023;31.12.2023;x
4;10000003;2023;01.06.2023;x
5;10000004;2023;31.12.2023;x
6;10000005;2023;31.12.2023;x
7;10000006;2023;31.12.2023;x
"""

TAX_FILES = {
    "tasutud_maksud_2022_i_kvartal.csv":
        "Registrikood;Nimi;Kaive;Maakond\n10000001;Alfa OÜ;1 000,50;Harju\n",
    "tasutud_maksud_2022_ii_kvartal.csv":
        "Nimi;Maakond;Registrikood;Kaive\nAlfa OÜ;Harju;10000001;799,50\n",
    "tasutud_maksud_2023_i_kvartal.csv":
        "Registrikood;Nimi;Kaive;Maakond\n10000001;Alfa Grupp OÜ;3 600,00;Tartu\n"
        "10000002;Beeta AS;;Harju\n10000004;Delta OÜ;100,00;Pärnu\n10000005;Epsilon OÜ;200,00;Võru\n",
    "tasutud_maksud_2023_ii_kvartal.csv":
        "Registrikood;Nimi;Maakond\n10000003;Gamma OÜ;Harju\n",
}

INDEX_HTML = """<div><a href="before.zip">outside</a></div>
<h2>Majandusaasta aruande andmed</h2><p>Files<br></p>
<div><div><a href="/files/EMTAK_revenue.zip">a</a></div>
  <a href="../files/reports_yldandmed.zip">b</a><a href="notes.pdf">c</a><a>no href</a></div>
<div id="tasutud-maksud-failid">
  <a href="tasutud_maksud_2022_i_kvartal.csv">d</a><a href="other.csv?v=1">e</a>
  <a href="sheet.xlsx">f</a></div>
"""

LANDED_SCHEMA = ("file_id bigint, url string, file_name string, fetched_at timestamp, "
                 "http_status int, content binary, error string")


def _zip(member: str, text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(member, text.encode("utf-8"))
    return buf.getvalue()


def landed_rows():
    at = dt.datetime(2024, 7, 11, 0, 5)
    files = [("EMTAK_revenue.zip", _zip("activity.csv", ACTIVITY_CSV)),
             ("reports_yldandmed.zip", _zip("headers.csv", HEADER_CSV))]
    files += [(name, text.encode("utf-8")) for name, text in TAX_FILES.items()]
    return [(i, f"https://data.example/files/{name}", name, at, 200, body, None)
            for i, (name, body) in enumerate(files, start=1)]


@pytest.fixture(scope="module")
def golden(spark):
    landed = spark.createDataFrame(landed_rows(), LANDED_SCHEMA)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    counts = {}

    def stage(staging):
        staged = stage_landed(staging, landed)
        counts.update(activity=staged.activity.count(), header=staged.header.count(),
                      tax=staged.tax.count())
        return staged

    refresh_from(warehouse, stage)
    return landed, warehouse, counts


def test_dimensions(golden):
    _, warehouse, _ = golden
    companies = sorted(tuple(r) for r in warehouse.read("dim_company").collect())
    assert companies == [("10000001", "Alfa OÜ", "Harju"), ("10000002", "Beeta AS", "Harju"),
                         ("10000004", "Delta OÜ", "Pärnu"), ("10000005", "Epsilon OÜ", "Võru")]
    activities = sorted(tuple(r) for r in warehouse.read("dim_activity").collect())
    assert activities == [("01111", "0111"), ("62011", "6201"), ("63111", "6311")]


def test_fact_table(golden):
    _, warehouse, _ = golden
    facts = warehouse.read("fact_turnover")
    assert sorted(r.id for r in facts.collect()) == list(range(1, 8))
    rows = sorted(tuple(r)[1:] for r in facts.collect())
    d = Decimal
    assert rows == [
        ("1", "62011", d("1000.00"), "10000001", 2022, dt.date(2022, 12, 31), d("1800.00")),
        ("1", "63111", d("500.00"), "10000001", 2022, dt.date(2022, 12, 31), d("1800.00")),
        ("2", "62011", d("3000.00"), "10000001", 2023, dt.date(2023, 12, 31), d("3600.00")),
        ("3", "62011", d("2000.00"), "10000002", 2023, dt.date(2023, 12, 31), None),
        ("4", "01111", d("700.00"), "10000003", 2023, dt.date(2023, 6, 1), None),
        ("5", "62011", d("0.00"), "10000004", 2023, dt.date(2023, 12, 31), d("100.00")),
        ("6", "63111", None, "10000005", 2023, dt.date(2023, 12, 31), d("200.00")),
    ]


def test_three_answers(golden):
    _, warehouse, _ = golden
    facts = warehouse.read("fact_turnover").drop("id")
    dim = warehouse.read("dim_company")
    trend = [tuple(r) for r in R.sector_trend(facts).collect()]
    assert trend == [("01111", 2023, Decimal("700.00")), ("62011", 2022, Decimal("1000.00")),
                     ("62011", 2023, Decimal("5000.00")), ("63111", 2022, Decimal("500.00")),
                     ("63111", 2023, None)]
    top = [(r.rank, r.reg_code, r.revenue) for r in R.top_companies(facts, dim, 2023).collect()]
    assert top == [(1, "10000001", Decimal("3000.00")), (2, "10000002", Decimal("2000.00")),
                   (3, "10000004", Decimal("0.00")), (4, "10000005", None)]
    as_written = R.conversion_coefficient(facts, dim, "10000001").first().coefficient
    once = R.conversion_coefficient(facts, dim, "10000001", once_per_year=True).first()
    assert as_written == pytest.approx(1.6)
    assert once.coefficient == pytest.approx(1.2)
    assert R.conversion_coefficient(facts, dim, "10000002").first().coefficient is None


def test_second_refresh_changes_nothing(spark, golden):
    landed, warehouse, _ = golden
    before = {t: sorted(map(tuple, warehouse.read(t).collect()))
              for t in ("dim_company", "dim_activity", "fact_turnover")}
    added = refresh_from(warehouse, lambda staging: stage_landed(staging, landed))
    assert added == 0
    after = {t: sorted(map(tuple, warehouse.read(t).collect())) for t in before}
    assert after == before


def test_manifest_from_index_page(spark):
    pages = spark.createDataFrame(
        [(1, "https://data.example/open/index.html", dt.datetime(2024, 1, 1), 200, INDEX_HTML)],
        "page_id bigint, page_url string, fetched_at timestamp, http_status int, html string")
    manifest = sorted(tuple(r) for r in P.download_manifest(pages).collect())
    assert manifest == [
        ("https://data.example/files/EMTAK_revenue.zip", "EMTAK_revenue.zip", "register"),
        ("https://data.example/files/reports_yldandmed.zip", "reports_yldandmed.zip", "register"),
        ("https://data.example/open/other.csv?v=1", "other.csv?v=1", "tax"),
        ("https://data.example/open/tasutud_maksud_2022_i_kvartal.csv",
         "tasutud_maksud_2022_i_kvartal.csv", "tax"),
    ]


def test_schemas_match_declarations(golden):
    _, warehouse, _ = golden
    for name in ("dim_company", "dim_activity", "fact_turnover"):
        assert warehouse.read(name).schema.simpleString() == S.WAREHOUSE_TABLES[name].simpleString()
