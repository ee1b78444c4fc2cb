"""Per-file decoders on made-up bytes: CSV quirks, archives, workbooks, HTML."""

from __future__ import annotations

import io
import zipfile

import pytest

from sectorlake.sources import decoders as D

TAX_HEADER = ["Registrikood", "Nimi", "Kaive", "Maakond"]


def _rows(body: bytes, wanted=TAX_HEADER):
    return list(D.csv_rows(D.text_of(body), wanted))


def test_bom_quotes_and_literal_na():
    # Made-up company names: one quoted with doubled quotes and a separator.
    body = ('\ufeffRegistrikood;Nimi;Kaive;Maakond\n'
            '1;"A ""B"" ; C";1,00;Harju\n2;NA;;\n').encode("utf-8")
    assert _rows(body) == [(2, ["1", 'A "B" ; C', "1,00", "Harju"]),
                           (3, ["2", "NA", None, None])]


def test_columns_bound_by_name_and_extra_column_ignored():
    body = "Nimi;Maakond;Registrikood;Kaive;Muu\nX;Tartu;7;5;z\n".encode("utf-8")
    assert _rows(body) == [(2, ["7", "X", "5", "Tartu"])]


def test_invalid_bytes_become_replacement_character():
    # Made-up line with a Windows-1257 byte (0xF5) in the name.
    body = "Registrikood;Nimi;Kaive;Maakond\n1;".encode("utf-8") + b"\xf5ie" + b";1;V\n"
    assert _rows(body)[0][1][1] == "\ufffdie"


def test_broken_quoting_is_bad_csv():
    with pytest.raises(D.BadCsv):
        _rows(b'Registrikood;Nimi;Kaive;Maakond\n1;"open;1;H\n')


def test_too_many_fields_is_bad_csv():
    with pytest.raises(D.BadCsv):
        _rows(b"Registrikood;Nimi;Kaive;Maakond\n1;a;1;H;extra\n")


def test_zip_members_and_first_member():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("emtak.csv", "report_id;emtak\n1;62011\n")
        z.writestr("loe_mind.txt", "read me")
    members = D.zip_members(buf.getvalue())
    assert [(i, n) for i, n, _ in members] == [(0, "emtak.csv"), (1, "loe_mind.txt")]
    rows = list(D.csv_rows(D.first_member_text(buf.getvalue()), ["report_id", "emtak", "x"]))
    assert rows == [(2, ["1", "62011", None])]
    assert D.zip_members(b"not a zip") is None
    assert D.first_member_text(b"PK\x03\x04broken") is None


def _workbook() -> bytes:
    """A made-up two-sheet workbook; its sheet files are swapped in the relationships."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Lisa" sheetId="1" r:id="rId1"/>'
                   '<sheet name="Sheet1" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{pkg}">'
                   '<Relationship Id="rId1" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{main}"><si><t>emtak</t></si><si><t>valdkond</t></si>'
                   '<si><r><t>Tark</t></r><r><t>vara</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2" t="inlineStr"><is><t>62011</t></is></c>'
                   '<c r="C2"><v>43537</v></c></row>'
                   '<row r="3"><c r="B3" t="s"><v>2</v></c>'
                   '<c r="D3" t="inlineStr"><is><t>a &amp; "b"</t></is></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml",
                   f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>9</v></c>'
                   '</row></sheetData></worksheet>')
    return buf.getvalue()


def test_named_sheet_resolved_through_relationships():
    cells = list(D.sheet_cells(_workbook(), "Sheet1"))
    assert cells == [(2, 0, "emtak", "62011"), (2, 2, None, "43537"),
                     (3, 1, "valdkond", "Tarkvara"), (3, 3, None, 'a & "b"')]
    assert D.sheet_cells(_workbook(), "Missing") is None
    assert D.sheet_cells(b"not a workbook", "Sheet1") is None


# A made-up portal page: a near-miss heading, unclosed p and li tags, nested divs.
PAGE = """<html><body><h2>Other</h2><div><a href="x.zip">x</a></div>
<h2>Majandusaasta  aruande andmed</h2><div><a href="spaced.zip">s</a></div>
<h2>Majandusaasta aruande andmed</h2><p>unclosed
<div><div><a href="a.zip?v=1&amp;w=2">a</a></div><p>open<a href="b.ZIP">b</a><a>none</a>
</div><div><a href="after.zip">no</a></div>
<div id="tasutud-maksud-failid"><ul><li><a href="t.csv">t</a><li><a href="u.csv.gz">u</a></ul>
<div><a href="/deep/v.csv">v</a></div></div></body></html>"""


def test_links_after_exact_heading():
    assert D.links_after_heading(PAGE, "Majandusaasta aruande andmed") == [
        "a.zip?v=1&w=2", "b.ZIP"]
    assert D.links_after_heading(PAGE, "Missing heading") == []


def test_links_in_container_any_depth():
    assert D.links_in_container(PAGE, "div", "tasutud-maksud-failid") == [
        "t.csv", "u.csv.gz", "/deep/v.csv"]
    assert D.links_in_container(PAGE, "div", "other-id") == []
