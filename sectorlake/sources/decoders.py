"""Per-file decoders that run inside Spark tasks.

Spark has no reader for ZIP archives, ';'-separated CSV held in a binary
column, HTML link lists or XLSX sheets, so these small functions decode one
file at a time on executors (called from ``mapInPandas``).  They use only the
standard library and yield plain tuples; typing and everything after happens
in Spark.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree import ElementTree


class BadCsv(Exception):
    """The body does not parse as ';'-separated CSV."""


class DamagedArchive(Exception):
    """A member of an archive can't be decompressed."""


def open_zip(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or None when the bytes do not open as a ZIP archive."""
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None


def zip_members(content: bytes) -> list[tuple[int, str, int]] | None:
    """(index, name, uncompressed size) of every central-directory entry."""
    archive = open_zip(content)
    if archive is None:
        return None
    return [(i, info.filename, info.file_size) for i, info in enumerate(archive.infolist())]


def first_member_text(content: bytes) -> io.TextIOBase | None:
    """The archive's first member as UTF-8 text (bad bytes as U+FFFD), or None."""
    archive = open_zip(content)
    if archive is None or not archive.infolist():
        return None
    try:
        raw = archive.open(archive.infolist()[0])
    except (zipfile.BadZipFile, OSError, ValueError, RuntimeError, NotImplementedError):
        return None
    return io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="")


def text_of(content: bytes) -> io.TextIOBase:
    return io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", errors="replace",
                            newline="")


def csv_records(text: io.TextIOBase) -> Iterator[list[str]]:
    """Records of ';'-separated CSV with '"' quoting; fields may have any length.

    Raises BadCsv for broken quoting and DamagedArchive where a compressed text ends
    early or doesn't match its checksum.
    """
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(text, delimiter=";", quotechar='"', doublequote=True, strict=True)
    try:
        yield from reader
    except csv.Error as exc:
        raise BadCsv(str(exc)) from exc
    except (zlib.error, zipfile.BadZipFile, EOFError) as exc:
        raise DamagedArchive(str(exc)) from exc


def bind_columns(header: list[str], wanted: list[str]) -> list[int | None]:
    """Position of each wanted column in the header, None when absent."""
    index = {}
    for pos, name in enumerate(header):
        index.setdefault(name, pos)
    return [index.get(name) for name in wanted]


def pick(record: list[str], positions: list[int | None]) -> list[str | None]:
    """The wanted fields of a record; empty fields and absent columns are None."""
    out = []
    for pos in positions:
        value = record[pos] if pos is not None and pos < len(record) else None
        out.append(value if value else None)
    return out


def csv_rows(text: io.TextIOBase, wanted: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """(line number, wanted fields) of each data record; the header is line 1.

    Blank lines are skipped.  Raises BadCsv when a record has more fields than
    the header or the quoting is broken.
    """
    records = csv_records(text)
    header = next(records, None)
    if header is None:
        return
    positions = bind_columns(header, wanted)
    for number, record in enumerate(records, start=2):
        if not record:
            continue
        if len(record) > len(header):
            raise BadCsv(f"record {number} has {len(record)} fields, header {len(header)}")
        yield number, pick(record, positions)


# --- HTML index pages -------------------------------------------------------------


class _Events(HTMLParser):
    """Flat list of start/end/text events; attribute references are decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.events: list[tuple] = []

    def handle_starttag(self, tag, attrs):
        self.events.append(("start", tag, attrs))

    def handle_startendtag(self, tag, attrs):
        self.events.append(("start", tag, attrs))
        self.events.append(("end", tag, None))

    def handle_endtag(self, tag):
        self.events.append(("end", tag, None))

    def handle_data(self, data):
        self.events.append(("text", data, None))


def html_events(html: str) -> list[tuple]:
    parser = _Events()
    parser.feed(html)
    parser.close()
    return parser.events


def _events(page: str | list[tuple]) -> list[tuple]:
    return html_events(page) if isinstance(page, str) else page


def links_after_heading(page: str | list[tuple], heading: str) -> list[str]:
    """Links in the first div that starts after the first h2 whose text equals ``heading``.

    ``page`` is the HTML text or its parsed events (``html_events``).
    """
    events = _events(page)
    h2_start, text = None, []
    for i, (kind, tag, _) in enumerate(events):
        if kind == "start" and tag == "h2" and h2_start is None:
            h2_start, text = i, []
        elif kind == "text" and h2_start is not None:
            text.append(tag)
        elif kind == "end" and tag == "h2" and h2_start is not None:
            if "".join(text) == heading:
                for j in range(h2_start + 1, len(events)):
                    if events[j][0] == "start" and events[j][1] == "div":
                        return _links_in_element(events, j, "div")
                return []
            h2_start = None
    return []


def links_in_container(page: str | list[tuple], tag: str = "div",
                       element_id: str | None = None) -> list[str]:
    """Links inside the first ``tag`` element with id ``element_id`` (any, if None)."""
    events = _events(page)
    for i, (kind, name, attrs) in enumerate(events):
        if kind == "start" and name == tag:
            ids = [v for k, v in attrs if k == "id"]
            if element_id is None or (ids and ids[0] == element_id):
                return _links_in_element(events, i, tag)
    return []


def _links_in_element(events: list[tuple], start: int, tag: str) -> list[str]:
    """hrefs of <a> elements inside the element starting at events[start], in order.

    Only tags named like the container count for nesting, so unclosed p or li
    tags never end a div.
    """
    depth, hrefs = 0, []
    for kind, name, attrs in events[start:]:
        if name == tag and kind == "start":
            depth += 1
        elif name == tag and kind == "end":
            depth -= 1
            if depth == 0:
                break
        elif kind == "start" and name == "a":
            found = dict(attrs)
            if "href" in found:  # without a value it is empty
                hrefs.append(found["href"] or "")
    return hrefs


# --- XLSX workbooks -----------------------------------------------------------------

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _sheet_path(archive: zipfile.ZipFile, sheet: str) -> str | None:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rel_id = None
    for node in workbook.iter(f"{_MAIN}sheet"):
        if node.get("name") == sheet:
            rel_id = node.get(f"{_REL}id")
            break
    if rel_id is None:
        return None
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def sheet_cells(content: bytes, sheet: str = "Sheet1"
                ) -> Iterator[tuple[int, int, str | None, str]] | None:
    """(row_number, column_index, column_name, value) of non-empty cells below row 1.

    None when the workbook does not open or has no sheet of that name.
    Strings (shared or inline) come as stored, numbers as written, so dates
    stay serial numbers.
    """
    archive = open_zip(content)
    if archive is None:
        return None
    try:
        path = _sheet_path(archive, sheet)
        if path is None:
            return None
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            sst = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
        root = ElementTree.fromstring(archive.read(path))
    except (KeyError, ElementTree.ParseError, zipfile.BadZipFile):
        return None
    return _cells(root, shared)


def _cells(root, shared: list[str]) -> Iterator[tuple[int, int, str | None, str]]:
    header: dict[int, str] = {}
    for row_no, row in enumerate(root.iter(f"{_MAIN}row"), start=1):
        number = int(row.get("r") or row_no)
        next_col = 0
        for cell in row.iter(f"{_MAIN}c"):
            ref = _CELL_REF.match(cell.get("r") or "")
            col = _column_index(ref.group(1)) if ref else next_col
            next_col = col + 1
            kind = cell.get("t")
            if kind == "inlineStr":
                node = cell.find(f"{_MAIN}is")
                value = _text_of(node) if node is not None else None
            else:
                v = cell.find(f"{_MAIN}v")
                value = v.text if v is not None else None
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            if value is None or value == "":
                continue
            if number == 1:
                header[col] = value
            else:
                yield number, col, header.get(col), value
