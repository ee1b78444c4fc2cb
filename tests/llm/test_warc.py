"""Archives read back as they were written; all pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from sectorlake.llm import warc

SCHEMA = "capture_id long, url string, message binary, count string"


def response(payload: bytes, chunk: int = 0) -> bytes:
    if not chunk:
        return b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    parts = [payload[x:x + chunk] for x in range(0, len(payload), chunk)]
    return (b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
            + b"".join(b"%X;name=x\r\n%b\r\n" % (len(x), x) for x in parts) + b"0\r\nTrailer: x\r\n\r\n")


def captures(spark, rows):
    return spark.createDataFrame([(i, f"http://site/{i}", x, "x") for i, x in rows], SCHEMA).repartition(3)


def read(spark, folder):
    return sorted(warc.read_archives(spark, folder).collect(), key=lambda r: (r.capture_id is None, r.capture_id or 0))


def test_payloads_come_back_whole(spark, tmp_path):
    payloads = [b"", b"a", b"\r\n\r\n0\r\n", b"WARC/1.1\r\n" * 30, bytes(range(256)) * 400, "õun ".encode() * 999]
    rows = [(2 * i + bool(chunk), response(x, chunk)) for i, x in enumerate(payloads) for chunk in (0, 700)]
    folder = str(tmp_path / "archives")
    names = warc.write_archives(spark, captures(spark, rows), folder, 1000, 5000, 10**9).collect()
    assert len(names) > 3
    found = read(spark, folder)
    assert [(r.capture_id, bytes(r.payload)) for r in found] == [(i, payloads[i // 2]) for i, _ in rows]
    assert all(r.payload_digest == hashlib.sha256(r.payload).hexdigest() and r.payload_bytes == len(r.payload)
               and r.type == "response" and r.fault is None for r in found)


def test_equal_payloads_refer_to_the_lowest_capture(spark, tmp_path):
    page = b"x" * 150
    rows = [(i, response(page, i % 2 * 40)) for i in range(90, 10, -1)]
    rows += [(200, response(b"short")), (201, response(b"short")), (202, None), (203, None), (11, response(page)),
             (None, response(page)), (None, response(b"y" * 200))]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark, captures(spark, rows), folder, 50).collect()
    found = read(spark, folder)
    assert [(r.capture_id, r.type, r.refers_to) for r in found if r.capture_id] == [
        (11, "response", None), (11, "response", None), *((i, "revisit", 11) for i in range(12, 91)),
        *((i, "response", None) for i in range(200, 204))]
    assert {r.refers_to for r in found if r.capture_id is None} == {11, None}
    assert {(r.payload_bytes, r.payload_digest) for r in found if r.refers_to == 11} == {
        (150, hashlib.sha256(page).hexdigest())}


def test_no_captures_give_no_rows(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark, captures(spark, []), folder).collect()
    assert read(spark, folder) == []


def test_damage_is_reported_and_the_rest_is_read(spark, tmp_path):
    records = [list(warc.records_of({"capture_id": i, "url": None, "digest": None, "refers_to": None,
                                     "message": response(bytes([i]) * 250)}, f"00000000-0000-0000-0000-00000000000{i}", 100))
               for i in range(1, 5)]
    assert all(len(x) == 3 for x in records)
    parts = [*records[0][::-1], records[0][1], *records[1][:2], *records[2][1:], *records[3]]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(parts[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(parts[1::2]) + records[0][0][:60])
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"no archive"))
    cut = response(b"z" * 90)[:-5]
    (tmp_path / "d.warc.gz").write_bytes(b"".join(warc.records_of(
        {"capture_id": 5, "url": "u", "digest": None, "refers_to": None, "message": cut}, "5", 10**6)))
    found = read(spark, str(tmp_path))
    assert [r.capture_id for r in found if r.fault is None] == [1, 4]
    assert {(r.capture_id, r.fault) for r in found if r.fault and not r.fault.startswith("damaged archive")} == {
        (2, "segments are missing"), (None, "segments are missing"), (5, "85 of 90 bytes")}
    assert sum(r.type == "damaged" for r in found) == 2


@pytest.mark.parametrize("body", [b"", b"5\r\nabc", b"3\r\nabcd\r\n0\r\n\r\n", b"q\r\nabc\r\n"])
def test_broken_chunks_raise(body):
    with pytest.raises(ValueError):
        warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body)


def test_records_keep_their_fields():
    data = b"".join(warc.records_of({"capture_id": 7, "url": "http://a/\r\nb", "digest": "d", "refers_to": 3,
                                     "payload_length": 9, "message": b"x"}, "7", 10))
    [record] = warc.read_records(gzip.GzipFile(fileobj=io.BytesIO(data)))
    assert record["warc-type"] == "revisit" and record["block"] == b"" and record["warc-target-uri"] == "http://a/ b"
