"""Web archives: captured HTTP messages written as WARC records, and read back.

An archive is a row of gzip members, one per record.  A record over the segment size is
split: its first part names segment 1, and ``continuation`` records follow that carry
the first one's identifier, a segment number and, in the last, the total length.
Segments can lie in different archives, so reading groups them by that identifier.

A capture whose payload another one already has is written as a ``revisit``, without the
message.  Two fields of our own, ``Capture-Id`` and ``Refers-To-Capture-Id``, carry the ids of the
table, and ``Payload-Length`` the size of a payload that a revisit leaves out.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm.arrow_text import slices
from sectorlake.llm.spread import joined_by_hot_key
from sectorlake.session import write_text

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, url string, capture_id long, refers_to long, digest string, "
          "payload_length long, origin_id string, segment long, total_length long, block binary")
CAPTURE = ("capture_id long, url string, type string, refers_to long, payload binary, payload_bytes long, "
           "payload_digest string, fault string")


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP response, without chunked framing; raises ValueError if it is cut off."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip().lower()
    if b"chunked" not in fields.get(b"transfer-encoding", b""):
        length = fields.get(b"content-length", b"")
        if length.isdigit() and int(length) > len(body):
            raise ValueError(f"{len(body)} of {int(length)} bytes")
        return body[:int(length)] if length.isdigit() else body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0:
            raise ValueError("no last chunk")
        size = int(body[at:end].partition(b";")[0].strip(), 16)
        if not size:
            return b"".join(parts)
        at = end + 2
        parts.append(body[at:at + size])
        if len(parts[-1]) < size or body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is cut off")
        at += size + 2


def _payload_or_none(message: bytes) -> bytes | None:
    try:
        return http_payload(message)
    except ValueError:
        return None


def described(captures: DataFrame) -> DataFrame:
    """Add the SHA-256 and length of each message's payload.

    A null message is empty.  One that is cut off has neither.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "message"):
            payloads = [_payload_or_none(x or b"") for x in batch.column("message").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array([None if x is None else hashlib.sha256(x).hexdigest() for x in payloads], pa.string()),
                 pa.array([None if x is None else len(x) for x in payloads], pa.int64())],
                [*batch.schema.names, "digest", "payload_length"])

    return captures.select("capture_id", "url", "message").mapInArrow(
        describe, "capture_id long, url string, message binary, digest string, payload_length long")


def with_revisits(captures: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: the lowest capture with the same payload, null for that one itself.

    Payloads under ``least_bytes`` refer to none.
    """
    known = described(captures)
    first = (known.where(F.col("payload_length") >= least_bytes).groupBy("digest")
             .agg(F.min("capture_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("digest", "first"))
    return (joined_by_hot_key(known, first, "digest", "capture_id")
            .withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("capture_id")), F.col("first")))
            .drop("first"))


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record as a gzip member."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def records_of(row: dict, record_id: str, segment_bytes: int) -> Iterator[bytes]:
    """The record of a capture, in segments if it is long."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{record_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": " ".join((row["url"] or "").split()) or None,
              "Content-Type": "application/http;msgtype=response", "Capture-Id": row["capture_id"],
              "WARC-Payload-Digest": row["digest"] and f"sha256:{row['digest']}"}
    if row["refers_to"] is not None:
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD,
                                "Refers-To-Capture-Id": row["refers_to"],
                                "Payload-Length": row["payload_length"]}, b"")
        return
    message = row["message"] or b""
    if len(message) <= segment_bytes:
        yield _record(fields, message)
        return
    starts = range(0, len(message), segment_bytes)
    for number, start in enumerate(starts, 1):
        if number > 1:
            own = uuid.uuid5(uuid.UUID(record_id), str(number))
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{own}>",
                      "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Origin-ID": f"<urn:uuid:{record_id}>"}
        total = len(message) if number == len(starts) else None
        yield _record(fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total},
                      message[start:start + segment_bytes])


def write_archives(spark: SparkSession, captures: DataFrame, target: str, segment_bytes: int = 1 << 24,
                   archive_bytes: int = 1 << 28, least_bytes: int = 100) -> DataFrame:
    """Write captures (capture_id, url, message) to archives under ``target``; returns their names.

    ``message`` is a whole HTTP response.  Archives are closed once they exceed
    ``archive_bytes``.  ``target`` is a folder that all executors reach; a task that is
    repeated writes the same archives again.  Of equal payloads of at least ``least_bytes``,
    the one with the lowest capture_id is kept and the others refer to it; rows that share
    that id too are all kept.  Without an id, a row refers to the lowest one there is.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder)
        task, count, archives, out = TaskContext.get().partitionId(), 0, [], None
        for batch in slices(batches, "message"):
            for row in batch.to_pylist():
                record_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{target}/{task}/{count}"))
                count += 1
                for record in records_of(row, record_id, segment_bytes):
                    if out is None:
                        part, size = f"{folder}/.{uuid.uuid4().hex}", 0
                        out = store.open_output_stream(part, compression=None)
                    out.write(record)
                    size += len(record)
                    if size >= archive_bytes:
                        out.close()
                        archives.append(f"captures-{task:06d}-{len(archives):05d}.warc.gz")
                        store.move(part, f"{folder}/{archives[-1]}")
                        out = None
        if out is not None:
            out.close()
            archives.append(f"captures-{task:06d}-{len(archives):05d}.warc.gz")
            store.move(part, f"{folder}/{archives[-1]}")
        yield pa.RecordBatch.from_pydict({"archive": pa.array(archives, pa.string())})

    write_text(spark, f"{target}/_FORMAT", "WARC/1.1 archives\n")
    return with_revisits(captures, least_bytes).mapInArrow(write, "archive string")


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an unpacked archive, one at a time.

    Raises ValueError or EOFError where the archive is damaged.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("the last record is cut off")
        yield fields | {"block": block}


def _row(fields: dict) -> dict:
    def number(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {"record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"), "capture_id": number("capture-id"),
            "refers_to": number("refers-to-capture-id"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "payload_length": number("payload-length"), "origin_id": fields.get("warc-segment-origin-id"),
            "segment": number("warc-segment-number"), "total_length": number("warc-segment-total-length"),
            "block": fields["block"]}


def _batches(rows: Iterator[dict], schema: pa.Schema, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Collect rows to batches of about ``max_bytes`` in a binary column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row[column] or b"")
        if size >= max_bytes:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _schema(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in columns.split(", "))])


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, as they lie there.

    A task reads an archive record by record, so only the longest record must fit in memory.
    A damaged archive gives the records before the damage and a row of type ``damaged``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            store, inside = fs.FileSystem.from_uri(folder)
            for batch in batches:
                for name in batch.column("name").to_pylist():
                    with store.open_input_stream(f"{inside}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as plain:
                        try:
                            for fields in read_records(plain):
                                yield _row(fields)
                        except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
                            yield _row({"warc-type": "damaged", "warc-target-uri": f"{name}: {error}", "block": b""})

        yield from _batches(rows(), _schema(RECORD), "block")

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("name")).mapInArrow(read, RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """Join the segments of each record, and add ``fault`` where some are missing.

    Only segments are shuffled.  A segment that is there twice counts once.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole(parts: list[dict]) -> dict:
            block = b"".join(x["block"] for x in parts)
            numbers = [x["segment"] for x in parts]
            right = numbers == list(range(1, len(parts) + 1)) and parts[-1]["total_length"] == len(block)
            return parts[0] | {"block": block, "fault": None if right else "segments are missing"}

        def rows() -> Iterator[dict]:
            parts: list[dict] = []
            for batch in batches:
                for row in batch.to_pylist():
                    if parts and row["origin_id"] != parts[0]["origin_id"]:
                        yield whole(parts)
                        parts = []
                    if not parts or row["segment"] != parts[-1]["segment"]:
                        parts.append(row)
            if parts:
                yield whole(parts)

        yield from _batches(rows(), _schema(f"{RECORD}, fault string"), "block")

    segments = (records.where("segment is not null").withColumn("origin_id", F.coalesce("origin_id", "record_id"))
                .repartition("origin_id").sortWithinPartitions("origin_id", "segment"))
    plain = records.where("segment is null").withColumn("fault", F.lit(None).cast("string"))
    return plain.union(segments.mapInArrow(join, f"{RECORD}, fault string"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in the archives of a folder, with their payloads free of chunked framing.

    ``payload`` is null for a revisit, whose size and digest are those of the capture it
    refers to, and for a record with a ``fault``: missing segments, a message that is cut off,
    or a payload that differs from its digest.  Other kinds of records are left out.
    """

    def decoded(row: dict) -> dict:
        found = {x: row[x] for x in ("capture_id", "url", "type", "refers_to", "fault")}
        found |= {"payload": None, "payload_bytes": row["payload_length"], "payload_digest": row["digest"]}
        if row["type"] == "damaged":
            return found | {"fault": f"damaged archive {row['url']}"}
        if row["type"] == "revisit" or row["fault"]:
            return found
        try:
            payload = http_payload(row["block"])
        except ValueError as error:
            return found | {"fault": str(error)}
        digest = hashlib.sha256(payload).hexdigest()
        if row["digest"] not in (None, digest):
            return found | {"fault": "the payload differs from its digest"}
        return found | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (decoded(x) for batch in slices(batches, "block") for x in batch.to_pylist())
        yield from _batches(rows, _schema(CAPTURE), "payload")

    records = archive_records(spark, folder).where("type in ('response', 'revisit', 'continuation', 'damaged')")
    return reassembled(records).mapInArrow(decode, CAPTURE)
