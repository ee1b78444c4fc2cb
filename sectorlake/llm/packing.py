"""Packing of documents into training sequences of a fixed length.

Shortest-pack-first over the length histogram: documents are cut into pieces of
at most one sequence; only the number of pieces of each length goes to the
driver.  There, lengths are placed longest first into the packs that are
shortest so far, many packs at a time, which gives patterns of lengths with the
number of sequences that follow each.  A piece finds its place from its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlake.llm.arrow_text import slices
from sectorlake.llm.storage import Scratch
from sectorlake.llm.tokens import with_end, word_tokenizer

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = PIECES + ", sequence_id long, offset long"
# Text encoded at once: its words and ids take some hundred bytes for each byte.
SLICE_BYTES = 1 << 19


@dataclass
class Places:
    """Where the pieces of each length go, sorted by length and first rank.

    Pieces of one length with ranks from ``first_rank`` on lie at ``offset`` of
    the sequences from ``first_sequence`` on.  The size depends on the sequence
    length, not on the number of documents.
    """

    length: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given length and rank (from 0)."""
        keys = (self.length.astype(np.int64) << 44) + self.first_rank
        at = np.searchsorted(keys, (length.astype(np.int64) << 44) + rank, side="right") - 1
        return self.first_sequence[at] + rank - self.first_rank[at], self.offset[at]


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> Places:
    """Plan the packs for a histogram of piece lengths (1 to ``capacity``)."""
    parents: list[int] = [-1]   # pattern: the one it extends
    added: list[int] = [0]      # and the length that it adds
    packs: list[tuple[int, int, int]] = []  # (-free, pattern, number of packs)

    def extend(pattern: int, length: int) -> int:
        parents.append(pattern)
        added.append(length)
        return len(parents) - 1

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and -packs[0][0] >= length:
            free, pattern, count = heapq.heappop(packs)
            placed = min(count, left)
            heapq.heappush(packs, (free + length, extend(pattern, length), placed))
            if count > placed:
                heapq.heappush(packs, (free, pattern, count - placed))
            left -= placed
        if left:
            heapq.heappush(packs, (length - capacity, extend(0, length), left))

    rows: list[tuple[int, int, int, int]] = []
    sequence = 0
    for _, pattern, count in sorted(packs):
        lengths = []
        while pattern:
            lengths.append(added[pattern])
            pattern = parents[pattern]
        offset = 0
        for length in reversed(lengths):
            rows.append((length, sequence, offset, count))
            offset += length
        sequence += count
    rows.sort()
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    ranks = np.zeros(len(table), dtype=np.int64)
    if len(table):
        before = np.cumsum(table[:, 3]) - table[:, 3]
        new = np.r_[True, table[1:, 0] != table[:-1, 0]]
        ranks = before - np.maximum.accumulate(np.where(new, before, 0))
    return Places(table[:, 0], ranks, table[:, 1], table[:, 2])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize documents (doc_id, text), append ``end_id`` and cut full sequences off."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = word_tokenizer(tokenizer_path), 4 * capacity
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            ids, offsets = with_end(*encoder.encode(batch.column("text")), end_id)
            raw, cuts = memoryview(ids).cast("B"), (4 * offsets).tolist()
            out = [(doc, start - a, min(start + size, b) - start,
                    zlib.crc32(raw[start:min(start + size, b)]), b - a)
                   for doc, a, b in zip(range(batch.num_rows), cuts[:-1], cuts[1:], strict=True)
                   for start in range(a, b, size)]
            doc, start, length, checksum, total = np.array(out, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)),
                 *map(pa.array, (start // 4, length // 4, checksum, total // 4))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def ranked(pieces: DataFrame, parts: int) -> DataFrame:
    """Add each piece's rank (from 0) among those of its length.

    Pieces of one length are ranked in ``parts`` groups, then shifted by the size
    of the groups before, so that a frequent length doesn't meet in one task.
    """
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (dealt.groupBy("length", "part").count()
             .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    return (dealt.withColumn("own", F.row_number().over(own) - 1).join(shift, ["length", "part"])
            .withColumn("rank", F.col("own") + F.col("shift")))


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces, which are read three times, into sequences of ``capacity`` ids."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(shortest_pack_first(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(batch.column("length").to_numpy(),
                                                 batch.column("rank").to_numpy())
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank"]
    return ranked(pieces, parts).select(*columns).mapInArrow(place, PLACED)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of ``capacity`` ids.

    One row per piece: where it starts in its document, its length and checksum,
    and its sequence and offset there.  A null or empty text has only the end id.
    Repeated rows are packed each; other columns are ignored; no documents give no
    rows.
    """
    scratch = Scratch(spark, "packing")
    pieces = scratch.table(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    return pack_pieces(spark, pieces, capacity)


def sequences(docs: DataFrame, placed: DataFrame, tokenizer_path: str, capacity: int = 2048,
              end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """The ids of every sequence (sequence_id, ids), padded with ``pad_id``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path)
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            ids, offsets = with_end(*encoder.encode(batch.column("text")), end_id)
            for i, places in enumerate(batch.column("places").to_pylist()):
                whole = ids[offsets[i]:offsets[i + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p["sequence_id"] for p in places], pa.int64()),
                     pa.array([p["offset"] for p in places], pa.int64()),
                     pa.array([whole[p["start"]:p["start"] + p["length"]] for p in places],
                              pa.list_(pa.int32()))], ["sequence_id", "offset", "ids"])

    places = placed.groupBy("doc_id").agg(F.collect_list(
        F.struct("start", "length", "sequence_id", "offset")).alias("places"))
    pieces = (docs.select("doc_id", "text").join(places, "doc_id")
              .mapInArrow(cut, "sequence_id long, offset long, ids array<int>"))
    joined = pieces.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))),
                              lambda x: x["ids"])).alias("ids"))
    padding = F.array_repeat(F.lit(pad_id), F.lit(capacity) - F.size("ids"))
    return joined.select("sequence_id", F.concat("ids", padding).alias("ids"))
