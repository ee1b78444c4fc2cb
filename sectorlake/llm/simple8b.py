"""Token files: ids packed into 64-bit words, readable without decoding all.

Simple-8b coding: the top four bits of a word select how many ids share its
other 60 bits, and how wide each is.  An id of 60 bits or more follows a word
with selector 0 as it is.  Ids are coded in blocks of a fixed count, so that any
block can be decoded alone.

A file is a row of segments.  Each has a header of six little-endian 64-bit
integers (magic number, documents, ids, blocks, words, ids per block), then, as
64-bit integers, the document ids, their lengths in ids, the first word of each
block, and the words.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlake.llm.arrow_text import slices
from sectorlake.llm.tokens import with_end, word_tokenizer
from sectorlake.session import new_run_dir, write_text

MAGIC = 0x314B4F5438425453
BLOCK = 1024
# Text encoded at once, which bounds the arrays made for it.
SLICE_BYTES = 1 << 19
# Ids per word and bits of each, for selectors 1 to 15; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
READ_COLUMNS = "file string, doc_id long, row long, n_tokens long, ids_crc32 long"


def encode(ids: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Code non-negative ids; returns the words and the first word of each block."""
    total, blocks = len(ids), -(-len(ids) // block)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ids = ids.astype(np.uint64)
    # For each id, the narrowest selector that holds it (15: escape), in a row per
    # block; the padding after a block keeps words from running on.
    limits = np.uint64(1) << WIDTHS[1:15].astype(np.uint64)
    need = np.full((blocks, block + 60), 99, np.uint8)
    widths = np.full(blocks * block, 99, np.uint8)
    widths[:total] = np.searchsorted(limits, ids, side="right") + 1
    need[:, :block] = widths.reshape(blocks, block)
    need = need.ravel()
    # At each id, the selector that packs most ids: none of the next so many is wider.
    choice = np.where(need == 15, 0, 14).astype(np.uint8)
    widest, size = need, 1
    for selector in range(13, 0, -1):
        more = int(COUNTS[selector]) - size
        widest = np.maximum(widest[:-more], widest[more:])
        size += more
        choice[:len(widest)][widest <= selector] = selector
    # All blocks advance together, a word at a time.
    sizes = np.minimum(total - np.arange(blocks) * block, block)
    at, live, steps = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(live):
        chosen = choice[live * (block + 60) + at[live]]
        steps.append((live, live * block + at[live], chosen))
        at[live] += COUNTS[chosen]
        live = live[at[live] < sizes[live]]
    of, first, selectors = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(first)
    of, first, selectors = of[order], first[order], selectors[order]
    slots = np.cumsum(1 + (selectors == 0)) - 1 - (selectors == 0)
    words = np.zeros(len(first) + np.count_nonzero(selectors == 0), np.uint64)
    for selector in range(1, 15):
        here = np.flatnonzero(selectors == selector)
        word, start = np.full(len(here), selector << 60, np.uint64), first[here]
        for i in range(COUNTS[selector]):
            word |= ids[start + i] << np.uint64(i * WIDTHS[selector])
        words[slots[here]] = word
    escaped = selectors == 0
    words[slots[escaped] + 1] = ids[first[escaped]]
    sizes = np.bincount(of, minlength=blocks) + np.bincount(first[escaped] // block, minlength=blocks)
    return words, np.cumsum(sizes) - sizes


def decode(words: np.ndarray) -> np.ndarray:
    """The ids of whole blocks of words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # What follows an escape is an id, whatever its top bits look like.
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == 0).tolist():
        if not raw[at]:
            raw[at + 1] = True
    selectors = np.where(raw, 15, selectors)
    counts = np.where((selectors == 0) & ~raw, 0, COUNTS[selectors])
    to = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in range(1, 15):
        here = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        word, start = words[here], to[here]
        for i in range(COUNTS[selector]):
            ids[start + i] = (word >> np.uint64(i * WIDTHS[selector])) & mask
    ids[to[raw]] = words[raw]
    return ids


def segment(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A segment of the file format."""
    words, blocks = encode(ids)
    header = [MAGIC, len(doc_ids), len(ids), len(blocks), len(words), BLOCK]
    return b"".join(np.asarray(x).astype("<i8" if x is not words else "<u8").tobytes()
                    for x in (header, doc_ids, lengths, blocks, words))


def segments(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and ids of each segment of a file."""
    at = 0
    while at < len(content):
        magic, docs, _, blocks, words, _ = np.frombuffer(content, "<i8", 6, at).tolist()
        if magic != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        at += 48
        table = np.frombuffer(content, "<i8", 2 * docs, at)
        at += 8 * (2 * docs + blocks)
        yield table[:docs], table[docs:], decode(np.frombuffer(content, "<u8", words, at))
        at += 8 * words


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, target: str,
                 end_id: int = 2) -> DataFrame:
    """Write documents (doc_id, text) to token files under ``target``, by ascending doc_id.

    File names sort as the documents do.  ``target`` is a folder that all
    executors reach.  A task that is repeated replaces its file whole.  Returns the
    files written and their number of documents.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = word_tokenizer(tokenizer_path)
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder)
        name = f"{folder}/tokens-{TaskContext.get().partitionId():06d}.s8b"
        part, count = f"{folder}/.{uuid.uuid4().hex}", 0
        with store.open_output_stream(part) as out:
            for batch in slices(batches, max_bytes=SLICE_BYTES):
                ids, offsets = with_end(*encoder.encode(batch.column("text")), end_id)
                doc_ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
                out.write(segment(doc_ids, np.diff(offsets), ids))
                count += len(doc_ids)
        store.move(part, name)
        yield pa.RecordBatch.from_pydict({"file": [name], "documents": [count]})

    write_text(spark, f"{target}/_FORMAT", "simple-8b token files\n")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(write, "file string, documents long"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: per document its file, row there, ids and their checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                row = 0
                for doc_ids, lengths, ids in segments(memoryview(content.as_buffer())):
                    raw = memoryview(ids.astype("<u4").tobytes())
                    ends = (4 * np.cumsum(lengths)).tolist()
                    sums = [zlib.crc32(raw[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
                    yield pa.RecordBatch.from_pydict({
                        "file": [path] * len(sums), "doc_id": pa.array(doc_ids),
                        "row": np.arange(row, row + len(sums)), "n_tokens": pa.array(lengths),
                        "ids_crc32": pa.array(sums, pa.int64())})
                    row += len(sums)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.s8b").load(folder)
    return files.select("path", "content").mapInArrow(read, READ_COLUMNS)


def token_positions(documents: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before it, over all files in order.

    The files' totals are few; within a file, ``row`` gives the order.
    """
    in_file = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = files.select("file", F.coalesce(F.sum("ids").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    return (documents.withColumn("within", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
            .join(before, "file")
            .select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                     end_id: int = 2, target: str | None = None) -> DataFrame:
    """Write whole documents to token files and return what the files hold.

    A null or empty text has only the end id; repeated rows are written each; a
    null doc_id is written as -1; no documents give no rows.  ``target`` defaults to a
    new folder under the cluster's shared one.
    """
    target = target or new_run_dir(spark, "tokens")
    write_tokens(spark, docs, tokenizer_path, target, end_id).agg(F.sum("documents")).collect()
    return token_positions(read_tokens(spark, target))
