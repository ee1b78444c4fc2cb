"""Large ';'-separated CSV files, each read by many tasks, with line breaks inside fields.

Spark gives a task a block of a file's lines, and a block may begin inside a quoted field.
A first pass counts the quotes of each block: an odd number of them before a block means
that it begins inside a field.  The second pass then reads all blocks at once.  Of a
record that runs over the end of a block, each task passes on its piece, and the pieces,
two a block at most, are joined afterwards.

Quoting must be regular: a quote inside a field is doubled and the field is quoted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlake.session import written
from sectorlake.sources import decoders as D
from sectorlake.sources.landing import DECODED_SCHEMA, WANTED_COLUMNS

PIECE = "piece"
ROWS_PER_BATCH = 10000
_COLUMNS = [part.strip().split(" ")[0] for part in DECODED_SCHEMA.split(",")]
_ARROW = pa.schema([(x, pa.int64() if x == "line_no" else pa.string()) for x in _COLUMNS])


def lines_in_blocks(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """The lines of the files whose name matches, with the file's name and the block they lie in."""
    # Only a line feed ends a line here, so that a carriage return inside a field stays.
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(folder)
    return text.select(F.make_valid_utf8("value").alias("value"), F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("block"))


def block_starts(lines: DataFrame) -> DataFrame:
    """Per block whether it begins inside a quoted field, and each file's first line (file_name, block, inside, header)."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.withColumn("place", F.monotonically_increasing_id()).groupBy("file_name", "block").agg(
        F.sum(quotes).alias("quotes"), F.min_by("value", "place").alias("header"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("file_name", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"),
                         F.when(F.col("block") == 0, F.col("header")).alias("header"))


def fields_of(records: Iterable[str], name: str, header: str, wanted: list[str]) -> Iterator[list[str | None]]:
    """The wanted fields of complete records, found by the names in the header."""
    try:
        names = next(D.csv_records(iter([header.removeprefix("\ufeff")])), [])
        positions = D.bind_columns(names, wanted)
        for record in D.csv_records(iter(records)):
            if len(record) > len(names):
                raise D.BadCsv(f"a record has {len(record)} fields, the header {len(names)}: {record[0][:50]}")
            if record:
                yield D.pick(record, positions)
    except D.BadCsv as exc:
        raise ValueError(f"{name}: {exc}") from exc


def read_csv_files(spark: SparkSession, folder: str, glob: str, role: str,
                   write: Callable[[DataFrame, str], DataFrame] = written) -> DataFrame:
    """Rows of the CSV files in a folder whose name matches ``glob``, as text.

    ``role`` says what the files hold (activity, header or tax) and so which columns are
    taken, by name; files may order them differently.  An empty field is null, other text
    stays as it is.  A record with more fields than the header fails the job.  ``write`` stores the
    rows (rows, name) and returns what reads them, so that the files are parsed once.

    The driver keeps a flag for each block (128 MB of a file) and a header for each file.
    """
    lines, wanted = lines_in_blocks(spark, folder, glob), WANTED_COLUMNS[role]
    inside, headers = {}, {}
    for row in block_starts(lines).toLocalIterator():
        inside[row.file_name, row.block] = row.inside
        if row.header is not None:
            headers[row.file_name] = row.header

    def rows(name: str, records: list[str]) -> Iterator[dict]:
        for values in fields_of(records, name, headers[name], wanted):
            yield dict(zip(_COLUMNS, [role, name, None, None, *values], strict=True))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first, open_lines, records, within, found = None, False, [], [], False, []

        def piece(order: int) -> dict:
            """Lines of a record that goes on in another block, in their order within the file."""
            return dict(zip(_COLUMNS, [role, at[0], 2 * at[1] + order, PIECE, "\n".join(open_lines), None, None, None], strict=True))

        for batch in batches:
            names, blocks, values = (batch.column(x).to_pylist() for x in ("file_name", "block", "value"))
            for name, block, value in zip(names, blocks, values, strict=True):
                if at != (name, block):
                    if at is not None:
                        found += rows(at[0], records)
                        found += [piece(not first)] if open_lines else []
                    at, open_lines, records = (name, block), [], []
                    if at not in inside:
                        raise ValueError(f"{name} was split at other places than before: set spark.sql.files.minPartitionNum")
                    first = within = inside[at]
                    if block == 0:
                        continue  # the header
                open_lines.append(value)
                within ^= value.count('"') % 2 == 1
                if not within:
                    if first:
                        found.append(piece(0))
                        first = False
                    else:
                        records.append("\n".join(open_lines))
                    open_lines = []
            if at is not None:
                found += rows(at[0], records)
                records = []
            for start in range(0, len(found), ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(found[start:start + ROWS_PER_BATCH], _ARROW)
            found = []
        if open_lines:
            yield pa.RecordBatch.from_pylist([piece(not first)], _ARROW)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, records, held = row["pieces"], [], []
                for part in text:
                    held.append(part)
                    if sum(x.count('"') for x in held) % 2 == 0:
                        records.append("\n".join(held))
                        held = []
                if held:
                    raise ValueError(f"{row['file_name']}: a quoted field is never closed")
                yield pa.RecordBatch.from_pylist(list(rows(row["file_name"], records)), _ARROW)

    parsed = write(lines.mapInArrow(parse, DECODED_SCHEMA), f"{role}_rows")
    pieces = (parsed.where(F.col("reason") == PIECE).groupBy("file_name")
              .agg(F.sort_array(F.collect_list(F.struct("line_no", "c0")))["c0"].alias("pieces")))
    return parsed.where("reason is null").union(pieces.mapInArrow(join, DECODED_SCHEMA))
