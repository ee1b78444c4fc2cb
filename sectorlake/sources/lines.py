"""Readers for the delivered extract lines.

Each extract arrives as line tables (``activity_lines``, ``report_lines``,
``tax_lines``): every row is one line of a delivered CSV file, tagged with the
file name (``source_file``), the delivery time (``loaded_at``) and its line
number.  A file is delivered again as a full snapshot when the source
republishes it; the newest delivery replaces the older ones, as a download
overwrites a file of the same name.  Landing is at-least-once, so rows equal in
(source_file, loaded_at, line_no) are copies of one line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINE_TABLES = ("activity_lines", "report_lines", "tax_lines")
DELIVERY_KEY = ["source_file", "loaded_at"]
LINE_KEY = ["source_file", "loaded_at", "line_no"]
# Columns that reports filter by.  Copies of a line agree in them, so they can be part of
# its key; Spark then applies such a filter when it reads the lines, before it looks for copies.
FILTER_COLUMNS = ["report_id", "emtak", "registrikood", "aruandeaast"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the input folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def _as_of_filter(lines: DataFrame, as_of: dt.datetime | Column | None,
                  inclusive: bool) -> DataFrame:
    if as_of is None:
        return lines
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    cond = F.col("loaded_at") <= bound if inclusive else F.col("loaded_at") < bound
    return lines.filter(cond)


def latest_lines(lines: DataFrame, as_of: dt.datetime | None = None,
                 inclusive: bool = True) -> DataFrame:
    """The lines of each file's latest delivery, with all landed copies.

    ``as_of`` limits the view to deliveries landed by then (at or before it, or
    strictly before when ``inclusive`` is false), as a refresh run at that time
    would have seen them.

    Plan: the latest deliveries are broadcast, so the lines aren't shuffled to find
    them.  There is one row per file name, and names differ only by kind and year or
    quarter: a few hundred at most, however large the files are.
    """
    seen = _as_of_filter(lines, as_of, inclusive)
    latest = seen.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    return seen.join(F.broadcast(latest), DELIVERY_KEY, "left_semi")


def lines_of(lines: DataFrame, deliveries: Iterable[tuple[str, dt.datetime]]) -> DataFrame:
    """The lines of the given deliveries (file name and time), with all landed copies.

    The condition is made of constants, so Parquet statistics skip other deliveries.
    """
    chosen = F.lit(False)
    for name, loaded_at in deliveries:
        chosen |= (F.col("source_file") == name) & (F.col("loaded_at") == F.lit(loaded_at))
    return lines.filter(chosen)


def without_copies(lines: DataFrame) -> DataFrame:
    """Each landed line once.

    Copies are removed by an aggregate on the line key (file, delivery, line number),
    which spreads even a file holding a third of all lines over every partition.
    """
    # Copies are rare, so a map-side partial de-duplication (a sort of every
    # line in the scan task) would not shrink the shuffle; hash-partitioning
    # by (file, line number) first leaves one exchange and de-duplicates after
    # it, since that partitioning already clusters the full line key.
    return (lines.repartition("source_file", "line_no")
                 .dropDuplicates([*LINE_KEY, *(x for x in FILTER_COLUMNS if x in lines.columns)]))


def current_lines(lines: DataFrame, as_of: dt.datetime | None = None,
                  inclusive: bool = True) -> DataFrame:
    """The lines of each file's latest delivery, each landed copy once."""
    return without_copies(latest_lines(lines, as_of, inclusive))


def deliveries(lines: DataFrame, table_name: str) -> DataFrame:
    """One row per delivered file version, with its order among the file's deliveries.

    Columns: table_name, source_file, loaded_at, delivery_no, rows (all landed
    rows, copies included), lines (distinct line numbers), is_current.
    """
    per_delivery = (lines.groupBy(*DELIVERY_KEY)
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct("line_no").alias("lines")))
    # One row per delivery, so the window over a file's deliveries is tiny.
    by_file = Window.partitionBy("source_file").orderBy("loaded_at")
    latest = Window.partitionBy("source_file")
    return (per_delivery
            .withColumn("delivery_no", F.row_number().over(by_file).cast("int"))
            .withColumn("is_current", F.col("loaded_at") == F.max("loaded_at").over(latest))
            .select(F.lit(table_name).alias("table_name"), "source_file", "loaded_at",
                    "delivery_no", "rows", "lines", "is_current"))


def delivery_audit(activity_lines: DataFrame, report_lines: DataFrame,
                   tax_lines: DataFrame) -> DataFrame:
    """Delivery audit of the three line tables."""
    return (deliveries(activity_lines, "activity_lines")
            .unionByName(deliveries(report_lines, "report_lines"))
            .unionByName(deliveries(tax_lines, "tax_lines")))


def current_deliveries(lines: "LineTables", as_of: dt.datetime | None = None,
                       inclusive: bool = True) -> DataFrame:
    """(table_name, source_file, loaded_at) of each file's latest delivery as of ``as_of``."""
    parts = []
    for name, table in (("activity_lines", lines.activity), ("report_lines", lines.report),
                        ("tax_lines", lines.tax)):
        parts.append(_as_of_filter(table, as_of, inclusive)
                     .groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
                     .select(F.lit(name).alias("table_name"), "source_file", "loaded_at"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


class LineTables:
    """The three line tables of an input folder."""

    def __init__(self, activity: DataFrame, report: DataFrame, tax: DataFrame):
        self.activity = activity
        self.report = report
        self.tax = tax

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "LineTables":
        return cls(read_table(spark, tables_dir, "activity_lines"),
                   read_table(spark, tables_dir, "report_lines"),
                   read_table(spark, tables_dir, "tax_lines"))

    def current(self, as_of: dt.datetime | None = None,
                inclusive: bool = True) -> "LineTables":
        return LineTables(current_lines(self.activity, as_of, inclusive),
                          current_lines(self.report, as_of, inclusive),
                          current_lines(self.tax, as_of, inclusive))
