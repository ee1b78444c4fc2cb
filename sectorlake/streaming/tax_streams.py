"""Incremental ingestion with Structured Streaming.

New files landing in a folder are read as a stream, one or more files per
micro-batch.  Each micro-batch is applied with ``foreachBatch`` as an
idempotent upsert, so a batch that is replayed after a failure (Spark
re-runs the last uncommitted batch on restart) rewrites the same partitions
with the same content and never stages anything twice.

- ``TaxStagingStream``: quarterly tax lines; each delivery of a file replaces
  the file's staged rows (dynamic partition overwrite), an older delivery is
  ignored, and per-quarter totals are recomputed for the quarters touched, so
  a re-published file retracts its earlier contribution.
- ``LandedTaxFileStream``: fetched tax CSVs; each fetch of a name replaces the
  name's staged rows and reject entry (a current-version pointer per name,
  rows kept per fetch), and a failed fetch removes them.
- ``FactAppendStream``: the three line tables; each batch's delivery times are
  refresh boundaries, and the fact rows derivable at them are appended once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.functions import values as V
from sectorlake.operators import model as M
from sectorlake.operators import staging as ST
from sectorlake.operators.snapshots import facts_at_snapshots
from sectorlake.plans.replay import from_micros
from sectorlake.schemas import FACT_COLUMNS, FACT_TURNOVER, TAX_TURNOVER
from sectorlake.session import path_exists
from sectorlake.sources import landing as L


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """Files ``<folder>/<name>*.parquet`` as a stream, oldest files first.

    ``max_files_per_trigger=None`` takes everything landed so far in each
    trigger, so that catching up with many files takes one batch, not one per file.
    """
    pattern = f"{folder.rstrip('/')}/{name}*.parquet"
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partitions).parquet(path))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Given in full: Spark would read a quarter label like "1" from a folder's name as a number.
STAGED_SCHEMA = ("line_no long, reg_code string, company_name string, turnover decimal(18,2), county string, "
                 "tax_year int, tax_quarter string, source_file string, delivered long, batch_id long")


class TaxStagingStream:
    """Upsert of tax deliveries by source file, with per-quarter totals.

    Each micro-batch writes its lines to partitions of its own, per delivery.  A file's
    current lines are those of its latest delivery, from however many batches.  Nothing
    else is recorded, so a batch repeated after a stop at any point gives the same
    tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staged_path = f"{self.root}/tax_staged"
        self.totals_path = f"{self.root}/tax_quarter_totals"

    def _current(self, quarters: Column | None = None) -> DataFrame:
        """Staged lines of each file's latest delivery, each line once.

        ``quarters`` is a condition on year and quarter.  They are folders, so only those
        that fit are read.
        """
        rows = self.spark.read.schema(STAGED_SCHEMA).parquet(self.staged_path)
        if quarters is not None:
            rows = rows.filter(quarters)
        # One row per quarterly file, so it is safe to broadcast.
        latest = rows.groupBy("source_file").agg(F.max("delivered").alias("delivered"))
        current = rows.join(F.broadcast(latest), ["source_file", "delivered"], "left_semi")
        # Copies are rare: dealt by line first, the lines are sorted once, not before the shuffle too.
        return current.repartition("source_file", "line_no").dropDuplicates(["source_file", "line_no"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        staged = (ST.stage_tax(batch, keep_source=True)
                  .withColumn("delivered", F.unix_micros("loaded_at")).drop("loaded_at")
                  .withColumn("batch_id", F.lit(batch_id)))
        _overwrite_partitions(staged, self.staged_path,
                              ["tax_year", "tax_quarter", "source_file", "delivered", "batch_id"])
        touched = batch.select(V.parse_int(V.tax_file_year("source_file"), F.col("source_file"),
                                           "tax year").alias("tax_year"),
                               V.quarter_label("source_file").alias("tax_quarter")).distinct()
        # At most one row per quarter comes to the driver.
        quarters = F.lit(False)
        for year, quarter in touched.collect():
            quarters |= (F.col("tax_year") == year) & (F.col("tax_quarter") == quarter)
        totals = (self._current(quarters)
                  .groupBy("tax_year", "tax_quarter")
                  .agg(F.sum("turnover").alias("turnover"),
                       F.count_distinct("reg_code").alias("companies"),
                       F.count_distinct("source_file").alias("files")))
        _overwrite_partitions(totals, self.totals_path, ["tax_year", "tax_quarter"])

    def run(self, source: DataFrame) -> None:
        _run(source, self.apply, f"{self.root}/_checkpoint")

    def staged(self) -> DataFrame:
        return (self._current()
                .select("source_file", "reg_code", "company_name", "turnover", "county",
                        "tax_year", "tax_quarter"))

    def quarter_totals(self) -> DataFrame:
        return (self.spark.read.parquet(self.totals_path)
                .select("tax_year", "tax_quarter", "turnover", "companies", "files"))


class LandedTaxFileStream:
    """Tax ingestion over fetches landing as a stream, latest fetch per name wins.

    Rows are kept per fetch (partition file_name/file_id, written once) and a
    state table holds each name's current fetch and its status ('staged',
    'rejected' with a reason, or 'failed'); the staged table and the reject
    list are views through that pointer, so replacing or removing a file's
    rows never deletes anything.
    """

    STATE = ("fetched_at timestamp, file_id bigint, status string, reason string, "
             "file_name string")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/tax_rows"
        self.state_path = f"{self.root}/tax_file_state"

    def _state(self) -> DataFrame:
        if path_exists(self.spark, self.state_path):
            # With the schema given, a folder that no file was written to yet can be read.
            return self.spark.read.schema(self.STATE).parquet(self.state_path)
        return self.spark.createDataFrame([], self.STATE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tax_names = L.role_condition(".csv", "tasutud_maksud")
        fetches = batch.filter(tax_names)
        latest = (fetches.groupBy("file_name")
                  .agg(F.max(F.struct("fetched_at", "file_id")).alias("l"))
                  .select("file_name", "l.fetched_at", "l.file_id"))
        known = self._state().select(F.col("file_name").alias("k_name"),
                                     F.col("fetched_at").alias("k_at"),
                                     F.col("file_id").alias("k_id"))
        newer = (latest.join(known, F.col("file_name") == F.col("k_name"), "left")
                 .filter(F.col("k_at").isNull()
                         | (F.struct("fetched_at", "file_id") > F.struct("k_at", "k_id")))
                 .select("file_name", "fetched_at", "file_id"))
        # The state table is rewritten below; cut the lineage of this small
        # control table (one row per file name in the batch) first.
        newer = newer.checkpoint(eager=True)
        chosen = fetches.join(newer.select("file_id"), "file_id", "left_semi")
        ok = (F.col("http_status") == 200) & F.col("content").isNotNull()
        decoded = L.decode_files(chosen.filter(ok).select(
            "file_name", F.array(F.lit("tax")).alias("roles"), "content"))
        # One chosen fetch per name in a batch, so the name identifies the fetch.
        ids = chosen.select("file_name", "file_id")
        data = L.typed_tax(decoded.join(ids, "file_name"), keep=["file_name", "file_id"])
        _overwrite_partitions(data, self.rows_path, ["file_name", "file_id"])
        rejects = decoded.filter(F.col("reason").isNotNull()).select("file_name", "reason")
        state = (chosen.select("file_name", "file_id", "fetched_at",
                               F.when(ok, "staged").otherwise("failed").alias("fetch_status"))
                 .join(rejects, "file_name", "left")
                 .select("fetched_at", "file_id",
                         F.when(F.col("reason").isNotNull(), "rejected")
                          .otherwise(F.col("fetch_status")).alias("status"),
                         "reason", "file_name"))
        _overwrite_partitions(state, self.state_path, ["file_name"])

    def run(self, source: DataFrame) -> None:
        _run(source, self.apply, f"{self.root}/_checkpoint")

    def staged(self) -> DataFrame:
        current = self._state().filter(F.col("status") == "staged").select("file_name", "file_id")
        if not path_exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], TAX_TURNOVER)
        schema = self.spark.createDataFrame([], TAX_TURNOVER).schema
        rows = self.spark.read.schema(
            schema.add("file_name", "string").add("file_id", "long")).parquet(self.rows_path)
        return (rows.join(current, ["file_name", "file_id"], "left_semi")
                    .select("reg_code", "company_name", "turnover", "county",
                            "tax_year", "tax_quarter"))

    def rejected(self) -> DataFrame:
        return (self._state().filter(F.col("status") == "rejected")
                .select("file_name", "reason"))


class FactAppendStream:
    """Fact rows appended as the three line tables arrive as streams.

    The three streams are unioned into one line stream (table name, line key
    and up to five text fields).  Each micro-batch's lines are kept in a state
    folder, one partition per (table, batch), rewritten identically if the
    batch is replayed; the delivery times in the batch are refresh
    boundaries, and the fact rows derivable at them from all lines seen so
    far are appended unless already stored.  Activity and header lines that
    arrive batches apart join once both are present.
    """

    FIELDS = {
        "activity_lines": ["report_id", "emtak", "jaotatud_myygitulu", "pohitegevusala"],
        "report_lines": ["report_id", "registrikood", "aruandeaast", "period_end",
                         "esitamise_kp"],
        "tax_lines": ["registrikood", "nimi", "kaive", "maakond"],
    }
    WIDTH = 5

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines_path = f"{self.root}/lines"
        self.facts_path = f"{self.root}/facts"

    def source(self, folder: str) -> DataFrame:
        """The three line tables of ``folder`` as one stream of generic lines.

        A boundary may only be evaluated once every line landed at or before
        it has arrived; later lines do no harm (they are not visible at the
        boundary).  Files land in time order, so each trigger takes all files
        landed so far from all three tables rather than a fixed number per
        table, which could leave an earlier delivery of one table behind a
        later one of another.
        """
        parts = []
        for table, fields in self.FIELDS.items():
            stream = stream_table(self.spark, folder, table, None)
            values = [F.col(c).alias(f"f{i}") for i, c in enumerate(fields)]
            values += [F.lit(None).cast("string").alias(f"f{i}")
                       for i in range(len(fields), self.WIDTH)]
            parts.append(stream.select(F.lit(table).alias("table_name"), "source_file",
                                       "loaded_at", "line_no", *values))
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        return union

    def _seen(self, table: str) -> DataFrame:
        fields = self.FIELDS[table]
        lines = (self.spark.read.parquet(self.lines_path)
                 .filter(F.col("table_name") == table))
        return lines.select("source_file", "loaded_at", "line_no",
                            *[F.col(f"f{i}").alias(c) for i, c in enumerate(fields)])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)),
                              self.lines_path, ["table_name", "batch_id"])
        # Boundaries of this batch: one row per delivery, so a small collect.
        times = [from_micros(r[0]) for r in
                 batch.select(F.unix_micros("loaded_at")).distinct().collect()]
        if not times:
            return
        facts = facts_at_snapshots(self._seen("activity_lines"), self._seen("report_lines"),
                                   self._seen("tax_lines"), times)
        if path_exists(self.spark, self.facts_path):
            facts = M.not_yet_stored(facts, self.spark.read.parquet(self.facts_path))
        facts.write.mode("append").parquet(self.facts_path)

    def run(self, folder: str) -> None:
        _run(self.source(folder), self.apply, f"{self.root}/_checkpoint")

    def facts(self) -> DataFrame:
        if not path_exists(self.spark, self.facts_path):
            return self.spark.createDataFrame([], FACT_TURNOVER).drop("id")
        return self.spark.read.parquet(self.facts_path).select(*FACT_COLUMNS)
