"""Keeping a landing area up to date with what the portal links to.

The landing area is a table of fetched files to which each sync adds rows; the latest
fetch of a name counts.  Bodies are compared by length and SHA-256, so they are never
shuffled or sent anywhere but to where they land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.session import path_exists, written
from sectorlake.sources.fetch import fetch_from_mirror
from sectorlake.sources.landing import usable_files

LANDED_COLUMNS = ["file_id", "url", "file_name", "fetched_at", "http_status", "content", "error"]


class LandingArea:
    """Landed files under ``root``, on top of those of an earlier table."""

    def __init__(self, spark: SparkSession, root: str, earlier: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.earlier = earlier

    def files(self) -> DataFrame | None:
        """All landed files, or None before the first."""
        parts = [] if self.earlier is None else [self.earlier.select(*LANDED_COLUMNS)]
        if path_exists(self.spark, f"{self.root}/files/_SUCCESS"):
            parts.append(self.spark.read.parquet(f"{self.root}/files").select(*LANDED_COLUMNS))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else None

    def add(self, files: DataFrame) -> None:
        # A later fetch of the same address is another file, and needs an id of its own.
        own = files.withColumn("file_id", F.xxhash64("file_id", "fetched_at"))
        own.select(*LANDED_COLUMNS).write.mode("append").parquet(f"{self.root}/files")

    def record_errors(self, failed: DataFrame) -> None:
        """Keep the failed addresses of this sync beside those of earlier ones."""
        failed.withColumn("failed_at", F.current_timestamp()).write.mode("append").parquet(f"{self.root}/failed_fetches")


def _body() -> Column:
    return F.struct(F.length("content").cast("long").alias("bytes"), F.sha2("content", 256).alias("sha256"))


def sync_from_mirror(area: LandingArea, manifest: DataFrame, mirror: DataFrame) -> DataFrame:
    """Land new and changed files of the manifest (url, file_name); returns what became of each name.

    Columns: file_name; outcome, 'new', 'changed', 'unchanged' or, where no address
    answered, 'failed'; failed_urls; and bytes, the size of the file as it is landed now,
    null if there is none.  A failed name keeps the file it had, and an unchanged one isn't
    written again.  An address that is not valid counts as failed.  After a stop, the next sync does the rest.
    """
    fetched, failed = fetch_from_mirror(manifest, mirror)
    landed = area.files()
    if landed is None:
        before = fetched.limit(0).select("file_name", _body().alias("old"))
    else:
        before = usable_files(landed).select("file_name", _body().alias("old"))
    failures = failed.groupBy("file_name").agg(F.count_distinct("url").alias("failed_urls"))
    outcome = (F.when(F.col("new").isNull(), "failed").when(F.col("old").isNull(), "new")
               .when(F.col("old") == F.col("new"), "unchanged").otherwise("changed"))
    report = written(
        manifest.select("file_name").distinct()
        .join(written(fetched.select("file_name", _body().alias("new")), "sync-new"), "file_name", "left")
        .join(written(before, "sync-before"), "file_name", "left").join(failures, "file_name", "left")
        .select("file_name", outcome.alias("outcome"), F.coalesce("failed_urls", F.lit(0)).cast("long").alias("failed_urls"),
                F.coalesce("new.bytes", "old.bytes").alias("bytes")), "sync-report")
    area.record_errors(failed)
    to_land = report.where("outcome in ('new', 'changed')").select("file_name")
    area.add(fetched.join(to_land, "file_name", "left_semi"))
    return report
