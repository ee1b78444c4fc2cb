"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.session import delete_path, new_run_dir


class Scratch:
    """A new folder for the intermediate tables of one run.

    Tables written here cut the lineage: after the loss of an executor, Spark
    reads the table again and doesn't repeat what made it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_run_dir(spark, name)
        self.tables: set[str] = set()

    def table(self, rows: DataFrame, name: str) -> DataFrame:
        """Write the rows as a table and return what reads it."""
        target = f"{self.path}/{name}"
        self.tables.add(name)
        rows.write.parquet(target)
        return self.spark.read.schema(rows.schema).parquet(target)

    def keyed(self, rows: DataFrame, name: str) -> DataFrame:
        """Write the rows with ``row_key``, a number that no other row has.

        Joins on it also hold for rows that are repeated or have no id.
        """
        return self.table(rows.withColumn("row_key", F.monotonically_increasing_id()), name)

    def keep(self, *names: str) -> None:
        """Remove the tables written here but those that are still needed."""
        for name in sorted(self.tables - set(names)):
            delete_path(self.spark, f"{self.path}/{name}")
            self.tables.discard(name)
