"""The star schema as a lazy plan over the line tables.

Reports that answer a question about the current data need no stored
warehouse: the staged rows, both dimensions and the de-duplicated facts are
DataFrames Catalyst plans together with the report, so filters and column
pruning reach the line scans.  Stored facts (with ids) are built by
``sectorlake.plans.warehouse``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sectorlake.operators import model as M
from sectorlake.operators import staging as ST
from sectorlake.sources.lines import LineTables


class StarView:
    """Staged rows, dimensions and facts derived from line tables."""

    def __init__(self, lines: LineTables, as_of: dt.datetime | None = None,
                 inclusive: bool = True):
        self.lines = lines
        self.current = lines.current(as_of, inclusive)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "StarView":
        return cls(LineTables.read(spark, tables_dir))

    @cached_property
    def activity(self) -> DataFrame:
        return ST.stage_activity(self.current.activity)

    @cached_property
    def header(self) -> DataFrame:
        return ST.stage_header(self.current.report)

    @cached_property
    def tax(self) -> DataFrame:
        return ST.stage_tax(self.current.tax)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows before de-duplication."""
        return M.fact_rows(self.activity, self.header, self.tax)

    @cached_property
    def facts(self) -> DataFrame:
        """De-duplicated fact rows (the seven columns, no id)."""
        return M.dedup_facts(self.fact_rows)

    @cached_property
    def dim_company(self) -> DataFrame:
        return M.company_dimension(self.tax)

    @cached_property
    def dim_activity(self) -> DataFrame:
        return M.activity_dimension(self.activity)

    @cached_property
    def annual_tax(self) -> DataFrame:
        return M.annual_tax_turnover(self.tax)


class StoredStar:
    """The stored star schema of a warehouse, for reports after a refresh.

    At scale this is how reports should run: the refresh builds the facts
    once, and reports read the stored tables (facts partitioned by
    report_year, so year filters prune partitions) instead of re-deriving
    facts from the line tables.
    """

    def __init__(self, warehouse):
        self.warehouse = warehouse

    @property
    def facts(self) -> DataFrame:
        return self.warehouse.read("fact_turnover").drop("id")

    @property
    def dim_company(self) -> DataFrame:
        return self.warehouse.read("dim_company")

    @property
    def dim_activity(self) -> DataFrame:
        return self.warehouse.read("dim_activity")
