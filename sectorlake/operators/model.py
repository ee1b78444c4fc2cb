"""Star-schema operators: dimensions, facts, key validation, surrogate ids.

The fact table has one row per report and economic activity, so a sector total
is a plain aggregation.  Each row carries the company's whole-year tax turnover
so that reported revenue and tax-declared turnover can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlake.functions import values as V
from sectorlake.schemas import FACT_COLUMNS


class KeyViolation(ValueError):
    """Raised when a key the model relies on is NULL or repeated."""


def annual_tax_turnover(tax: DataFrame) -> DataFrame:
    """Whole-year tax turnover per (reg_code, tax_year): sum of its quarters.

    Partial years are summed as they stand; NULL when every value is NULL.
    A partial aggregate runs before the shuffle, so a hot company costs one
    row per map task.
    """
    return (tax.groupBy("reg_code", "tax_year")
               .agg(F.sum("turnover").alias("turnover")))


def fact_rows(activity: DataFrame, header: DataFrame, tax: DataFrame) -> DataFrame:
    """Fact rows before de-duplication (the seven fact columns).

    Activity rows join every header row of the same report (inner, so orphans
    on either side drop out and NULL ids never match); the company's annual tax
    total for the report year is added by a left join, NULL when absent.
    Both joins are equi-joins on high-cardinality keys; AQE splits a skewed
    report or company partition if one appears.
    """
    totals = (annual_tax_turnover(tax)
              .select(F.col("reg_code").alias("_t_reg"), F.col("tax_year").alias("_t_year"),
                      F.col("turnover").cast("decimal(18,2)").alias("tax_turnover")))
    joined = (activity.select("report_id", "activity_code", "revenue")
              .join(header.select("report_id", "reg_code", "report_year", "period_end"),
                    "report_id"))
    return (joined.join(totals,
                        (F.col("reg_code") == F.col("_t_reg"))
                        & (F.col("report_year") == F.col("_t_year")),
                        "left")
                  .select(*FACT_COLUMNS))


def dedup_facts(rows: DataFrame) -> DataFrame:
    """Rows equal in all seven columns (NULL equal to NULL) kept once."""
    return rows.dropDuplicates(FACT_COLUMNS)


def duplicate_fact_groups(rows: DataFrame) -> DataFrame:
    """Groups of identical fact rows with more than one member, with their size."""
    return (rows.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1))


def keep_lowest_ids(facts: DataFrame) -> DataFrame:
    """Stored facts with duplicates removed: of rows equal in the seven columns, the lowest id.

    For cleaning a fact table loaded by other means; an aggregate on the
    seven columns (NULL equal to NULL), so a large group costs one row per
    map task.
    """
    return (facts.groupBy(*FACT_COLUMNS).agg(F.min("id").alias("id"))
                 .select("id", *FACT_COLUMNS))


def repeated_facts(facts: DataFrame) -> DataFrame:
    """Stored facts that repeat a row of lower id, with that row's id as ``kept_id``.

    These are the rows to drop.
    """
    kept = keep_lowest_ids(facts).select(F.col("id").alias("kept_id"),
                                         *[F.col(c).alias(f"_k_{c}") for c in FACT_COLUMNS])
    same = _and_all([F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in FACT_COLUMNS])
    return (facts.join(kept, same & (F.col("id") > F.col("kept_id")))
                 .select("id", "kept_id", *FACT_COLUMNS))


def _and_all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def not_yet_stored(new_rows: DataFrame, stored: DataFrame,
                   columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """Rows of ``new_rows`` not equal in ``columns`` (NULL equal to NULL) to a stored row.

    Null-safe equality still plans as an equi-join (sort-merge or hash), not a
    nested loop.
    """
    return _join_equal(new_rows, stored, columns, "left_anti")


def still_built(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored facts that are equal in the seven columns to a row of ``current``."""
    return _join_equal(stored, current, FACT_COLUMNS, "left_semi")


def _join_equal(rows: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    right = others.select(*[F.col(c).alias(f"_s_{c}") for c in columns])
    cond = _and_all([F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in columns])
    return rows.join(right, cond, how)


def company_dimension(tax: DataFrame) -> DataFrame:
    """One row per company code in the staged tax data.

    Name and county come together from the company's smallest row by
    (tax_year, tax_quarter, company_name, county), text by code point and NULLs
    last, so loading in time order gives the same result as one full load.
    The minimum of a struct is a partial aggregate: each map task keeps one
    row per company before the shuffle.
    """
    first = F.min(F.struct(
        F.col("tax_year"),
        F.col("tax_quarter").isNull(), F.col("tax_quarter"),
        F.col("company_name").isNull(), F.col("company_name"),
        F.col("county").isNull(), F.col("county"),
    )).alias("first")
    return (tax.groupBy("reg_code").agg(first)
               .select("reg_code",
                       F.col("first.company_name").alias("company_name"),
                       F.col("first.county").alias("county")))


def activity_dimension(activity: DataFrame) -> DataFrame:
    """Each distinct activity code with its NACE class (first four characters)."""
    return (activity.select("activity_code").distinct()
                    .select("activity_code", V.nace_code("activity_code").alias("nace_code")))


def key_violations(activity: DataFrame, header: DataFrame, tax: DataFrame) -> DataFrame:
    """NULL or conflicting values in the keys the model relies on.

    key_name 'tax.reg_code' and 'activity.activity_code' report NULL keys;
    'header.report_id' reports a NULL report id or one with two or more
    different header rows.  rows counts the staged rows involved.
    """
    tax_nulls = (tax.filter(F.col("reg_code").isNull())
                 .groupBy(F.lit("tax.reg_code").alias("key_name"),
                          F.lit(None).cast("string").alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    act_nulls = (activity.filter(F.col("activity_code").isNull())
                 .groupBy(F.lit("activity.activity_code").alias("key_name"),
                          F.lit(None).cast("string").alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    per_report = (header.groupBy("report_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct(F.struct("reg_code", "report_year", "period_end"))
                        .alias("versions")))
    header_bad = (per_report.filter(F.col("report_id").isNull() | (F.col("versions") > 1))
                  .select(F.lit("header.report_id").alias("key_name"),
                          F.col("report_id").alias("key_value"), "rows"))
    return tax_nulls.unionByName(act_nulls).unionByName(header_bad)


def require_unique_key(df: DataFrame, key: list[str], table: str) -> None:
    """Raise KeyViolation when a key column is NULL or a key value repeats.

    One aggregate job; only the violation count reaches the driver.
    """
    null_key = _or_all([F.col(k).isNull() for k in key])
    stats = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.sum(F.when(null_key, F.col("n")).otherwise(0)).alias("nulls"),
                    F.sum(F.when(~null_key & (F.col("n") > 1), 1).otherwise(0)).alias("repeats"))
               .first())
    nulls, repeats = (stats["nulls"] or 0), (stats["repeats"] or 0)
    if nulls or repeats:
        raise KeyViolation(
            f"{table}: key {key} has {nulls} NULL row(s) and {repeats} repeated value(s)")


def _or_all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def with_sequential_ids(df: DataFrame, start_after: int = 0, id_col: str = "id") -> DataFrame:
    """Attach ids start_after+1 .. start_after+n, distinct, without a one-partition sort.

    ``df`` must have a stable partitioning and row order, e.g. be read back
    from a written table or a reliable checkpoint, because the ids are derived
    in two passes: per-partition row counts, then each row's position inside
    its partition plus the running total of earlier partitions.  The count
    table has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data.
    """
    positioned = (df.withColumn("_pid", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()))
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0))
                            .alias("_offset"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position inside the partition in the lower 33.
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (positioned.join(F.broadcast(offsets), "_pid")
                      .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + position + 1)
                                  .cast("long"))
                      .drop("_pid", "_mid", "_offset"))
