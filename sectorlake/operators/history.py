"""History operators: name history, change capture between deliveries, timeliness.

Deliveries of a file are few (a handful per file), so every window here runs
over one row per delivery; the line-level work is joins and aggregates keyed
by file, delivery and business key, which spread evenly even when one file
holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlake.functions import values as V
from sectorlake.operators.model import company_dimension


def company_name_history(tax: DataFrame) -> DataFrame:
    """Every distinct name per company with its first and last quarter and quarter count."""
    period = F.struct(F.col("tax_year").alias("y"), F.col("tax_quarter").alias("q"))
    return (tax.groupBy("reg_code", "company_name")
               .agg(F.min(period).alias("first"), F.max(period).alias("last"),
                    F.count_distinct("tax_year", "tax_quarter").alias("quarters"))
               .select("reg_code", "company_name",
                       F.col("first.y").alias("first_year"), F.col("first.q").alias("first_quarter"),
                       F.col("last.y").alias("last_year"), F.col("last.q").alias("last_quarter"),
                       "quarters"))


def dim_company_stale_names(tax: DataFrame, dim_company: DataFrame | None = None) -> DataFrame:
    """Companies whose dimension name differs from the name of their latest tax row.

    The latest row is the largest by (tax_year, tax_quarter, company_name), with
    NULL names ordered first.
    """
    dim = dim_company if dim_company is not None else company_dimension(tax)
    latest = (tax.groupBy("reg_code")
                 .agg(F.max(F.struct("tax_year", "tax_quarter",
                                     F.col("company_name").isNotNull().alias("has_name"),
                                     "company_name")).alias("l"))
                 .select("reg_code", F.col("l.company_name").alias("latest_name"),
                         F.col("l.tax_year").alias("latest_year"),
                         F.col("l.tax_quarter").alias("latest_quarter")))
    return (dim.select("reg_code", F.col("company_name").alias("dim_name"))
               .join(latest, "reg_code")
               .filter(~F.col("dim_name").eqNullSafe(F.col("latest_name")))
               .select("reg_code", "dim_name", "latest_name", "latest_year", "latest_quarter"))


def numbered_deliveries(lines: DataFrame) -> DataFrame:
    """(source_file, loaded_at, delivery_no): deliveries numbered per file from 1."""
    d = lines.select("source_file", "loaded_at").distinct()
    w = Window.partitionBy("source_file").orderBy("loaded_at")
    return d.withColumn("delivery_no", F.row_number().over(w))


def delivery_changes(lines: DataFrame, keys: list[tuple[str, Column]], value: Column,
                     value_name: str) -> DataFrame:
    """Change capture between successive deliveries of each file.

    Within a delivery, copies of a line (equal line_no) count once and the
    value of a key is the sum over its lines (NULL if all NULL).  Each
    delivery is compared with the one before it; one row per key that was
    added, removed or changed (NULL differs from any value).
    Output: source_file, loaded_at (of the newer delivery), the keys, change,
    old_<value_name>, new_<value_name>.
    """
    key_names = [name for name, _ in keys]
    lines_once = lines.dropDuplicates(["source_file", "loaded_at", "line_no"])
    per_key = (lines_once.select("source_file", "loaded_at",
                                 *[expr.alias(name) for name, expr in keys],
                                 value.alias("_v"))
               .groupBy("source_file", "loaded_at", *key_names)
               .agg(F.sum("_v").alias("_v")))
    numbered = per_key.join(F.broadcast(numbered_deliveries(lines)), ["source_file", "loaded_at"])
    new = numbered.select("source_file", "delivery_no", *key_names,
                          F.col("_v").alias("new_v"), F.lit(True).alias("in_new"))
    old = numbered.select(F.col("source_file").alias("o_file"),
                          (F.col("delivery_no") + 1).alias("o_no"),
                          *[F.col(k).alias(f"o_{k}") for k in key_names],
                          F.col("_v").alias("old_v"), F.lit(True).alias("in_old"))
    cond = ((F.col("source_file") == F.col("o_file")) & (F.col("delivery_no") == F.col("o_no")))
    for k in key_names:
        cond = cond & F.col(k).eqNullSafe(F.col(f"o_{k}"))
    both = new.join(old, cond, "full")
    file_col = F.coalesce("source_file", "o_file")
    no_col = F.coalesce("delivery_no", "o_no")
    change = (F.when(F.col("in_old").isNull(), "added")
               .when(F.col("in_new").isNull(), "removed")
               .when(~F.col("new_v").eqNullSafe(F.col("old_v")), "changed"))
    diff = (both.select(file_col.alias("source_file"), no_col.alias("delivery_no"),
                        *[F.when(F.col("in_new"), F.col(k)).otherwise(F.col(f"o_{k}")).alias(k)
                          for k in key_names],
                        change.alias("change"),
                        F.col("old_v").alias(f"old_{value_name}"),
                        F.col("new_v").alias(f"new_{value_name}"))
                .filter(F.col("change").isNotNull() & (F.col("delivery_no") > 1)))
    # Keys of a file's last delivery shifted one position on would compare with
    # a delivery that does not exist; the inner join to the deliveries drops them.
    return (diff.join(numbered_deliveries(lines), ["source_file", "delivery_no"])
                .select("source_file", "loaded_at", *key_names, "change",
                        f"old_{value_name}", f"new_{value_name}"))


def tax_restatements(tax_lines: DataFrame) -> DataFrame:
    """Companies added, removed or with changed turnover between tax file deliveries."""
    return delivery_changes(tax_lines, [("reg_code", F.col("registrikood"))],
                            V.parse_amount("kaive"), "turnover")


def register_restatements(activity_lines: DataFrame) -> DataFrame:
    """Report activities added, removed or restated between register file deliveries."""
    return delivery_changes(activity_lines,
                            [("report_id", F.col("report_id")),
                             ("activity_code", F.col("emtak"))],
                            V.parse_amount("jaotatud_myygitulu"), "revenue")


def utc_date(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def late_tax_deliveries(tax_lines: DataFrame, allowed_days: int = 10) -> DataFrame:
    """Days from quarter end to each tax file delivery; late first deliveries flagged."""
    per_delivery = (tax_lines.groupBy("source_file", "loaded_at")
                             .agg(F.count_distinct("line_no").alias("rows")))
    w = Window.partitionBy("source_file").orderBy("loaded_at")
    q_end = V.quarter_end(V.try_int(V.tax_file_year("source_file")),
                          V.quarter_label("source_file"))
    return (per_delivery
            .withColumn("delivery_no", F.row_number().over(w).cast("int"))
            .withColumn("quarter_end", q_end)
            .withColumn("days_after",
                        F.datediff(utc_date("loaded_at"), F.col("quarter_end")).cast("int"))
            .withColumn("late", (F.col("delivery_no") == 1)
                        & (F.col("days_after") > F.lit(allowed_days)))
            .select("source_file", "loaded_at", "quarter_end", "delivery_no", "days_after",
                    "late", "rows"))
