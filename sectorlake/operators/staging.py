"""Typed staging of the three extracts.

Staging turns current lines into the typed rows of ``activity_revenue``,
``report_header`` and ``tax_turnover``.  Typing is strict: a value that does not
fit raises inside the write job, which aborts before any output is committed.
``unparseable_values`` lists such values up front so a load can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlake.functions import values as V


def _where(df: DataFrame) -> F.Column:
    return F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string"))


def stage_activity(current: DataFrame, keep_source: bool = False) -> DataFrame:
    """activity_revenue rows from current activity lines.

    Codes stay text (leading zeros kept); lines with equal content but another
    line number stay separate rows, since the source repeats them.
    """
    cols = [F.col("report_id"),
            F.col("emtak").alias("activity_code"),
            V.parse_amount("jaotatud_myygitulu", _where(current)).alias("revenue"),
            F.col("pohitegevusala").alias("main_activity")]
    if keep_source:
        cols = [F.col("source_file"), F.col("loaded_at"), F.col("line_no")] + cols
    return current.select(*cols)


def stage_header(current: DataFrame, keep_source: bool = False) -> DataFrame:
    """report_header rows from current report lines, with explicit date formats."""
    cols = [F.col("report_id"),
            F.col("registrikood").alias("reg_code"),
            V.parse_int("aruandeaast", _where(current), "report year").alias("report_year"),
            V.parse_date("period_end", _where(current)).alias("period_end")]
    if keep_source:
        cols = [F.col("source_file"), F.col("loaded_at"), F.col("line_no")] + cols
    return current.select(*cols)


def stage_tax(current: DataFrame, keep_source: bool = False) -> DataFrame:
    """tax_turnover rows; year and quarter come from the file name."""
    cols = [F.col("registrikood").alias("reg_code"),
            F.col("nimi").alias("company_name"),
            V.parse_amount("kaive", _where(current)).alias("turnover"),
            F.col("maakond").alias("county"),
            V.parse_int(V.tax_file_year("source_file"), F.col("source_file"),
                        "tax year").alias("tax_year"),
            V.quarter_label("source_file").alias("tax_quarter")]
    if keep_source:
        cols = [F.col("source_file"), F.col("loaded_at"), F.col("line_no")] + cols
    return current.select(*cols)


def unparseable_values(activity_current: DataFrame, report_current: DataFrame,
                       tax_current: DataFrame) -> DataFrame:
    """Raw values of current lines that strict typing would reject.

    Columns: table_name, source_file, line_no, column_name, value.  Current
    lines hold one delivery per file and each line once, so (source_file,
    line_no) already identifies a line and no de-duplication is needed.
    """
    def failing(df: DataFrame, table: str, column: str, ok: F.Column) -> DataFrame:
        return (df.filter(~ok)
                  .select(F.lit(table).alias("table_name"), "source_file", "line_no",
                          F.lit(column).alias("column_name"),
                          F.col(column).alias("value")))

    return (failing(activity_current, "activity_lines", "jaotatud_myygitulu",
                    V.is_amount("jaotatud_myygitulu"))
            .unionByName(failing(tax_current, "tax_lines", "kaive", V.is_amount("kaive")))
            .unionByName(failing(report_current, "report_lines", "aruandeaast",
                                 V.is_int("aruandeaast")))
            .unionByName(failing(report_current, "report_lines", "period_end",
                                 V.is_date("period_end"))))
