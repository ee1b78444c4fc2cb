"""Schemas of the six warehouse tables, in declared column order.

Money is ``decimal(18,2)``: sums are exact and do not depend on how the data is
partitioned.  Codes (company, activity, report) stay text from the first read,
so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTIVITY_REVENUE = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("activity_code", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("main_activity", T.StringType()),
])

REPORT_HEADER = T.StructType([
    T.StructField("report_id", T.StringType()),
    T.StructField("reg_code", T.StringType()),
    T.StructField("report_year", T.IntegerType()),
    T.StructField("period_end", T.DateType()),
])

TAX_TURNOVER = T.StructType([
    T.StructField("reg_code", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("turnover", T.DecimalType(18, 2)),
    T.StructField("county", T.StringType()),
    T.StructField("tax_year", T.IntegerType()),
    T.StructField("tax_quarter", T.StringType()),
])

DIM_COMPANY = T.StructType([
    T.StructField("reg_code", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("county", T.StringType()),
])

DIM_ACTIVITY = T.StructType([
    T.StructField("activity_code", T.StringType()),
    T.StructField("nace_code", T.StringType()),
])

FACT_TURNOVER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("report_id", T.StringType()),
    T.StructField("activity_code", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("reg_code", T.StringType()),
    T.StructField("report_year", T.IntegerType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("tax_turnover", T.DecimalType(18, 2)),
])

# The seven fact columns that identify a fact row (everything but the id).
FACT_COLUMNS = [f.name for f in FACT_TURNOVER.fields if f.name != "id"]

# Warehouse tables in declared order, with their primary keys.
WAREHOUSE_TABLES = {
    "activity_revenue": ACTIVITY_REVENUE,
    "report_header": REPORT_HEADER,
    "tax_turnover": TAX_TURNOVER,
    "dim_company": DIM_COMPANY,
    "dim_activity": DIM_ACTIVITY,
    "fact_turnover": FACT_TURNOVER,
}

PRIMARY_KEYS = {
    "dim_company": ["reg_code"],
    "dim_activity": ["activity_code"],
    "fact_turnover": ["id"],
}

STAGING_TABLES = ("activity_revenue", "report_header", "tax_turnover")
