"""Business reports on the star schema.

The three core questions: how a sector's revenue moves by year
(``sector_trend``), which companies lead a year or a sector
(``top_companies``), and how a company's tax-declared turnover compares with
its reported revenue (``conversion_coefficient``), plus the variants and
breakdowns a sector analyst asks next.

All reports take DataFrames (facts, dimensions, staged rows) and return
DataFrames; they are plain aggregates, joins and windows.  Rankings per group
use ``row_number() <= k``, which Spark runs as a partial top-k before the
shuffle and a final one after it, so even a group holding a third of all rows
sends only k rows per map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorlake.functions import values as V

DEFAULT_SECTOR = "47191"
DEFAULT_TREND_YEARS = (2019, 2020, 2021, 2022, 2023)
DEFAULT_COEFFICIENT_YEARS = (2022, 2023)


def sector_trend(facts: DataFrame, activity_code: str | None = None,
                 years: Iterable[int] | None = None) -> DataFrame:
    """Revenue per (activity_code, report_year), ordered by both, NULLs last."""
    rows = facts
    if activity_code is not None:
        rows = rows.filter(F.col("activity_code") == F.lit(activity_code))
    if years is not None:
        rows = rows.filter(F.col("report_year").isin(list(years)))
    return (rows.groupBy("activity_code", "report_year")
                .agg(F.sum("revenue").alias("revenue"))
                .orderBy(F.asc_nulls_last("activity_code"), F.asc_nulls_last("report_year")))


def _rank_top(rows: DataFrame, order: list, k: int) -> DataFrame:
    """Global top-k: each partition keeps k rows, then one small merge."""
    top = rows.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_companies(facts: DataFrame, dim_company: DataFrame, year: int = 2023,
                  activity_code: str | None = None, k: int = 10) -> DataFrame:
    """The k largest fact rows by revenue in a year (optionally one sector), with names.

    Rows of companies missing from the dimension drop out; a company can
    appear once per activity.
    """
    rows = facts.filter(F.col("report_year") == F.lit(year))
    order = [F.desc_nulls_last("revenue"), F.asc("reg_code"), F.asc("report_id")]
    if activity_code is not None:
        rows = rows.filter(F.col("activity_code") == F.lit(activity_code))
    else:
        order.append(F.asc("activity_code"))
    named = rows.join(dim_company.select("reg_code", "company_name"), "reg_code")
    return (_rank_top(named, order, k)
            .select("rank", "reg_code", "company_name", "revenue", "report_year")
            .orderBy("rank"))


def top_companies_per_sector_year(facts: DataFrame, dim_company: DataFrame,
                                  k: int = 10) -> DataFrame:
    """Top k fact rows by revenue for every (activity_code, report_year)."""
    named = facts.join(dim_company.select("reg_code", "company_name"), "reg_code")
    w = (Window.partitionBy("activity_code", "report_year")
         .orderBy(F.desc_nulls_last("revenue"), F.asc("reg_code"), F.asc("report_id")))
    return (named.withColumn("rank", F.row_number().over(w).cast("int"))
                 .filter(F.col("rank") <= k)
                 .select("activity_code", "report_year", "rank", "reg_code",
                         "company_name", "revenue"))


def _company_years(facts: DataFrame) -> DataFrame:
    """One row per (reg_code, report_year): revenue sum and the year's tax total.

    Every fact row of a company-year carries the same tax total, so the
    maximum picks it once.
    """
    return (facts.groupBy("reg_code", "report_year")
                 .agg(F.sum("revenue").alias("revenue"),
                      F.max("tax_turnover").alias("tax")))


def conversion_coefficient(facts: DataFrame, dim_company: DataFrame, reg_code: str | Column,
                           years: Iterable[int] = DEFAULT_COEFFICIENT_YEARS,
                           once_per_year: bool = False) -> DataFrame:
    """Tax-declared turnover over reported revenue for one company across years.

    As written (``once_per_year=False``) the yearly tax total is summed once
    per activity row, as it stands on each; ``once_per_year=True`` first
    reduces to one (revenue, tax) pair per year.
    """
    code = reg_code if isinstance(reg_code, Column) else F.lit(reg_code)
    rows = facts.filter((F.col("reg_code") == code) & F.col("report_year").isin(list(years)))
    if once_per_year:
        rows = _company_years(rows).withColumnRenamed("tax", "tax_turnover")
    named = rows.join(dim_company.select("reg_code", "company_name"), "reg_code")
    return (named.groupBy("company_name", "reg_code")
                 .agg(V.ratio(F.sum("tax_turnover"), F.sum("revenue")).alias("coefficient"))
                 .orderBy("company_name", "reg_code"))


def conversion_coefficient_per_year(facts: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Yearly coefficient per company: the year's tax total over its revenue."""
    per_year = _company_years(facts)
    return (per_year.join(dim_company.select("reg_code", "company_name"), "reg_code")
                    .select("reg_code", "report_year", "company_name", "revenue", "tax",
                            V.ratio("tax", "revenue").alias("coefficient")))


def conversion_coefficients_all(facts: DataFrame, dim_company: DataFrame,
                                years: Iterable[int] = DEFAULT_COEFFICIENT_YEARS) -> DataFrame:
    """Precalculated coefficients for every company, each year's tax counted once."""
    per_year = _company_years(facts.filter(F.col("report_year").isin(list(years))))
    return (per_year.join(dim_company.select("reg_code", "company_name"), "reg_code")
                    .groupBy("reg_code", "company_name")
                    .agg(F.sum("revenue").alias("revenue"), F.sum("tax").alias("tax"))
                    .select("company_name", "reg_code", "revenue", "tax",
                            V.ratio("tax", "revenue").alias("coefficient")))


def revenue_estimate_from_tax(coefficients: DataFrame, annual_tax: DataFrame,
                              year: int = 2024) -> DataFrame:
    """A year's revenue per company estimated as tax turnover / coefficient."""
    tax = (annual_tax.filter(F.col("tax_year") == F.lit(year))
                     .select("reg_code", "tax_year", F.col("turnover").alias("tax_turnover")))
    return (tax.join(coefficients.select("reg_code", "coefficient"), "reg_code")
               .select("reg_code", "tax_year", "tax_turnover", "coefficient",
                       V.ratio("tax_turnover", "coefficient").alias("estimated_revenue")))


def sector_quarterly_estimate(facts: DataFrame, coefficients: DataFrame, tax: DataFrame,
                              base_years: Iterable[int] = DEFAULT_COEFFICIENT_YEARS) -> DataFrame:
    """Revenue per activity in the quarters after the base years, from tax turnover.

    A company's quarterly turnover, over its coefficient, is shared out to its activities
    as its revenue of the base years was.
    """
    years = list(base_years)
    known = (coefficients.filter(F.col("coefficient") > 0)
             .select("reg_code", "coefficient", F.col("revenue").cast("double").alias("whole")))
    shares = (facts.filter(F.col("report_year").isin(years)).groupBy("reg_code", "activity_code")
              .agg(F.sum("revenue").cast("double").alias("part")).filter(F.col("part").isNotNull())
              .join(known, "reg_code")
              .select("reg_code", "activity_code",
                      (F.col("part") / F.col("whole") / F.col("coefficient")).alias("factor")))
    quarters = (tax.filter(F.col("tax_year") > max(years)).groupBy("reg_code", "tax_year", "tax_quarter")
                .agg(F.sum("turnover").cast("double").alias("turnover"))
                .filter(F.col("turnover").isNotNull()))
    return (quarters.join(shares, "reg_code").groupBy("activity_code", "tax_year", "tax_quarter")
            .agg(F.sum(F.col("turnover") * F.col("factor")).alias("estimated_revenue"),
                 F.count(F.lit(1)).alias("companies")))


def nace_trend(facts: DataFrame) -> DataFrame:
    """Revenue per NACE class and report year, with the number of activity codes."""
    return (facts.withColumn("nace_code", V.nace_code("activity_code"))
                 .groupBy("nace_code", "report_year")
                 .agg(F.sum("revenue").alias("revenue"),
                      F.count_distinct("activity_code").alias("activity_codes")))


def county_sector_revenue(facts: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Revenue per (county, NACE class, report year) and the companies behind it."""
    return (facts.join(dim_company.select("reg_code", "county"), "reg_code")
                 .withColumn("nace_code", V.nace_code("activity_code"))
                 .groupBy("county", "nace_code", "report_year")
                 .agg(F.sum("revenue").alias("revenue"),
                      F.count_distinct("reg_code").alias("companies")))


def county_tax_turnover(tax: DataFrame) -> DataFrame:
    """Tax turnover per (county as written, tax_year, tax_quarter), with counts."""
    return (tax.groupBy("county", "tax_year", "tax_quarter")
               .agg(F.sum("turnover").alias("turnover"),
                    F.count_distinct("reg_code").alias("companies"),
                    F.count(F.lit(1)).alias("rows")))


def sector_yoy_growth(trend: DataFrame) -> DataFrame:
    """Growth of each code's revenue over the directly preceding year."""
    previous = trend.select("activity_code",
                            (F.col("report_year") + 1).alias("report_year"),
                            F.col("revenue").alias("previous_revenue"))
    cur = trend.select("activity_code", "report_year", "revenue")
    joined = cur.join(previous, ["activity_code", "report_year"])
    return joined.select("activity_code", "report_year", "revenue", "previous_revenue",
                         (V.ratio("revenue", "previous_revenue") - 1).alias("growth"))


def main_codes(activity: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """Each report's main activity: its single distinct code flagged 'jah'."""
    return (activity.filter(F.col("main_activity") == F.lit("jah"))
                    .groupBy("report_id")
                    .agg(F.count_distinct("activity_code").alias("_codes"),
                         F.min("activity_code").alias("main_code"))
                    .filter(F.col("_codes") == 1)
                    .select("report_id", "main_code"))


def main_activity_vs_allocated(facts: DataFrame, activity: DataFrame) -> DataFrame:
    """Sector totals as allocated vs. crediting whole reports to their main code."""
    allocated = (facts.groupBy("activity_code", "report_year")
                      .agg(F.sum("revenue").alias("allocated")))
    main_only = (facts.join(main_codes(activity), "report_id")
                      .groupBy(F.col("main_code").alias("activity_code"), "report_year")
                      .agg(F.sum("revenue").alias("main_only")))
    return allocated.join(main_only, ["activity_code", "report_year"], "full")


def companies_without_tax_data(facts: DataFrame, tax: DataFrame) -> DataFrame:
    """Companies with facts but no staged tax row in any year."""
    return (facts.join(tax.select("reg_code"), "reg_code", "left_anti")
                 .groupBy("reg_code")
                 .agg(F.count_distinct("report_id").alias("reports"),
                      F.count_distinct("report_year").alias("years"),
                      F.sum("revenue").alias("revenue")))


def company_year_profile(facts: DataFrame, activity: DataFrame,
                         header: DataFrame) -> DataFrame:
    """Per company and report year: activities, revenue, tax total and main code.

    The main code comes from the 'jah' rows of all the company's reports of
    that year, when they name exactly one distinct code.
    """
    profile = (facts.groupBy("reg_code", "report_year")
                    .agg(F.count_distinct("activity_code").alias("activities"),
                         F.sum("revenue").alias("revenue"),
                         F.max("tax_turnover").alias("tax_turnover")))
    flagged = (activity.filter(F.col("main_activity") == F.lit("jah"))
                       .select("report_id", "activity_code")
                       .join(header.select("report_id", "reg_code", "report_year"), "report_id")
                       .groupBy("reg_code", "report_year")
                       .agg(F.count_distinct("activity_code").alias("_codes"),
                            F.min("activity_code").alias("_code"))
                       .select("reg_code", "report_year",
                               F.when(F.col("_codes") == 1, F.col("_code")).alias("main_code")))
    return (profile.join(flagged, ["reg_code", "report_year"], "left")
                   .select("reg_code", "report_year", "activities", "revenue",
                           "tax_turnover", "main_code"))


def sector_share_of_economy(facts: DataFrame) -> DataFrame:
    """Each NACE class's revenue, share of the year's total revenue, and rank in the year.

    The window runs over the per-class totals (classes times years rows), not
    over the facts.
    """
    per_class = (facts.withColumn("nace_code", V.nace_code("activity_code"))
                      .groupBy("nace_code", "report_year")
                      .agg(F.sum("revenue").alias("revenue")))
    year = Window.partitionBy("report_year")
    ranked = year.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("nace_code"))
    return per_class.select(
        "nace_code", "report_year", "revenue",
        V.ratio("revenue", F.sum("revenue").over(year)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


def competing_companies(facts: DataFrame) -> DataFrame:
    """Companies with revenue above zero in an activity and year, and whether they entered it then.

    A company enters where it did not compete in the same activity in the year before.
    """
    of_company = Window.partitionBy("activity_code", "reg_code").orderBy("report_year")
    before = F.lag("report_year").over(of_company)
    return (facts.groupBy("activity_code", "report_year", "reg_code").agg(F.sum("revenue").alias("revenue"))
                 .filter(F.col("revenue") > 0)
                 .withColumn("is_new", ~F.coalesce(before == F.col("report_year") - 1, F.lit(False))))


def sector_competition(competing: DataFrame, largest: int = 10) -> DataFrame:
    """Number, concentration and turnover of the companies in each activity and year.

    ``competing`` comes from ``competing_companies`` and is read twice.  The companies that
    left are those of the year before that did not stay, so no second look at them is
    needed.  Entries and exits are NULL where nothing is known of the year before.
    """
    key = ["activity_code", "report_year"]
    by_size = Window.partitionBy(*key).orderBy(F.desc("revenue"))
    top = (competing.withColumn("place", F.row_number().over(by_size)).filter(F.col("place") <= largest)
           .groupBy(*key).agg(F.sum("revenue").alias("top"))
           .select(F.col("activity_code").alias("top_code"), F.col("report_year").alias("top_year"), "top"))
    share = F.col("revenue").cast("double")
    markets = competing.groupBy(*key).agg(
        F.count(F.lit(1)).alias("companies"), F.sum("revenue").alias("revenue"), F.sum(share * share).alias("squares"),
        F.count_if("is_new").alias("entered"))
    # From here on there is one row per activity and year.
    known = markets.select((F.col("report_year") + 1).alias("report_year"), F.lit(True).alias("known")).distinct()
    years = Window.partitionBy("activity_code").orderBy("report_year")
    earlier = F.when(F.lag("report_year").over(years) == F.col("report_year") - 1, F.lag("companies").over(years))
    whole = F.col("revenue").cast("double")
    return (markets.withColumn("earlier", F.coalesce(earlier, F.lit(0)))
            .join(top, F.col("activity_code").eqNullSafe(F.col("top_code")) & (F.col("report_year") == F.col("top_year")))
            .join(known, "report_year", "left")
            .select("activity_code", "report_year", "companies", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
                    V.ratio("top", "revenue").alias("top10_share"), (F.col("squares") / (whole * whole)).alias("concentration"),
                    F.when(F.col("known"), F.col("entered")).alias("entered"),
                    F.when(F.col("known"), F.col("earlier") + F.col("entered") - F.col("companies")).alias("left_market")))


def coefficient_stability(facts: DataFrame, dim_company: DataFrame,
                          years: Iterable[int] = DEFAULT_TREND_YEARS) -> DataFrame:
    """Spread of each company's yearly conversion coefficient over ``years``.

    A precalculated coefficient is only a fair revenue estimator for companies
    whose yearly coefficient is stable; years with no coefficient are skipped.
    """
    yearly = conversion_coefficient_per_year(
        facts.filter(F.col("report_year").isin(list(years))), dim_company)
    known = yearly.filter(F.col("coefficient").isNotNull())
    return (known.groupBy("reg_code", "company_name")
                 .agg(F.count(F.lit(1)).alias("years"),
                      F.min("coefficient").alias("min_coefficient"),
                      F.max("coefficient").alias("max_coefficient"),
                      F.avg("coefficient").alias("mean_coefficient"))
                 .withColumn("spread", F.col("max_coefficient") - F.col("min_coefficient")))
