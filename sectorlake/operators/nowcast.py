"""Revenue nowcast from tax turnover.

Annual reports arrive about six months after the year; quarterly tax turnover
arrives ten days after each quarter.  The nowcast predicts a company's revenue
for a year from that year's tax turnover and, when known, the company's
revenue of the year before:

    prediction = w * previous_revenue + (1 - w) * R * tax_turnover
    prediction = R * tax_turnover                 (no previous revenue)

R is the ratio of summed revenue to summed tax turnover over the training
company-years (those before the target year with both known), and w is the
weight in [0, 1] with the smallest summed absolute error on the training
company-years that have a previous revenue.  Fitting is two aggregates whose
results (one ratio, one error per candidate weight) are the only values that
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT_STEPS = 20


def company_years(facts: DataFrame) -> DataFrame:
    """(reg_code, report_year, label = revenue sum, tax = yearly tax, prev_label)."""
    cy = (facts.groupBy("reg_code", "report_year")
               .agg(F.sum("revenue").cast("double").alias("label"),
                    F.max("tax_turnover").cast("double").alias("tax")))
    prev = cy.select("reg_code", (F.col("report_year") + 1).alias("report_year"),
                     F.col("label").alias("prev_label"))
    return cy.join(prev, ["reg_code", "report_year"], "left")


def fit(examples: DataFrame, year: int, steps: int = WEIGHT_STEPS) -> tuple[float, float]:
    """(R, w) fitted on company-years before ``year`` with label and tax known."""
    train = examples.filter((F.col("report_year") < year)
                            & F.col("label").isNotNull() & F.col("tax").isNotNull())
    sums = train.agg(F.sum("label"), F.sum("tax")).first()
    ratio = float(sums[0]) / float(sums[1]) if sums[1] else 1.0
    weights = [i / steps for i in range(steps + 1)]
    with_prev = train.filter(F.col("prev_label").isNotNull())
    errors = with_prev.agg(*[
        F.sum(F.abs(F.col("label") - (F.lit(w) * F.col("prev_label")
                                      + F.lit((1 - w) * ratio) * F.col("tax"))))
        .alias(f"e{i}") for i, w in enumerate(weights)]).first()
    scored = [(errors[i], w) for i, w in enumerate(weights) if errors[i] is not None]
    weight = min(scored)[1] if scored else 0.0
    return ratio, weight


def revenue_nowcast(facts: DataFrame, year: int = 2023) -> DataFrame:
    """Predicted revenue for every company with ``year`` facts and a known tax turnover."""
    examples = company_years(facts)
    ratio, weight = fit(examples, year)
    target = examples.filter((F.col("report_year") == year) & F.col("tax").isNotNull())
    from_tax = F.lit(ratio) * F.col("tax")
    prediction = F.when(F.col("prev_label").isNotNull(),
                        F.lit(weight) * F.col("prev_label") + F.lit(1 - weight) * from_tax
                        ).otherwise(from_tax)
    return target.select("reg_code", prediction.alias("predicted_revenue"))
