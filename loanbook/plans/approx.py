"""Approximate statistics for very large portfolios.

These trade a bounded, documented error for a single pass with small,
mergeable sketches: Greenwald-Khanna quantile summaries
(``percentile_approx``) and HyperLogLog++ (``approx_count_distinct``). Neither
needs a sort or a shuffle of the data itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.rounding import exact_mean
from loanbook.schemas import FEEDS
from loanbook.sources.feeds import Feeds

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def days_late_quantiles(installments: DataFrame, probabilities=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the non-null payment days; each returned value is a
    data value whose rank is within ``n / accuracy`` of the requested one."""
    agg = installments.agg(
        F.percentile_approx("days_late", list(probabilities), accuracy).alias("q")
    )
    return agg.select(F.posexplode("q").alias("i", "days_late")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("days_late").cast("int"),
    )


def distinct_borrowers(feeds: Feeds, relative_sd: float = 0.005) -> DataFrame:
    """Approximate distinct non-null SK_ID_CURR per raw feed (HyperLogLog++ with the
    given relative standard deviation)."""
    frames = [
        feeds.get(name).agg(F.approx_count_distinct("SK_ID_CURR", relative_sd).alias("approx_distinct"))
        .select(F.lit(name).alias("feed"), F.col("approx_distinct").cast("bigint"))
        for name in FEEDS
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def risk_segmentation_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Income quartiles from approximate cut points: equal incomes always share a
    quartile, and every measure is exact over the rows so assigned.

    The three cut points come from one quantile sketch (two values would be
    enough to collect, but the sketch itself is a single aggregate); the rows are
    then bucketed with plain comparisons and aggregated with map-side combining.
    """
    cuts = fact.agg(
        F.percentile_approx("income", [0.25, 0.5, 0.75], accuracy).alias("c")
    ).first().c
    if cuts is None:
        return fact.sparkSession.createDataFrame(
            [], "income_quartile int, cut_low decimal(15,2), cut_high decimal(15,2), "
                "total_applications bigint, default_rate double, avg_credit_exposure double, "
                "avg_overdue_amount double, avg_previous_loans double",
        )
    c1, c2, c3 = cuts
    income = F.col("income")
    quartile = (
        F.when(income <= F.lit(c1), 1).when(income <= F.lit(c2), 2).when(income <= F.lit(c3), 3).otherwise(4)
    )
    agg = fact.withColumn("income_quartile", quartile).groupBy("income_quartile").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.sum("target").alias("_d"), F.count("target").alias("_n"),
        F.sum("total_credit_amount").alias("_c"), F.count("total_credit_amount").alias("_nc"),
        F.sum("total_overdue_amount").alias("_o"), F.count("total_overdue_amount").alias("_no"),
        F.sum("previous_loan_count").alias("_p"), F.count("previous_loan_count").alias("_np"),
    )
    bounds = [None, c1, c2, c3, None]
    low = F.element_at(F.array(*[F.lit(b).cast("decimal(15,2)") for b in bounds]), F.col("income_quartile"))
    high = F.element_at(F.array(*[F.lit(b).cast("decimal(15,2)") for b in bounds]), F.col("income_quartile") + 1)
    return agg.select(
        F.col("income_quartile").cast("int"), low.alias("cut_low"), high.alias("cut_high"),
        F.col("total_applications").cast("bigint"),
        exact_mean(F.col("_d"), F.col("_n")).alias("default_rate"),
        exact_mean(F.col("_c"), F.col("_nc")).alias("avg_credit_exposure"),
        exact_mean(F.col("_o"), F.col("_no")).alias("avg_overdue_amount"),
        exact_mean(F.col("_p"), F.col("_np")).alias("avg_previous_loans"),
    ).orderBy("income_quartile")
