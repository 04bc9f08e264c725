"""What the whole portfolio may lose to defaults in ordinary and in bad times."""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest loans are drawn one by one. All others are smaller than each of these, so their sum
# may be drawn from a normal distribution.
SINGLE_LOANS = 1000
SCENARIOS = 40_000
LEVELS = (0.5, 0.9, 0.99)


def _uniform(*seed) -> Column:
    """A number between 0 and 1 drawn from the seeds, the same when a lost task runs again."""
    return (F.shiftrightunsigned(F.xxhash64(*seed), 11) + 0.5) * 2.0 ** -53


def _given_economy(correlation: float, scenarios: int):
    """Default probability of a loan in one scenario: every scenario stands for an equally likely
    state of the economy, from the best (0) to the worst."""

    def probabilities(p: pd.Series, scenario: pd.Series) -> pd.Series:
        normal = NormalDist()
        threshold = lru_cache(None)(normal.inv_cdf)
        shared, own = correlation ** 0.5, (1 - correlation) ** 0.5
        return pd.Series([
            q if q in (0.0, 1.0) else normal.cdf((threshold(q) + shared * normal.inv_cdf((s + 0.5) / scenarios)) / own)
            for q, s in zip(p, scenario)], dtype="float64")

    return F.pandas_udf(probabilities, "double")


def portfolio_loss_quantiles(fact: DataFrame, correlation: float = 0.15, levels: tuple[float, ...] = LEVELS,
                             scenarios: int = SCENARIOS) -> DataFrame:
    """The expected loss, and per level the loss that is exceeded with at most the remaining probability.

    An application loses its whole amount with the default rate of its education. Defaults come
    together: they depend on a shared state of the economy by ``correlation`` and are independent
    given that state. The portfolio is reduced to sums per default rate and at most
    ``SINGLE_LOANS`` large loans before any scenario is drawn, so the scenarios cost the same for
    any number of applications. Without applications all losses are 0."""
    rates = fact.groupBy(F.col("education").alias("of")).agg(F.avg(F.coalesce((F.col("target") == 1).cast("int"), F.lit(0))).alias("p"))
    loans = fact.join(rates, fact.education.eqNullSafe(rates["of"])).select(
        "application_id", "p", F.coalesce(F.col("loan_amount").cast("double"), F.lit(0.0)).alias("amount"))
    uncertain = loans.where("p > 0 and p < 1").orderBy(F.desc("amount")).limit(SINGLE_LOANS)
    n, smallest = uncertain.agg(F.count(F.lit(1)), F.min("amount")).first()
    single = (F.col("p") > 0) & (F.col("p") < 1) & (F.lit(n < SINGLE_LOANS) | (F.col("amount") > F.lit(smallest or 0.0)))
    rest = F.when(~single, F.col("amount"))
    groups = loans.groupBy("p").agg(
        F.sum("amount").alias("amount"), F.coalesce(F.sum(rest), F.lit(0.0)).alias("rest"),
        F.coalesce(F.sum(rest * rest), F.lit(0.0)).alias("rest_squares"),
        F.collect_list(F.when(single, F.struct("application_id", "amount"))).alias("singles")).checkpoint()

    drawn = groups.select("p", F.explode(F.sequence(F.lit(0), F.lit(scenarios - 1))).alias("scenario")) \
        .repartition("scenario").withColumn("now", _given_economy(correlation, scenarios)("p", "scenario")).join(groups, "p")
    lost_singles = F.aggregate("singles", F.lit(0.0), lambda lost, loan: lost + F.when(
        _uniform(loan["application_id"], F.col("scenario")) < F.col("now"), loan["amount"]).otherwise(0.0))
    by_scenario = drawn.groupBy("scenario").agg(
        F.sum(lost_singles).alias("singles"), F.sum(F.col("now") * F.col("rest")).alias("mean"),
        F.sum(F.col("now") * (1 - F.col("now")) * F.col("rest_squares")).alias("variance"), F.sum("rest").alias("rest"))
    normal = F.sqrt(-2 * F.log(_uniform("scenario", F.lit("a")))) * F.cos(2 * F.pi() * _uniform("scenario", F.lit("b")))
    lost_rest = F.least("rest", F.greatest(F.lit(0.0), F.col("mean") + F.sqrt("variance") * normal))
    losses = by_scenario.select((F.col("singles") + lost_rest).alias("loss"))
    quantiles = losses.agg(*[F.expr(f"percentile_disc({level}) within group (order by loss)").alias(f"q{i}") for i, level in enumerate(levels)])
    expected = groups.agg(F.coalesce(F.sum(F.col("p") * F.col("amount")), F.lit(0.0)).alias("expected_loss"))
    per_level = F.array(*[F.struct(F.lit(float(level)).alias("level"), F.coalesce(f"q{i}", F.lit(0.0)).alias("loss_quantile"))
                          for i, level in enumerate(levels)])
    return quantiles.select(F.explode(per_level).alias("l")).join(expected).select("l.level", "expected_loss", "l.loss_quantile")
