"""How long loans stay free of late payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.parsing import missing_as_null
from loanbook.plans.reports import instalments_paid


def time_to_first_late_payment(installment_feed: DataFrame, previous_feed: DataFrame) -> DataFrame:
    """The product-limit estimate of the share of loans without a late payment, per loan type
    and day since a loan's first due day.

    An unpaid instalment is late. Loans that were never late leave the estimate after their last
    due day, so loans that are still young count for as long as they were seen. Loans of no
    previous application are left out; of differing types of one loan the smallest text counts.
    Instalments are reduced to one row per loan and then to one per type and day before anything
    is ordered, so neither a very long loan nor a common type fills a task."""
    late = F.col("paid").isNull() | (F.col("paid") > F.col("due"))
    loans = instalments_paid(installment_feed).groupBy("loan").agg(
        F.min("due").alias("start"), F.max("due").alias("end"), F.min(F.when(late, F.col("due"))).alias("late"))
    types = previous_feed.groupBy(F.col("SK_ID_PREV").alias("loan")).agg(
        F.coalesce(F.min(missing_as_null("NAME_CONTRACT_TYPE")), F.lit("UNKNOWN")).alias("loan_type"))
    days = loans.join(types, "loan").groupBy(
        "loan_type", (F.coalesce("late", "end") - F.col("start")).alias("days_since_first_due")
    ).agg(F.count(F.lit(1)).alias("leaving"), F.count("late").alias("first_late"))
    by_day = Window.partitionBy("loan_type").orderBy("days_since_first_due")
    at_risk = F.sum("leaving").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    staying = F.product(1 - F.col("first_late") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("at_risk", at_risk).withColumn("survival", staying).where("first_late > 0") \
        .select("loan_type", "days_since_first_due", "at_risk", "first_late", "survival")
