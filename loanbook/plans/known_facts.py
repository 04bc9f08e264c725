"""What was known about an applicant when the application arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.parsing import missing_as_null, parse_amount, parse_int_truncated
from loanbook.schemas import MONEY_SUM
from loanbook.sources.feeds import Feeds

_SUMS = ("credit_amount", "overdue_amount", "previous_loan_amount")
MEASURES = ("bureau_records", "active_credits", "credit_amount", "overdue_amount", "previous_loans",
            "previous_loan_amount", "payments", "late_payments")


def _facts(feed: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """The measures that a feed adds per borrower and extract time.

    A row delivered again counts from its first extract on. Measures that the feed does not
    know are 0."""
    content = [c for c in feed.columns if c != "extracted_at"]
    first = feed.where("SK_ID_CURR is not null").groupBy(content).agg(F.min("extracted_at").alias("time"))
    return first.groupBy(F.col("SK_ID_CURR").alias("borrower_id"), "time").agg(
        *[F.sum(measures.get(c, F.lit(0))).cast(MONEY_SUM if c in _SUMS else "bigint").alias(c) for c in MEASURES])


def point_in_time_features(feeds: Feeds) -> DataFrame:
    """Each application with the bureau records, previous loans and payments of its borrower that
    had been delivered by its own extract time, and nothing later.

    One row per borrower and extract time of the application feed; of differing outcomes for one
    such key the largest counts. Facts are summed per borrower and extract time before they are
    ordered in time, so a borrower with very many facts brings one row per delivery, and
    applications take running sums instead of being joined to every earlier fact."""
    due, paid = parse_int_truncated("DAYS_INSTALMENT"), parse_int_truncated("DAYS_ENTRY_PAYMENT")
    one = F.lit(1)
    facts = _facts(feeds.bureau, {
        "bureau_records": one, "active_credits": F.when(F.col("CREDIT_ACTIVE") == "Active", 1).otherwise(0),
        "credit_amount": parse_amount("AMT_CREDIT_SUM"), "overdue_amount": parse_amount("AMT_CREDIT_SUM_OVERDUE"),
    }).unionByName(_facts(feeds.previous, {
        "previous_loans": one, "previous_loan_amount": parse_amount("AMT_CREDIT"),
    })).unionByName(_facts(feeds.installments, {
        "payments": one, "late_payments": F.when(paid > due, 1).otherwise(0),
    }))
    target = F.coalesce(parse_int_truncated(missing_as_null("TARGET")), F.lit(0))
    applications = feeds.application.groupBy(F.col("SK_ID_CURR").alias("borrower_id"), F.col("extracted_at").alias("time")) \
        .agg(F.max(target).alias("target"))
    moments = facts.unionByName(applications, allowMissingColumns=True).groupBy("borrower_id", "time").agg(
        F.max("target").alias("target"), *[F.sum(c).alias(c) for c in MEASURES])
    so_far = Window.partitionBy("borrower_id").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.select(
        "borrower_id", F.col("time").alias("known_at"), F.col("target").cast("int").alias("target"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(MONEY_SUM if c in _SUMS else "bigint").alias(c) for c in MEASURES],
    ).where("target is not null")
