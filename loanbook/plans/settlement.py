"""Which payments settled which instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.parsing import floor_at_zero, parse_amount, parse_int_truncated
from loanbook.schemas import MONEY


def payment_allocation(installment_feed: DataFrame, task_rows: int = 500_000) -> DataFrame:
    """Settle each loan's instalments with its payments, oldest first, whichever instalment a
    payment was made for.

    An instalment is a loan's rows with one number and due day; its largest amount is due. It is
    settled on the first day on which the loan's payments so far reach all that was due up to
    and including it. Rows without loan or readable due day are left out, repeated payments count
    once.

    A loan is only ever ordered by its days, of which the calendar has few. Every day's total is
    matched with the payments first; then its instalments are, each day in a group of its own, so
    a loan with very many instalments is spread over tasks. A larger feed is
    spread over more tasks, about one per ``task_rows`` rows, so that none needs more memory."""
    usual = int(installment_feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, -(-installment_feed.count() // task_rows))
    rows = installment_feed.withColumn("due_day", parse_int_truncated("DAYS_INSTALMENT")).where("SK_ID_PREV is not null and due_day is not null") \
        .withColumnsRenamed({"SK_ID_PREV": "previous_loan_id", "NUM_INSTALMENT_NUMBER": "instalment_number"}) \
        .repartition(parts, "previous_loan_id", "due_day")
    due = rows.groupBy("previous_loan_id", "due_day", "instalment_number").agg(
        floor_at_zero(F.max(parse_amount("AMT_INSTALMENT"))).alias("amount_due"))
    payments = rows.drop("extracted_at").distinct().select(
        "previous_loan_id", parse_int_truncated("DAYS_ENTRY_PAYMENT").alias("paid_day"), parse_amount("AMT_PAYMENT").alias("amount")
    ).where("paid_day is not null and amount > 0").repartition(parts, "previous_loan_id", "paid_day") \
        .groupBy("previous_loan_id", "paid_day").agg(F.sum("amount").alias("amount")).repartition(parts, "previous_loan_id")

    def by(day: str):
        return Window.partitionBy("previous_loan_id").orderBy(day)

    # both on one scale: what was due, or paid, on a loan up to and including a day
    due_days = due.groupBy("previous_loan_id", "due_day").agg(F.sum("amount_due").alias("of_day")) \
        .repartition(parts, "previous_loan_id").select(
        "previous_loan_id", "due_day", F.sum("of_day").over(by("due_day")).alias("total"), "of_day")
    paid_days = payments.select("previous_loan_id", "paid_day", F.sum("amount").over(by("paid_day")).alias("total"))
    loan, reaching = Window.partitionBy("previous_loan_id"), by("total").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    matched = due_days.unionByName(paid_days, allowMissingColumns=True).repartition(parts, "previous_loan_id").select(
        "*", F.min("paid_day").over(reaching).alias("settled"), F.min("due_day").over(reaching).alias("reached"),
        F.min("paid_day").over(loan).alias("first_paid"), F.max(F.when(F.col("paid_day").isNotNull(), F.col("total"))).over(loan).alias("paid"))

    days = matched.where("due_day is not null").select(
        "previous_loan_id", "due_day", (F.col("total") - F.col("of_day")).alias("before"), "settled", "paid",
        F.when(F.lag("due_day").over(by("due_day")).isNull(), F.col("first_paid")).otherwise(F.lag("settled").over(by("due_day"))).alias("settled_before"))
    in_day = Window.partitionBy("previous_loan_id", "due_day")
    instalments = due.withColumn("in_day", F.sum("amount_due").over(in_day.orderBy("instalment_number"))) \
        .join(days, ["previous_loan_id", "due_day"]).withColumn("total", F.col("before") + F.col("in_day"))
    reached_in_day = matched.where("paid_day is not null and reached is not null").select(
        "previous_loan_id", F.col("reached").alias("due_day"), "total", "paid_day")
    following = in_day.orderBy("total").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    settled = instalments.unionByName(reached_in_day, allowMissingColumns=True).repartition(parts, "previous_loan_id", "due_day") \
        .withColumn("settled_in_day", F.min("paid_day").over(following)).where("amount_due is not null")
    # nothing due on the day so far: settled with the days before it
    settled_day = F.when(F.col("in_day") == 0, F.col("settled_before")).otherwise(F.least("settled_in_day", "settled"))
    still_open = F.least("amount_due", floor_at_zero(F.col("total") - F.coalesce("paid", F.lit(0))))
    return settled.withColumn("settled_day", settled_day).select(
        "previous_loan_id", "instalment_number", "due_day", "amount_due", "settled_day",
        (F.col("settled_day") - F.col("due_day")).alias("days_late"), still_open.cast(MONEY).alias("amount_open"))
