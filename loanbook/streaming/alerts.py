"""Alerts for instalments that stay unpaid, raised while bills and payments arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BILLS = "previous_loan_id bigint, instalment_number int, due_day int"
PAYMENTS = f"{BILLS}, paid_day int"


def _event_time(day: Column) -> Column:
    """Days are plain numbers, often negative, but watermarks start in 1970: one minute of event
    time stands for one day, counted from the smallest day there can be."""
    return F.timestamp_seconds((day.cast("bigint") + 2 ** 31) * 60)


def unpaid_instalments(bills: DataFrame, payments: DataFrame, delay: int = 30) -> DataFrame:
    """One row per billed instalment without a payment up to ``delay`` days after its due day.

    ``bills`` holds each instalment once, ``payments`` any number of rows per instalment; each
    stream arrives in the order of its days. An alert is raised once both streams have passed its day,
    and stays when a payment follows later. Bills without a loan raise no alert; a feed may send one
    on a day without bills to say that there were none.

    The state holds one row per instalment whose alert day is still to come: a payment says when
    its instalment is due, so it need not wait for the bill, and both are forgotten after that day."""
    deadline = F.col("due_day").cast("bigint") + delay
    # a quarter of a day after its last day an instalment is overdue; half a day after a day it is over
    overdue = _event_time(deadline) + F.expr("interval 15 seconds")
    key = ["previous_loan_id", "instalment_number", "due_day", "deadline"]
    # Spark filters before it takes the watermark, unless the filter reads the event time; the rows
    # left out here must move the watermark, too
    billed = bills.withColumn("deadline", overdue).withWatermark("deadline", "30 seconds") \
        .where(F.when(F.col("deadline").isNotNull(), F.col("previous_loan_id")).isNotNull()).select(*key, F.lit(False).alias("paid"))
    paid = payments.withColumns({"until": overdue, "paid_at": _event_time(F.col("paid_day"))}).withWatermark("paid_at", "30 seconds") \
        .where("paid_at <= until").withColumnRenamed("until", "deadline").select(*key, F.lit(True).alias("paid"))
    # the bills stand first: a union takes the event time of its first part
    return billed.unionByName(paid).groupBy(*key).agg(F.bool_or("paid").alias("paid")) \
        .where("not paid").select("previous_loan_id", "instalment_number", "due_day", deadline.cast("int").alias("alert_day"))


def raise_alerts(bills: DataFrame, payments: DataFrame, folder: str, checkpoint: str, delay: int = 30) -> StreamingQuery:
    """Append the alerts for all that has arrived to ``folder``, then stop; the next call with the
    same ``checkpoint`` goes on from there. Files and progress are committed together, so a restart
    neither loses nor repeats an alert."""
    return unpaid_instalments(bills, payments, delay).writeStream.format("parquet").outputMode("append") \
        .option("path", folder).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
