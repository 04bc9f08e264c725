"""The stream load ends with exactly the installments a batch load writes, and
the payment table kept from the stream equals the batch report on the streamed
table, including across a stop and restart on the same checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanbook.plans import deliveries, reports
from loanbook.plans.loading import create_base_tables, load_delivery
from loanbook.schemas import FEED_SCHEMAS, INSTALLMENTS
from loanbook.session import new_run_folder
from loanbook.sources.feeds import read_feeds
from loanbook.sources.store import TableStore
from loanbook.streaming.alerts import BILLS, PAYMENTS, raise_alerts
from loanbook.streaming.installments import payment_table, stream_installments


def _content(df):
    return sorted(tuple(r) for r in df.drop("installment_id").collect())


def test_stream_matches_batch_load(spark, tiny):
    feeds = read_feeds(spark, tiny)
    batch = TableStore(spark, new_run_folder(spark, "batch"))
    deliveries.full_load(spark, feeds, batch)

    root = new_run_folder(spark, "stream-test")
    store = TableStore(spark, root)
    create_base_tables(store)
    load_delivery(spark, feeds.map(lambda n, df: df.limit(0) if n == INSTALLMENTS else df), store)

    # Deliver the feed in extract-time order as separate files, twice over (every
    # row arrives again in a later file), stopping and restarting the stream.
    inbox, checkpoint = f"{root}/inbox", f"{root}/checkpoint"
    days = feeds.installments.withColumn("d", F.date_format("extracted_at", "yyyy-MM"))
    months = sorted(r.d for r in days.select("d").distinct().collect())
    for half in (months[: len(months) // 2], months[len(months) // 2:] + months[:2]):
        for m in half:
            days.filter(F.col("d") == m).drop("d").coalesce(1).write.mode("append").parquet(inbox)
        raw = spark.readStream.schema(FEED_SCHEMAS[INSTALLMENTS]).option("maxFilesPerTrigger", 2).parquet(inbox)
        stream_installments(raw, store, checkpoint, keep_payment_table=True).awaitTermination()

    assert _content(store.read("installments")) == _content(batch.read("installments"))
    ids = [r.installment_id for r in store.read("installments").collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 1

    expected = reports.payment_behavior(store.read("installments"), store.read("previous_loans"))
    assert sorted(tuple(r) for r in payment_table(store).collect()) == sorted(tuple(r) for r in expected.collect())


def test_bounded_dedup_state_with_a_wide_horizon_matches_batch(spark, tiny):
    feeds = read_feeds(spark, tiny)
    batch = TableStore(spark, new_run_folder(spark, "batch"))
    deliveries.full_load(spark, feeds, batch)
    root = new_run_folder(spark, "stream-horizon")
    store = TableStore(spark, root)
    create_base_tables(store)
    load_delivery(spark, feeds.map(lambda n, df: df.limit(0) if n == INSTALLMENTS else df), store)
    inbox = f"{root}/inbox"
    months = feeds.installments.withColumn("m", F.date_format("extracted_at", "yyyy-MM"))
    for m in sorted(r.m for r in months.select("m").distinct().collect()):
        months.filter(F.col("m") == m).drop("m").coalesce(1).write.mode("append").parquet(inbox)
    raw = spark.readStream.schema(FEED_SCHEMAS[INSTALLMENTS]).option("maxFilesPerTrigger", 2).parquet(inbox)
    stream_installments(raw, store, f"{root}/checkpoint", redelivery_horizon="3650 days").awaitTermination()
    assert _content(store.read("installments")) == _content(batch.read("installments"))


def test_alerts_forget_instalments_that_are_paid(spark):
    root, day = new_run_folder(spark, "alerts-state"), "cast(id div 10 as int)"
    # ten loans a day, made up for the test, each paid on its due day
    bills = spark.range(1000).selectExpr("id as previous_loan_id", "1 as instalment_number", f"{day} as due_day")
    bills.write.parquet(f"{root}/bills")
    bills.withColumn("paid_day", F.col("due_day")).write.parquet(f"{root}/payments")
    query = raise_alerts(spark.readStream.schema(BILLS).parquet(f"{root}/bills"), spark.readStream.schema(PAYMENTS).parquet(f"{root}/payments"),
                         f"{root}/raised", f"{root}/progress", delay=3)
    query.awaitTermination()
    kept = sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"])
    assert kept <= 50  # those of the last days, not every payment ever made
    assert spark.read.schema(f"{BILLS}, alert_day int").parquet(f"{root}/raised").isEmpty()


def test_stream_state_is_kept_on_disk(spark, tiny):
    root = new_run_folder(spark, "stream-state")
    store = TableStore(spark, root)
    create_base_tables(store)
    read_feeds(spark, tiny).installments.limit(10).write.parquet(f"{root}/inbox")
    query = stream_installments(spark.readStream.schema(FEED_SCHEMAS[INSTALLMENTS]).parquet(f"{root}/inbox"), store, f"{root}/checkpoint")
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
