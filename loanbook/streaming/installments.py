"""Installment payments loaded from a stream, and the per-borrower payment table
kept current as they arrive.

The raw installment stream is deduplicated by Structured Streaming's stateful
``dropDuplicates`` on the same comparison key the batch cleaner uses, so a
payment repeated in a later micro-batch is dropped exactly as a batch load
would drop it. State has no watermark: repeats may arrive at any time, and the
state store (spread over executors by key) keeps every key seen, on disk, since
the keys of a large feed do not fit the executors' memory.

Each micro-batch then goes through ``foreachBatch``: it is staged (one read of
the micro-batch), filtered to stored previous loans, numbered and committed to
the table store under a step named after the batch id. A replayed batch whose
step is already committed is skipped, so a restart after a failure neither loses
nor duplicates rows.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.rounding import exact_mean
from loanbook.operators.dedup import comparison_key
from loanbook.operators.numbering import number_rows
from loanbook.plans.cleaning import installment_values
from loanbook.plans.loading import ID_ORDER, installments_batch
from loanbook.schemas import BASE_TABLES, INSTALLMENTS, NUMERIC_TEXT_COLUMNS, READ_COLUMNS
from loanbook.sources.store import TableStore

TOP_STATE = "payment_top_state"
MEAN_STATE = "payment_mean_state"
TOP_N = 5

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started in this block keep their state on disk; a checkpoint made otherwise goes on as it was."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def dedup_stream(raw: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Installment rows distinct across the whole stream over the columns the load
    reads (numbers by value, NA tokens equal NULL); rows without a loan id dropped.

    Without ``redelivery_horizon`` every key ever seen is kept in state, which is
    exact. With it (for example ``"45 days"``), a key is forgotten once the extract
    time watermark has passed it by that much, which bounds the state but lets a
    repeat arriving later than the horizon through."""
    cols = list(READ_COLUMNS[INSTALLMENTS])
    keyed = raw.filter(F.col("SK_ID_PREV").isNotNull()).select(
        *comparison_key(raw, cols, NUMERIC_TEXT_COLUMNS), *cols, "extracted_at"
    )
    key_names = [f"__k_{c}" for c in cols]
    if redelivery_horizon is None:
        return keyed.dropDuplicates(key_names).select(*cols)
    return keyed.withWatermark("extracted_at", redelivery_horizon) \
        .dropDuplicatesWithinWatermark(key_names).select(*cols)


def _run_id(checkpoint: str) -> str:
    return "stream-" + hashlib.sha1(checkpoint.encode()).hexdigest()[:16]


def _append_batch(store: TableStore, batch: DataFrame, batch_id: int, run_id: str) -> str | None:
    """Commit one deduplicated micro-batch to installments; returns the committed path."""
    step = f"installments:{batch_id}"
    done = store.committed_steps(run_id)
    if step in done:
        return done[step].path
    spark = store.spark
    staged_path = store.new_path("installments") + "-staged"
    rows, _ = store.write_files(batch, staged_path)
    staged = spark.read.schema(batch.schema).parquet(staged_path)
    loaded = installments_batch(installment_values(staged), store.read("previous_loans"))
    final_path = store.new_path("installments")
    numbered = number_rows(
        loaded, ID_ORDER["installments"], "installment_id", start=store.max_id("installments") + 1
    ).select(*BASE_TABLES["installments"].fieldNames())
    n, max_id = store.write_files(numbered, final_path, id_col="installment_id")
    store.commit_files("installments", final_path, n, max_id, run_id=run_id, step=step)
    store.remove_own_folder(staged_path)
    return final_path


def stream_installments(raw_stream: DataFrame, store: TableStore, checkpoint: str,
                        keep_payment_table: bool = False, available_now: bool = True,
                        redelivery_horizon: str | None = None) -> StreamingQuery:
    """Start the stream load of raw installment rows into ``store``'s installments.

    ``previous_loans`` must already be stored. With ``keep_payment_table`` every
    committed micro-batch also updates the per-borrower top-payment state.
    ``redelivery_horizon`` bounds the dedup state (see :func:`dedup_stream`).
    """
    run_id = _run_id(checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        path = _append_batch(store, batch, batch_id, run_id)
        if keep_payment_table and path is not None:
            update_payment_state(store, batch_id, path, run_id)

    writer = dedup_stream(raw_stream, redelivery_horizon).writeStream.foreachBatch(on_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _state_on_disk(store.spark):
        return writer.start()


def update_payment_state(store: TableStore, batch_id: int, installments_path: str, run_id: str) -> None:
    """Merge the installments committed for one micro-batch into the per-borrower
    state: the ``TOP_N`` largest payment days (ties by installment id) and the
    running sum and count of payment days.

    Only the candidates (old top rows and new rows) are ranked, never a borrower's
    whole history; the rank filter above the window becomes a partial
    ``WindowGroupLimit``, so a borrower with many new rows still ranks map-side."""
    step = f"payment_state:{batch_id}"
    done = store.committed_steps(run_id)
    if step in done:
        return
    spark = store.spark
    new_rows = spark.read.schema(BASE_TABLES["installments"]).parquet(installments_path).join(
        store.read("previous_loans").select("previous_loan_id", "borrower_id"), "previous_loan_id"
    )
    cols = ["borrower_id", "installment_id", "previous_loan_id", "installment_amount",
            "payment_amount", "days_late"]
    candidates = new_rows.select(*cols)
    sums = new_rows.groupBy("borrower_id").agg(
        F.sum("days_late").alias("days_sum"), F.count("days_late").alias("days_n"),
        F.count(F.lit(1)).alias("rows_n"),
    )
    if store.exists(TOP_STATE) and f"{step}:top" not in done:
        candidates = store.read(TOP_STATE).select(*cols).unionByName(candidates)
    if store.exists(MEAN_STATE):
        sums = store.read(MEAN_STATE).unionByName(sums).groupBy("borrower_id").agg(
            F.sum("days_sum").alias("days_sum"), F.sum("days_n").alias("days_n"),
            F.sum("rows_n").alias("rows_n"),
        )
    w = Window.partitionBy("borrower_id").orderBy(
        F.col("days_late").desc_nulls_first(), F.col("installment_id").asc()
    )
    top = candidates.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= TOP_N).drop("__r")
    if f"{step}:top" not in done:  # a replay after a stop between the two commits
        store.replace(TOP_STATE, top, run_id=run_id, step=f"{step}:top")
    store.replace(MEAN_STATE, sums.select(
        "borrower_id", F.col("days_sum").cast("bigint"), F.col("days_n").cast("bigint"),
        F.col("rows_n").cast("bigint"),
    ), run_id=run_id, step=step)


def payment_table(store: TableStore) -> DataFrame:
    """The current per-borrower payment table from the streaming state, in the
    columns of the batch report."""
    w = Window.partitionBy("borrower_id").orderBy(
        F.col("days_late").desc_nulls_first(), F.col("installment_id").asc()
    )
    top = store.read(TOP_STATE).withColumn("lateness_rank", F.row_number().over(w).cast("int"))
    means = store.read(MEAN_STATE).select(
        "borrower_id", exact_mean(F.col("days_sum"), F.col("days_n")).alias("avg_days_late_per_borrower")
    )
    return top.join(means, "borrower_id").select(
        "borrower_id", "previous_loan_id", "installment_amount", "payment_amount", "days_late",
        "avg_days_late_per_borrower", "lateness_rank",
    ).orderBy("borrower_id", "lateness_rank")
