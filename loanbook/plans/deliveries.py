"""Whole-load runs: a full load, a load split into deliveries, a restartable
load, the full refresh, and the borrower merge that keeps the latest extract.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.dedup import first_per_key
from loanbook.plans.cleaning import clean_application_with_time
from loanbook.plans.loading import (
    REPORT_SCHEMA,
    WINNER_ORDER,
    LoadInterrupted,
    LoadOutcome,
    control_totals,
    create_base_tables,
    load_delivery,
)
from loanbook.plans.warehouse import mart_tests, read_marts, warehouse_build
from loanbook.schemas import BASE_TABLE_ORDER
from loanbook.sources.feeds import Feeds, read_feeds
from loanbook.sources.store import TableStore


def full_load(spark: SparkSession, feeds: Feeds, store: TableStore, **options) -> LoadOutcome:
    """Recreate the base tables empty, then load every row of the four feeds."""
    run_id = options.pop("run_id", None) or uuid.uuid4().hex
    if not store.committed_steps(run_id):
        create_base_tables(store, run_id=run_id)
    return load_delivery(spark, feeds, store, run_id=run_id, **options)


def csv_delivery_load(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Full load of feeds delivered as headered CSV (``<folder>/<feed>.csv``, a file or a
    folder of files): rows written, status and control total per base table."""
    outcome = full_load(spark, read_feeds(spark, folder, fmt="csv"), store)
    totals = control_totals({t: store.read(t) for t in BASE_TABLE_ORDER})
    return spark.createDataFrame(outcome.report_rows(), REPORT_SCHEMA).join(totals, "table_name").select(
        "table_name", "rows_written", "status", "control_total")


def split_by_extract_time(feeds: Feeds, cutoff: dt.datetime) -> tuple[Feeds, Feeds]:
    """Rows extracted before ``cutoff`` and the rest, per feed (a pushed-down filter)."""
    ts = F.lit(cutoff)
    before = feeds.map(lambda _, df: df.filter(F.col("extracted_at") < ts))
    after = feeds.map(lambda _, df: df.filter(F.col("extracted_at") >= ts))
    return before, after


DEFAULT_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def incremental_load(spark: SparkSession, feeds: Feeds, store: TableStore,
                     cutoff: dt.datetime = DEFAULT_CUTOFF) -> list[tuple[str, int, int, bool]]:
    """Two deliveries split by extract time, each loaded onto what is stored:
    borrowers and previous loans insert-only, the other tables appended, surrogate
    ids continuing from the largest stored id. Returns stored rows per table after
    each delivery and whether a delivery's batch for it was rejected."""
    first, second = split_by_extract_time(feeds, cutoff)
    create_base_tables(store)
    o1 = load_delivery(spark, first, store)
    after_first = {t: store.row_count(t) for t in BASE_TABLE_ORDER}
    o2 = load_delivery(spark, second, store)
    after_second = {t: store.row_count(t) for t in BASE_TABLE_ORDER}
    return [
        (t, after_first[t], after_second[t],
         o1.tables[t].status == "rejected" or o2.tables[t].status == "rejected")
        for t in BASE_TABLE_ORDER
    ]


def resumable_load(spark: SparkSession, feeds: Feeds, store: TableStore, run_id: str,
                   stops: list[tuple[int, bool]] = (), **options) -> tuple[LoadOutcome, int]:
    """Run the full load under ``run_id`` until it completes.

    Each attempt skips the tables the run already committed; files of a write that
    was cut short were never committed and stay invisible. ``stops`` stops the
    first attempts on purpose, each after that many further commits (and, when its
    flag is set, half way into the next write). Returns the final outcome, which
    covers all attempts, and the number of attempts made.
    """
    attempts = 0
    for writes, inside in list(stops) + [(None, False)]:
        attempts += 1
        try:
            outcome = full_load(spark, feeds, store, run_id=run_id, stop_after_writes=writes,
                                stop_inside_write=inside, **options)
            return outcome, attempts
        except LoadInterrupted:
            continue
    raise RuntimeError("unreachable")


def full_refresh(spark: SparkSession, feeds: Feeds, store: TableStore, **options) -> DataFrame:
    """Recreate the base tables, load all feeds, rebuild the star schema and run the
    mart tests. Repeatable: every run starts from empty tables, so nothing grows."""
    outcome = full_load(spark, feeds, store, **options)
    if outcome.rejected:
        raise RuntimeError(f"load rejected: {outcome.report_rows()}")
    warehouse_build(store)
    return mart_tests(spark, read_marts(store))


# ---------------------------------------------------------------- upsert
def latest_borrowers(application: DataFrame) -> DataFrame:
    """One row per borrower from the cleaned application rows of the latest extract;
    rows tied on that time are decided by the load's winner rule."""
    ranked = clean_application_with_time(application)
    ranked = ranked.withColumn("__age", -F.unix_micros("extracted_at"))
    best = first_per_key(ranked, "sk_id_curr", ["__age", *WINNER_ORDER])
    return best.select(
        F.col("sk_id_curr").alias("borrower_id"), F.col("code_gender").alias("gender"),
        F.col("amt_income_total").alias("income"), F.col("name_education_type").alias("education"),
        F.col("name_family_status").alias("family_status"), F.col("extracted_at").alias("updated_at"),
    )


def upsert_borrowers(store: TableStore, application: DataFrame, table: str = "borrowers_latest",
                     step: str | None = None) -> int:
    """Merge one delivery of the application feed into ``table``: borrowers whose
    delivered extract is newer replace their stored row, new borrowers are added.

    Stored and delivered candidates are unioned and reduced to one row per
    borrower with the same latest-extract rule, so re-running a delivery, or
    splitting the feed into deliveries in extract order, gives the same table.
    Returns the stored row count."""
    incoming = latest_borrowers(application)
    if store.exists(table):
        candidates = store.read(table).unionByName(incoming)
        winners = _latest_of(candidates)
    else:
        winners = incoming
    return store.replace(table, winners, step=step).rows


def _latest_of(candidates: DataFrame) -> DataFrame:
    """One row per borrower: latest updated_at, ties by the winner rule."""
    ranked = candidates.withColumn("__age", -F.unix_micros("updated_at"))
    order = ["__age", "gender", "income", "education", "family_status"]
    best = first_per_key(ranked, "borrower_id", order)
    return best.select("borrower_id", "gender", "income", "education", "family_status", "updated_at")
