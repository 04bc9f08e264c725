"""Whole-load behaviour on the smallest given tables: commit visibility, restarts,
deliveries split by extract time, the borrower merge and the clustered layout."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from loanbook.plans import deliveries, warehouse
from loanbook.plans.loading import LoadInterrupted
from loanbook.schemas import BASE_TABLE_ORDER
from loanbook.session import new_run_folder
from loanbook.sources.feeds import read_feeds
from loanbook.sources.store import TableStore


def _store(spark, label="loads"):
    return TableStore(spark, new_run_folder(spark, label))


def _tables(store):
    return {t: sorted(tuple(r) for r in store.read(t).collect()) for t in BASE_TABLE_ORDER}


@pytest.fixture(scope="module")
def feeds(spark, tiny):
    return read_feeds(spark, tiny)


@pytest.fixture(scope="module")
def reference_load(spark, feeds):
    store = _store(spark)
    outcome = deliveries.full_load(spark, feeds, store)
    return store, outcome


def test_uncommitted_files_stay_invisible(spark):
    store = _store(spark, "commit")
    store.create("t", spark.range(0).schema)
    path = store.new_path("t")
    store.write_files(spark.range(5), path)
    assert store.read("t").count() == 0
    store.commit_files("t", path, 5)
    assert store.read("t").count() == 5
    reopened = TableStore(spark, store.root)
    assert reopened.read("t").count() == 5 and reopened.row_count("t") == 5


def test_log_survives_reopening_and_keeps_order(spark):
    store = _store(spark, "reopen")
    store.create("t", spark.range(0).schema)
    store.append("t", spark.range(3))
    store.replace("t", spark.range(10, 12))
    store.append("t", spark.range(20, 21))
    reopened = TableStore(spark, store.root)
    assert sorted(r.id for r in reopened.read("t").collect()) == [10, 11, 20]


@pytest.mark.parametrize("stops", [[(0, False)], [(2, True)], [(1, False), (3, True)], [(5, True), (0, True)]])
def test_restarted_load_ends_as_an_uninterrupted_one(spark, feeds, reference_load, stops):
    ref_store, ref_outcome = reference_load
    store = _store(spark, "resume")
    outcome, attempts = deliveries.resumable_load(spark, feeds, store, uuid.uuid4().hex, stops)
    assert attempts == len(stops) + 1
    assert outcome.report_rows() == ref_outcome.report_rows()
    assert _tables(store) == _tables(ref_store)


def test_interrupted_load_raises_before_committing(spark, feeds):
    store = _store(spark, "stop")
    with pytest.raises(LoadInterrupted):
        deliveries.full_load(spark, feeds, store, stop_after_writes=1, stop_inside_write=True)
    assert store.row_count("borrowers") > 0 and store.row_count("employment") == 0


def test_incremental_load_appends_and_continues_ids(spark, feeds):
    store = _store(spark, "incremental")
    rows = {r[0]: r for r in deliveries.incremental_load(spark, feeds, store)}
    first, second = deliveries.split_by_extract_time(feeds, deliveries.DEFAULT_CUTOFF)
    assert rows["borrowers"][2] == feeds.application.select("SK_ID_CURR").distinct().count()
    assert rows["employment"][2] >= rows["borrowers"][2]  # borrowers in both deliveries appear twice
    for table, id_col in (("employment", "employment_id"), ("loan_applications", "application_id"),
                          ("installments", "installment_id")):
        ids = [r[0] for r in store.read(table).select(id_col).collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1)), table
    assert not any(r[3] for r in rows.values())
    ids = store.read("previous_loans").groupBy("previous_loan_id").count().filter("count > 1").count()
    assert ids == 0


def test_borrower_merge_keeps_latest_extract_and_is_repeatable(spark, feeds):
    app = feeds.application
    cut = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    early = app.filter(F.col("extracted_at") < F.lit(cut))
    late = app.filter(F.col("extracted_at") >= F.lit(cut))
    split, once = _store(spark, "upsert"), _store(spark, "upsert")
    deliveries.upsert_borrowers(split, early)
    deliveries.upsert_borrowers(split, late)
    deliveries.upsert_borrowers(split, late)
    deliveries.upsert_borrowers(once, app)
    a = sorted(tuple(r) for r in split.read("borrowers_latest").collect())
    b = sorted(tuple(r) for r in once.read("borrowers_latest").collect())
    assert a == b
    latest = app.groupBy("SK_ID_CURR").agg(F.max("extracted_at").alias("t"))
    got = split.read("borrowers_latest").join(latest, F.col("borrower_id") == F.col("SK_ID_CURR"))
    assert got.filter(F.col("updated_at") != F.col("t")).count() == 0
    assert len(a) == app.select("SK_ID_CURR").distinct().count()


def test_clustered_layout_keeps_contents(spark, feeds, reference_load):
    ref_store, _ = reference_load
    store = _store(spark, "cluster")
    deliveries.full_load(spark, feeds, store)
    warehouse.warehouse_build(store)
    before = {t: sorted(tuple(r) for r in store.read(t).collect())
              for t in ("installments", "previous_loans", "bureau_records", "fact_loan_applications")}
    counts = dict(warehouse.cluster_tables_by_key(store))
    for table, rows in before.items():
        assert counts[table] == len(rows)
        assert sorted(tuple(r) for r in store.read(table).collect()) == rows
    plan = store.read("fact_loan_applications").filter("target = 1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(target" in plan


def test_append_matches_columns_by_name(spark):
    store = _store(spark, "append")
    store.create("t", spark.range(0).selectExpr("id", "'x' AS label", "1.5D AS score").schema)
    store.append("t", spark.createDataFrame([("a", 7)], "label string, id bigint"))
    assert [tuple(r) for r in store.read("t").collect()] == [(7, "a", None)]


def test_csv_delivery_loads_like_parquet(spark, feeds, reference_load):
    ref_store, _ = reference_load
    folder = new_run_folder(spark, "csv-feeds")
    for name, df in feeds.by_name().items():
        # CSV carries everything as text; the timestamp column travels as ISO text
        df.withColumn("extracted_at", F.date_format("extracted_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")) \
            .select(*reversed(df.columns)).write.option("header", True).csv(f"{folder}/{name}.csv")
    csv_feeds = read_feeds(spark, folder, fmt="csv")
    store = _store(spark, "csv-load")
    deliveries.full_load(spark, csv_feeds, store)
    assert _tables(store) == _tables(ref_store)


def test_ids_do_not_depend_on_how_many_key_ranges_number_them(spark, feeds, reference_load):
    ref_store, _ = reference_load
    store = _store(spark, "ranges")
    deliveries.full_load(spark, feeds, store, ranges=37)  # dozens of key ranges
    assert _tables(store) == _tables(ref_store)


def test_a_second_writer_cannot_replace_a_commit(spark):
    store = _store(spark, "writers")
    store.create("t", spark.range(0).schema)
    stale = TableStore(spark, store.root)
    stale.commits()
    store.append("t", spark.range(2))
    with pytest.raises(RuntimeError):
        stale.append("t", spark.range(3))
    assert TableStore(spark, store.root).read("t").count() == 2


def test_sampled_load_keeps_about_the_fraction_and_every_parent(spark, feeds, reference_load):
    ref_store, _ = reference_load
    store = _store(spark, "sampled")
    outcome = deliveries.full_load(spark, feeds, store, sample_fraction=0.5, seed=42)
    assert all(o.status == "written" for o in outcome.tables.values())
    full, half = ref_store.row_count("borrowers"), store.row_count("borrowers")
    assert 0.4 * full <= half <= 0.6 * full
    # each feed is sampled on its own, so children of unsampled parents drop
    assert store.row_count("installments") < 0.5 * ref_store.row_count("installments")
    orphans = store.read("installments").join(store.read("previous_loans"), "previous_loan_id", "left_anti")
    assert orphans.count() == 0
    again = _store(spark, "sampled-again")
    deliveries.full_load(spark, feeds, again, sample_fraction=0.5, seed=42)
    assert _tables(again) == _tables(store)
