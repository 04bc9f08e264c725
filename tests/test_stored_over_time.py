"""Tables that change from delivery to delivery: monthly syncs, borrower versions, removal of
expired borrowers, and loads from CSV. All rows that are not read from the given tables are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanbook.plans import deliveries, history, retention, sync, warehouse
from loanbook.schemas import BASE_TABLE_ORDER, FEEDS, MART_ORDER, SURROGATE_IDS
from loanbook.session import new_run_folder
from loanbook.sources.feeds import read_feeds
from loanbook.sources.store import TableStore
from test_golden_case import make_feeds


def _rows(source, table):
    """The rows of a stored base table without their surrogate ids."""
    return sorted(map(str, source.read(table).drop(SURROGATE_IDS.get(table, "")).collect()))


def _assert_equals_full_load(spark, tables, feeds):
    store = TableStore(spark, new_run_folder(spark, "whole"))
    assert not deliveries.full_load(spark, feeds, store).rejected
    for table in BASE_TABLE_ORDER:
        assert _rows(tables, table) == _rows(store, table), table


def test_synced_tables_equal_one_load_of_what_was_accepted(spark):
    late_children = make_feeds(spark, application=[("2", "F", "500", "0", "-3", "Clerk", "Higher", "Single")])
    parents = make_feeds(spark, bureau=[], previous=[], installments=[])
    # borrower 2 would win with another row; loan 10 comes back with another amount
    corrected = make_feeds(spark, application=[("2", "F", "400", "1", "-3", "Clerk", "Higher", "Single")], bureau=[], previous=[], installments=[])
    conflict = make_feeds(spark, application=[("7", "F", "1", "0", "1", None, None, None)], bureau=[], installments=[],
                          previous=[("10", "1", "5001", "Approved", "Cash")])
    tables = sync.SyncedTables(spark, new_run_folder(spark, "sync"))
    assert tables.apply("a", late_children) and tables.read("installments").count() == 0
    assert tables.apply("b", parents)
    accepted = late_children.map(lambda name, feed: feed.unionByName(parents.get(name)))
    _assert_equals_full_load(spark, tables, accepted)
    before = {t: _rows(tables, t) for t in BASE_TABLE_ORDER}
    assert not tables.apply("refused", conflict)
    assert tables.apply("b again", parents)
    tables = sync.SyncedTables(spark, tables.root)  # as after a restart
    assert {t: _rows(tables, t) for t in BASE_TABLE_ORDER} == before
    assert tables.apply("c", corrected)
    _assert_equals_full_load(spark, tables, accepted.map(lambda name, feed: feed.unionByName(corrected.get(name))))
    assert [r["accepted"] for r in tables.reports[::6]] == [True, True, False, True, True]
    for table in SURROGATE_IDS:
        ids = tables.read(table).select(SURROGATE_IDS[table])
        assert ids.distinct().count() == ids.count()


def test_a_late_extract_splits_a_version(spark):
    def feed(*rows):
        day = [(1, "F", str(income), dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc)) for income, d in rows]
        missing = [F.lit(None).cast("string").alias(c) for c in
                   ("TARGET", "DAYS_EMPLOYED", "OCCUPATION_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS")]
        return spark.createDataFrame(day, "SK_ID_CURR long, CODE_GENDER string, AMT_INCOME_TOTAL string, extracted_at timestamp").select("*", *missing)

    def found(*parts):
        stored = history.BorrowerHistory(spark, new_run_folder(spark, "history"))
        for part in parts:
            stored.apply(feed(*part))
        return sorted((r["valid_from"].day, int(r["income"]), r["valid_to"] and r["valid_to"].day) for r in stored.read().collect())

    expected = [(1, 5, 4), (4, 9, 7), (7, 5, None)]
    assert found([(5, 1), (5, 7)]) == [(1, 5, None)]
    assert found([(5, 1), (5, 7), (5, 7)], [(9, 4)]) == expected
    assert found([(9, 4)], [(5, 7)], [(5, 1)], [(9, 4)]) == expected


def test_expired_borrowers_leave_no_trace(spark, tiny):
    feeds, store = read_feeds(spark, tiny), TableStore(spark, new_run_folder(spark, "expire"))
    deliveries.full_load(spark, feeds, store)
    warehouse.warehouse_build(store)
    before = {t: {tuple(r) for r in store.read(t).collect()} for t in (*BASE_TABLE_ORDER, *MART_ORDER)}
    late = {r[0] for r in feeds.application.where(F.col("extracted_at") >= F.lit(retention.DEFAULT_CUTOFF)).select("SK_ID_CURR").collect()}
    report = retention.expire_borrowers(store, feeds.application)
    assert [r[0] for r in report] == [*BASE_TABLE_ORDER, *MART_ORDER] and all(b == gone + left for _, b, gone, left in report)
    assert 0 < report[0][2] < report[0][1]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(f"{store.root}/data")
    for path in [r[0] for r in files.select("path").collect()]:
        stored = spark.read.parquet(path)
        if "borrower_id" in stored.columns:
            assert {r[0] for r in stored.select("borrower_id").collect()} <= late
    for table in before:
        assert {tuple(r) for r in store.read(table).collect()} <= before[table]
    marts = {t: {tuple(r) for r in store.read(t).collect()} for t in MART_ORDER}
    warehouse.warehouse_build(store)
    assert marts == {t: {tuple(r) for r in store.read(t).collect()} for t in MART_ORDER}
    store = TableStore(spark, store.root)
    assert all(removed == 0 for _, _, removed, _ in retention.expire_borrowers(store, feeds.application))


def test_csv_deliveries_load_like_typed_feeds(spark, tmp_path):
    feeds = make_feeds(spark, application=[("1", "M", "100000", "1", "-400", ' Dri"ver,\n x ', "Secondary", "Married"), ("4", "F", "7", "0", "2", "", "NA", None)])
    for name in FEEDS:
        feed = feeds.get(name)
        text = [(F.concat(F.col(c).cast("string"), F.lit(".0")) if c.startswith("SK_ID") else F.col(c).cast("string")).alias(c) for c in reversed(feed.columns)]
        feed.select(text).write.csv(f"{tmp_path}/{name}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    store, typed = (TableStore(spark, new_run_folder(spark, "csv")) for _ in range(2))
    report = {r["table_name"]: r for r in deliveries.csv_delivery_load(spark, str(tmp_path), store).collect()}
    deliveries.full_load(spark, feeds, typed)
    for table in BASE_TABLE_ORDER:
        assert _rows(store, table) == _rows(typed, table)
        assert report[table]["rows_written"] == typed.row_count(table) and report[table]["status"] == "written"
    assert report["borrowers"]["control_total"] == 100007
