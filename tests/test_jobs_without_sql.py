"""Jobs without reference SQL, checked against brute force, exact round trips or
their stated laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.functions.parsing import NA_TOKENS
from loanbook.plans.cleaning import clean_application
from loanbook.plans.quality import feed_quality_profile
from loanbook.schemas import FEEDS, NUMERIC_TEXT_COLUMNS
from loanbook.session import new_run_folder
from loanbook.sources.feeds import read_feeds

from conftest import duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_feed_quality_profile_matches_brute_force(spark, scale, request):
    feed_dir = request.getfixturevalue(scale)
    got = sorted(tuple(r) for r in jobs.feed_quality_profile(spark, feed_dir).collect())
    con = duck(feed_dir)
    na = "(" + ", ".join("'" + t + "'" for t in NA_TOKENS) + ")"
    expected = []
    for feed in FEEDS:
        for col, dtype, *_ in con.execute(f"DESCRIBE SELECT * FROM {feed}").fetchall():
            text = dtype == "VARCHAR"
            na_rows = f"COUNT(*) FILTER (WHERE {col} IN {na})" if text else "0"
            bad = (f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN {na} AND NOT "
                   f"regexp_full_match({col}, '-?[0-9]+(\\.[0-9]+)?'))") if text and col in NUMERIC_TEXT_COLUMNS else "0"
            row = con.execute(f"SELECT COUNT(*), COUNT(*) FILTER (WHERE {col} IS NULL), {na_rows}, {bad}, "
                              f"COUNT(DISTINCT {col}) FROM {feed}").fetchone()
            expected.append((feed, col, *row))
    assert got == sorted(expected)


def test_columns_of_feeds_without_rows_are_profiled(spark, tiny):
    feeds = read_feeds(spark, tiny).map(lambda _, feed: feed.where("false"))
    got = [tuple(r) for r in feed_quality_profile(feeds).collect()]
    assert sorted(got) == sorted((name, c, 0, 0, 0, 0, 0) for name in FEEDS for c in feeds.get(name).columns)


def test_loan_amounts_from_another_column(spark, sf001):
    got = jobs.load_loan_applications(spark, sf001, "AMT_CREDIT")
    assert got.schema.names == jobs.load_loan_applications(spark, sf001).schema.names
    cleaned = clean_application(read_feeds(spark, sf001).application, ("AMT_CREDIT",))
    rows = got.orderBy("application_id").collect()
    assert [r.application_id for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.borrower_id, r.loan_amount, r.target) for r in rows] == sorted(
        tuple(r) for r in cleaned.select("sk_id_curr", "amt_credit", "target").collect())
    assert len({r.loan_amount for r in rows}) > 1


def test_a_changed_delivery_gets_its_own_warehouse(spark, tiny):
    folder = new_run_folder(spark, "changed")
    for name, feed in read_feeds(spark, tiny).by_name().items():
        feed.write.parquet(f"{folder}/{name}.parquet")
    first = jobs.load_borrowers(spark, folder).count()
    assert jobs.warehouse_for(spark, folder) is jobs.warehouse_for(spark, folder)
    # one made-up borrower more
    read_feeds(spark, tiny).application.limit(1).withColumn("SK_ID_CURR", F.lit(999_999_999).cast("bigint")) \
        .write.mode("append").parquet(f"{folder}/application_feed.parquet")
    assert jobs.load_borrowers(spark, folder).count() == first + 1


def test_sample_feed_is_exact_and_drawn_from_the_feed(spark, sf001):
    feed = jobs._feeds(spark, sf001).installments
    n = feed.count()
    sample = jobs.sample_feed(spark, sf001, fraction=0.37, seed=7)
    rows = Counter(tuple(r) for r in sample.collect())
    assert sum(rows.values()) == round(0.37 * n)
    available = Counter(tuple(r) for r in feed.collect())
    assert all(available[r] >= k for r, k in rows.items())
    again = Counter(tuple(r) for r in jobs.sample_feed(spark, sf001, fraction=0.37, seed=7).collect())
    assert again == rows


def test_scatter_sample_is_a_stable_subset_of_the_filtered_table(spark, sf001):
    table = Counter((r.installment_amount, r.payment_amount, r.days_late)
                    for r in jobs.payment_behavior_filtered(spark, sf001).collect())
    sample = Counter(tuple(r) for r in jobs.payment_scatter_sample(spark, sf001).collect())
    assert sum(sample.values()) == min(300, sum(table.values()))
    assert all(table[r] >= k for r, k in sample.items())
    assert Counter(tuple(r) for r in jobs.payment_scatter_sample(spark, sf001).collect()) == sample
    small = jobs.payment_scatter_sample(spark, sf001, size=5).collect()
    assert len(small) == 5


def test_constraint_gate_accepts_every_batch_of_the_given_feeds(spark, sf001):
    rows = jobs.constraint_gate(spark, sf001).collect()
    assert {r.table_name for r in rows} == {"borrowers", "employment", "loan_applications",
                                            "bureau_records", "previous_loans", "installments"}
    assert all(r.violations == 0 and r.batch_accepted for r in rows)


def test_full_refresh_is_repeatable(spark, tiny):
    rows = jobs.full_refresh(spark, tiny).collect()
    assert len(rows) == 12 and all(r.passed for r in rows)


def test_orphan_rows_account_for_every_dropped_row(spark, sf001):
    from loanbook.plans.cleaning import clean_bureau, clean_installments, clean_previous

    feeds = jobs._feeds(spark, sf001)
    reasons = {(r.feed, r.reason): r.rows for r in jobs.orphan_feed_rows(spark, sf001).collect()}
    cleaned = {
        "bureau_feed": clean_bureau(feeds.bureau, keep_missing_borrower=True).count(),
        "previous_application_feed": clean_previous(feeds.previous, keep_missing_borrower=True).count(),
        "installment_payment_feed": clean_installments(feeds.installments, keep_missing_loan=True).count(),
    }
    loaded = {
        "bureau_feed": jobs.load_bureau_records(spark, sf001).count(),
        "previous_application_feed": jobs.load_previous_loans(spark, sf001).count(),
        "installment_payment_feed": jobs.load_installments(spark, sf001).count(),
    }
    for feed, n in cleaned.items():
        dropped = reasons[(feed, "null_parent_key")] + reasons[(feed, "unknown_parent")]
        assert n == loaded[feed] + dropped, feed


def test_equal_width_histogram_counts_every_fact_row(spark, sf001):
    hist = jobs.equal_width_histogram(spark, sf001).collect()
    fact = jobs.fact_loan_applications(spark, sf001)
    assert sum(r["count"] for r in hist) == fact.filter("loan_amount IS NOT NULL").count()
    assert all(0 <= r.bin < 60 and r.bin_low < r.bin_high for r in hist)
