"""A small hand-worked portfolio through the whole pipeline: cleaning, a first and
a second load, the star schema, the reports and the mart tests.

All feed rows below are made up for the test; they include repeats, missing and
junk values, an unknown borrower and an unknown loan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanbook.plans import deliveries, reports, warehouse
from loanbook.plans.loading import load_delivery
from loanbook.session import new_run_folder
from loanbook.sources.feeds import Feeds, conform, read_feed
from loanbook.sources.store import TableStore

APPLICATION = [
    ("1", "M", "100000", "1", "-400", "Driver", "Secondary", "Married"),
    ("1", "M", "100000", "1", "-400", "Driver", "Secondary", "Married"),
    ("2", None, "oops", None, "365243", None, None, "Single"),
    ("3", "F", "100000", "0", None, "Clerk", "Higher", "Married"),
    ("4", "F", "350000", "0", "12", "Clerk", "Higher", "Single"),
    ("5", "M", "60000", "1", "-30", "Driver", "Secondary", "Single"),
]
BUREAU = [
    ("1", "Active", "Card", "1000.50", "200"),
    ("1", "Active", "Card", "1000.50", "200"),
    ("1", "Closed", "Car", "3000", None),
    ("3", None, None, None, "0"),
    ("3", "UNKNOWN", "UNKNOWN", "0", "0"),
    ("9", "Active", "Card", "500", "0"),
]
PREVIOUS = [
    ("10", "1", "5000", "Approved", "Cash"),
    ("11", "1", None, None, None),
    ("12", "4", "700", "Refused", "Cash"),
    ("13", "9", "900", "Approved", "Cash"),
]
INSTALLMENTS = [
    ("10", "100", "100", "-30.0"),
    ("10", "100", "90", "-5.7"),
    ("10", "100", None, None),
    ("11", "50", "50", "7.0"),
    ("12", "70", "70", "2.0"),
    ("13", "10", "10", "1.0"),
]


def make_feeds(spark, application=APPLICATION, bureau=BUREAU, previous=PREVIOUS,
               installments=INSTALLMENTS) -> Feeds:
    app = spark.createDataFrame(application, "SK_ID_CURR string, CODE_GENDER string, "
                                "AMT_INCOME_TOTAL string, TARGET string, DAYS_EMPLOYED string, "
                                "OCCUPATION_TYPE string, NAME_EDUCATION_TYPE string, "
                                "NAME_FAMILY_STATUS string")
    bur = spark.createDataFrame(bureau, "SK_ID_CURR string, CREDIT_ACTIVE string, CREDIT_TYPE string, "
                                "AMT_CREDIT_SUM string, AMT_CREDIT_SUM_OVERDUE string")
    prev = spark.createDataFrame(previous, "SK_ID_PREV string, SK_ID_CURR string, AMT_CREDIT string, "
                                 "NAME_CONTRACT_STATUS string, NAME_CONTRACT_TYPE string")
    inst = spark.createDataFrame(installments, "SK_ID_PREV string, AMT_INSTALMENT string, "
                                 "AMT_PAYMENT string, DAYS_ENTRY_PAYMENT string")
    return Feeds(
        application=conform(app, "application_feed"),
        bureau=conform(bur, "bureau_feed"),
        previous=conform(prev, "previous_application_feed"),
        installments=conform(inst, "installment_payment_feed"),
    )


def fresh_store(spark) -> TableStore:
    return TableStore(spark, new_run_folder(spark, "golden"))


@pytest.fixture(scope="module")
def loaded(spark):
    store = fresh_store(spark)
    outcome = deliveries.full_load(spark, make_feeds(spark), store)
    warehouse.warehouse_build(store)
    return store, outcome


def test_first_load_row_counts(loaded):
    store, outcome = loaded
    assert {t: o.rows_written for t, o in outcome.tables.items()} == {
        "borrowers": 5, "employment": 5, "loan_applications": 5,
        "bureau_records": 4, "previous_loans": 3, "installments": 5,
    }
    assert all(o.status == "written" for o in outcome.tables.values())
    assert store.row_count("fact_loan_applications") == 5


def test_fact_values(loaded):
    store, _ = loaded
    rows = {r.borrower_id: r for r in store.read("fact_loan_applications").collect()}
    assert [rows[b].application_id for b in range(1, 6)] == [1, 2, 3, 4, 5]
    r1 = rows[1]
    assert (float(r1.income), r1.target, r1.occupation_type, r1.years_employed) == (100000, 1, "Driver", 0)
    assert (r1.total_bureau_records, float(r1.total_credit_amount), float(r1.total_overdue_amount),
            r1.active_credit_count) == (2, 4000.50, 200, 1)
    assert (r1.previous_loan_count, r1.avg_previous_loan_amount, float(r1.total_previous_loan_amount)) == (2, 2500, 5000)
    r2 = rows[2]
    assert (float(r2.income), r2.target, r2.occupation_type, r2.years_employed) == (0, 0, "UNKNOWN", 365243)
    assert r2.education is None and r2.total_bureau_records == 0
    r3 = rows[3]
    assert r3.years_employed is None and r3.total_bureau_records == 2 and float(r3.total_credit_amount) == 0
    r4 = rows[4]
    assert (r4.years_employed, r4.previous_loan_count, r4.avg_previous_loan_amount) == (12, 1, 700)
    assert float(rows[5].loan_amount) == 60000 and rows[5].years_employed == 0


def test_reports(spark, loaded):
    store, _ = loaded
    fact = store.read("fact_loan_applications")
    seg = [(r.income_quartile, r.total_applications, r.default_rate)
           for r in reports.risk_segmentation(fact).collect()]
    assert seg == [(1, 2, 0.5), (2, 1, 1.0), (3, 1, 0.0), (4, 1, 0.0)]
    quartile_of = {r.borrower_id: r.income_quartile for r in reports.income_quartiles(fact).collect()}
    assert quartile_of == {2: 1, 5: 1, 1: 2, 3: 3, 4: 4}

    ranking = [(r.target, r.borrower_id, r.risk_rank) for r in reports.default_ranking(fact).collect()]
    assert ranking[:2] == [(1, 1, 1), (1, 5, 2)]
    assert sorted(ranking[2:]) == [(0, 2, 1), (0, 3, 1), (0, 4, 1)]

    behaviour = reports.payment_behavior(store.read("installments"), store.read("previous_loans")).collect()
    assert [(r.borrower_id, r.days_late, r.avg_days_late_per_borrower, r.lateness_rank) for r in behaviour] == [
        (1, 7, -7.0, 1), (1, 0, -7.0, 2), (1, -5, -7.0, 3), (1, -30, -7.0, 4), (4, 2, 2.0, 1)
    ]

    kpis = reports.portfolio_kpis(fact).first()
    assert tuple(kpis) == (5, 40.0, 122000.0, 122000.0, 2)
    edu = [tuple(r) for r in reports.risk_by_education(fact).collect()]
    assert edu == [("Secondary", 2, 100.0, 80000.0), ("Higher", 2, 0.0, 225000.0)]

    filtered = reports.payment_behavior_filtered(
        store.read("installments"), store.read("previous_loans"), store.read("dim_borrowers"), fact
    ).collect()
    assert [(r.borrower_id, r.days_late, r.avg_days_late, r.lateness_rank) for r in filtered] == [
        (1, 7, -7.0, 1), (1, 0, -7.0, 2), (1, -5, -7.0, 3)
    ]
    assert reports.loan_distribution(fact, store.read("dim_borrowers")).count() == 4
    assert reports.occupation_defaults(fact).count() == 0
    assert [r.education for r in reports.education_options(store.read("dim_borrowers")).collect()] == [
        "Higher", "Secondary"
    ]


def test_charts_follow_the_chosen_borrowers(loaded):
    store, _ = loaded
    fact, people = store.read("fact_loan_applications"), store.read("dim_borrowers")

    def late(**chosen):
        rows = reports.payment_behavior_filtered(store.read("installments"), store.read("previous_loans"), people, fact, **chosen)
        return [(r.borrower_id, r.days_late) for r in rows.collect()]

    assert late(gender="F", education="Higher", income_max=400000) == [(4, 2)]
    assert late(income_min=100001, income_max=350000) == [(4, 2)]
    assert late(gender="M", income_max=99999) == []
    assert [r.application_id for r in reports.loan_distribution(fact, people, gender="M", income_min=70000).collect()] == [1]
    assert [r.application_id for r in reports.loan_distribution(fact, people, education="Higher").collect()] == [3]


def test_exposure_per_income_band(loaded):
    store, _ = loaded
    bands = reports.income_band_exposure(store.read("borrowers"), store.read("bureau_records")).collect()
    assert len(bands) == 11 and bands[0].band_low is None and bands[10].band_high is None
    assert {r.income_band: (r.borrowers, float(r.total_credit_amount), float(r.total_overdue_amount))
            for r in bands if r.borrowers} == {1: (1, 0, 0), 2: (1, 0, 0), 3: (2, 4000.5, 200), 8: (1, 0, 0)}


def test_filter_cube_has_every_choice(loaded):
    store, _ = loaded
    cube = reports.dashboard_filter_cube(*[store.read(t) for t in (
        "fact_loan_applications", "dim_borrowers", "installments", "previous_loans")])
    found = {(r.gender, r.education, r.income_band): tuple(r)[3:] for r in cube.collect()}
    assert found[None, None, None] == (5, 2, 40.0, 122000.0, 5, -5.2)
    assert found["M", None, None] == (2, 2, 100.0, 80000.0, 4, -7.0)
    assert found["XNA", None, None] == (1, 0, 0.0, 0.0, 0, None)
    assert found["F", "Higher", 8] == (1, 0, 0.0, 350000.0, 1, 2.0)


def test_loans_move_between_stages_of_lateness(spark):
    rows = [(1, 1, "-100", "-100.0"), (1, 2, "-70", "-60"), (1, 2, "-70", "-60"), (1, 2, "-70", "-65"), (1, 3, "-40", None),
            (2, 1, "-10", "-12"), (2, 2, "-9", "90"), (2, 3, "soon", "1"), (None, 1, "-5", "-5")]
    feed = conform(spark.createDataFrame(rows, "SK_ID_PREV long, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT string, "
                                               "DAYS_ENTRY_PAYMENT string"), "installment_payment_feed")
    assert sorted(map(tuple, reports.delinquency_roll_rates(feed).collect())) == [
        ("1-30", "unpaid", 1, 1.0), ("on time", "1-30", 1, 0.5), ("on time", "over 90", 1, 0.5)]


def test_clustered_files_split_a_very_common_loan(spark):
    payments = [("10", str(i), str(i), "-1") for i in range(1, 401)] + [("11", "5", "5", "-1")]
    store = fresh_store(spark)
    deliveries.full_load(spark, make_feeds(spark, installments=payments), store)
    warehouse.cluster_tables_by_key(store, partitions=4)
    per_file = store.read("installments").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in per_file) == 401 and max(r["count"] for r in per_file) < 200


def test_csv_ids_may_be_missing_or_decimals(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('CREDIT_TYPE,SK_ID_CURR,SK_ID_BUREAU\n"Car, ""new""\nor used",100002.0,1\n Card,NA,2\n'
                                       'Card,,9007199254740993.0\n')
    rows = read_feed(spark, f"file://{tmp_path}/feed.csv", "bureau_feed", "csv").collect()
    assert {(r.SK_ID_BUREAU, r.SK_ID_CURR, r.CREDIT_TYPE) for r in rows} == {
        (1, 100002, 'Car, "new"\nor used'), (2, None, " Card"), (9007199254740993, None, "Card")}


def test_mart_tests_pass_then_fail_after_a_second_load(spark):
    store = fresh_store(spark)
    feeds = make_feeds(spark)
    deliveries.full_load(spark, feeds, store)
    warehouse.warehouse_build(store)
    assert all(r.passed for r in warehouse.mart_tests(spark, warehouse.read_marts(store)).collect())

    second = load_delivery(spark, feeds, store)
    assert {t: o.rows_written for t, o in second.tables.items()} == {
        "borrowers": 0, "employment": 5, "loan_applications": 5,
        "bureau_records": 4, "previous_loans": 0, "installments": 5,
    }
    assert [store.row_count(t) for t in ("borrowers", "employment", "loan_applications",
                                          "bureau_records", "previous_loans", "installments")] == [
        5, 10, 10, 8, 3, 10
    ]
    ids = sorted(r.application_id for r in store.read("loan_applications").collect())
    assert ids == list(range(1, 11))
    warehouse.warehouse_build(store)
    assert store.row_count("fact_loan_applications") == 20
    failures = {(r.test, r.table_name, r.column_name): r.failures
                for r in warehouse.mart_tests(spark, warehouse.read_marts(store)).collect()}
    assert failures[("unique", "dim_employment", "borrower_id")] == 5
    assert failures[("unique", "fact_loan_applications", "application_id")] == 10
    assert sum(failures.values()) == 15


def test_bad_gender_rejects_borrowers_and_stops(spark):
    rows = APPLICATION + [("6", "X", "1000", "0", "-1", "Clerk", "Higher", "Single")]
    outcome = deliveries.full_load(spark, make_feeds(spark, application=rows), fresh_store(spark))
    assert outcome.tables["borrowers"].status == "rejected"
    assert dict(outcome.tables["borrowers"].violations)["accepted_values"] == 1
    assert all(outcome.tables[t].status == "not_run" for t in ("employment", "installments"))


def test_conflicting_loan_rows_reject_previous_loans_only(spark):
    rows = PREVIOUS + [("10", "1", "5100", "Approved", "Cash")]
    store = fresh_store(spark)
    outcome = deliveries.full_load(spark, make_feeds(spark, previous=rows), store)
    status = {t: o.status for t, o in outcome.tables.items()}
    assert status == {"borrowers": "written", "employment": "written", "loan_applications": "written",
                      "bureau_records": "written", "previous_loans": "rejected", "installments": "not_run"}
    assert dict(outcome.tables["previous_loans"].violations)["primary_key"] == 2
    assert store.row_count("previous_loans") == 0 and store.row_count("bureau_records") == 4


def test_corrected_borrower_row_repeats_installments(spark):
    rows = APPLICATION + [("1", "M", "110000", "1", "-400", "Driver", "Secondary", "Married")]
    store = fresh_store(spark)
    deliveries.full_load(spark, make_feeds(spark, application=rows), store)
    warehouse.warehouse_build(store)
    assert store.row_count("borrowers") == 5 and store.row_count("employment") == 5
    assert store.row_count("loan_applications") == 6
    assert float(store.read("borrowers").filter("borrower_id = 1").first().income) == 100000
    filtered = reports.payment_behavior_filtered(
        store.read("installments"), store.read("previous_loans"), store.read("dim_borrowers"),
        store.read("fact_loan_applications"),
    ).collect()
    assert [r.days_late for r in filtered] == [7, 7, 0]


def test_lower_case_status_is_not_active(spark):
    rows = BUREAU + [("1", "active", "Card", "10", "0")]
    store = fresh_store(spark)
    deliveries.full_load(spark, make_feeds(spark, bureau=rows), store)
    profile = warehouse.dim_credit_profile(store.read("bureau_records")).filter("borrower_id = 1").first()
    assert profile.total_bureau_records == 3 and profile.active_credit_count == 1


def test_empty_fact_kpis(spark, loaded):
    store, _ = loaded
    empty = store.read("fact_loan_applications").limit(0)
    assert tuple(reports.portfolio_kpis(empty).first()) == (0, None, None, None, None)


def test_extra_and_reordered_columns_change_nothing(spark, loaded):
    store, _ = loaded
    feeds = make_feeds(spark)
    shuffled = feeds.map(lambda _, df: df.select(*reversed(df.columns)).withColumn("EXTRA", df[df.columns[0]]))
    other = fresh_store(spark)
    deliveries.full_load(spark, Feeds(
        application=conform(shuffled.application, "application_feed"),
        bureau=conform(shuffled.bureau, "bureau_feed"),
        previous=conform(shuffled.previous, "previous_application_feed"),
        installments=conform(shuffled.installments, "installment_payment_feed"),
    ), other)
    for table in ("borrowers", "installments"):
        assert sorted(store.read(table).collect()) == sorted(other.read(table).collect())


def test_negative_values_are_listed_and_reject_the_batch(spark):
    from loanbook.plans.cleaning import clean_application
    from loanbook.plans.loading import (
        application_winners,
        borrowers_batch,
        employment_batch,
        loan_applications_batch,
    )
    from loanbook.plans.quality import negative_value_violations
    from loanbook.schemas import BASE_TABLES

    rows = APPLICATION + [("7", "F", "-1", "0", "-3", "Clerk", "Higher", "Single")]
    feeds = make_feeds(spark, application=rows)
    clean = clean_application(feeds.application)
    winners = application_winners(clean)
    borrowers = borrowers_batch(winners, spark.createDataFrame([], BASE_TABLES["borrowers"]))
    listed = negative_value_violations(borrowers, employment_batch(winners, borrowers),
                                       loan_applications_batch(clean)).collect()
    assert sorted((r.table_name, r.column_name, r.borrower_id, float(r.value)) for r in listed) == [
        ("borrowers", "income", 7, -1.0), ("loan_applications", "loan_amount", 7, -1.0)
    ]
    outcome = deliveries.full_load(spark, feeds, fresh_store(spark))
    assert outcome.tables["borrowers"].status == "rejected"
    assert dict(outcome.tables["borrowers"].violations)["non_negative"] == 1
