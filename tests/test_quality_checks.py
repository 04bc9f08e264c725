"""Feed checks on deliberately broken feeds: each check must report exactly the
rows planted for it. All feed rows here are made up for the test."""

from __future__ import annotations

from loanbook.plans import quality
from loanbook.sources.feeds import Feeds, conform


def _feeds(spark) -> Feeds:
    app = spark.createDataFrame(
        [
            (1, "M", "1000", "0"),
            (1, "M", "1000", "0"),      # exact repeat
            (2, "F", "2000", "1"),
            (2, "F", "2500", "1"),      # corrected re-extract: conflicting content
            (3, "m", "10", "2"),        # lower-case gender, target outside 0/1
            (4, " F", "NA", "NA"),      # leading space; NA-like target passes
            (5, None, None, None),      # missing values pass
            (6, "XNA", "5", "yes"),
        ],
        "SK_ID_CURR bigint, CODE_GENDER string, AMT_INCOME_TOTAL string, TARGET string",
    )
    bureau = spark.createDataFrame(
        [(10, 1, "Active"), (10, 1, "Active"), (11, 99, "Closed"), (12, None, "Closed"), (13, 99, "Sold")],
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string",
    )
    previous = spark.createDataFrame(
        [(100, 1), (101, None), (102, 77), (102, 78)],
        "SK_ID_PREV bigint, SK_ID_CURR bigint",
    )
    installments = spark.createDataFrame(
        [(100, "5"), (100, "6"), (555, "7"), (555, "8"), (556, "9"), (None, "1")],
        "SK_ID_PREV bigint, AMT_INSTALMENT string",
    )
    return Feeds(
        application=conform(app, "application_feed"),
        bureau=conform(bureau, "bureau_feed"),
        previous=conform(previous, "previous_application_feed"),
        installments=conform(installments, "installment_payment_feed"),
    )


def test_accepted_values(spark):
    got = sorted(tuple(r) for r in quality.accepted_value_violations(_feeds(spark).application).collect())
    assert got == [("CODE_GENDER", " F", 1), ("CODE_GENDER", "m", 1), ("TARGET", "2", 1), ("TARGET", "yes", 1)]


def test_unique_keys_tell_repeats_from_conflicts(spark):
    got = sorted(tuple(r) for r in quality.unique_key_violations(_feeds(spark)).collect())
    assert got == [
        ("application_feed", "SK_ID_CURR", 1, 2, 1),
        ("application_feed", "SK_ID_CURR", 2, 2, 2),
        ("bureau_feed", "SK_ID_BUREAU", 10, 2, 1),
        ("previous_application_feed", "SK_ID_PREV", 102, 2, 2),
    ]


def test_null_keys(spark):
    got = {(r.feed, r.column_name): (r.null_rows, r.total_rows)
           for r in quality.null_key_violations(_feeds(spark)).collect()}
    assert got == {
        ("application_feed", "SK_ID_CURR"): (0, 8),
        ("bureau_feed", "SK_ID_CURR"): (1, 5),
        ("previous_application_feed", "SK_ID_PREV"): (0, 4),
        ("previous_application_feed", "SK_ID_CURR"): (1, 4),
        ("installment_payment_feed", "SK_ID_PREV"): (1, 6),
    }


def test_orphan_keys(spark):
    got = {r.child: (r.orphan_rows, r.orphan_keys, r.child_rows)
           for r in quality.orphan_key_violations(_feeds(spark)).collect()}
    assert got == {
        "bureau_feed": (2, 1, 4),
        "previous_application_feed": (2, 2, 3),
        "installment_payment_feed": (3, 2, 5),
    }


def test_profile_groups_values_by_column_number(spark):
    plan = quality.feed_quality_profile(_feeds(spark))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(column#" in plan  # a name with each value would take up much of the memory
    assert "hashpartitioning(column_name#" not in plan
