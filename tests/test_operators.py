"""Operators checked against brute force on small inputs the tests build, odd
rows included (NULLs, ties, junk text, negative halves)."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanbook.functions.parsing import (
    missing_as_null,
    number_key,
    parse_amount,
    parse_int_truncated,
)
from loanbook.functions.rounding import exact_mean, rounded_mean, rounded_percent
from loanbook.operators.dedup import first_per_key
from loanbook.operators.histogram import equal_width_histogram
from loanbook.operators.numbering import OrderKey, ntile_from_number, number_rows
from loanbook.operators.sampling import sample_exact


def test_parsing_of_feed_text(spark):
    values = ["100", "100.0", "-12.0", "-5.7", "12,500.00", "45000 EUR", "1.2.3", "?", "NA", "N/A",
              "", "nan", "NaN", "None", "NULL", "<NA>", "#N/A", "n.a.", "-", " 7", "1e5", None,
              "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v", parse_amount("v").alias("amount"), parse_int_truncated("v").alias("days"),
        missing_as_null("v").alias("label"), number_key("v").alias("key"),
    ).collect()
    got = {r.v: r for r in rows}
    assert got["100"].amount == Decimal("100.00") and got["-5.7"].amount == Decimal("-5.70")
    assert got["-12.0"].days == -12 and got["-5.7"].days == -5
    for junk in ["12,500.00", "45000 EUR", "1.2.3", "?", "n.a.", "-", " 7", "1e5", "99999999999999999999"]:
        assert got[junk].amount == Decimal("0.00"), junk
    for token in ["NA", "N/A", "", "nan", "NaN", "None", "NULL", "<NA>", "#N/A"]:
        assert got[token].label is None and got[token].amount == 0 and got[token].days is None
    assert got["n.a."].label == "n.a." and got[" 7"].label == " 7"
    assert got["100"].key == got["100.0"].key and got["100"].key != got["-12.0"].key
    assert got["NA"].key is None and got["?"].key == "?"


def test_numbers_compare_by_value_in_every_session(spark):
    spellings = {"0": "0", "-0.00": "0", "000": "0", "007.50": "7.5", "-1.0": "-1", "0.0000001": "0.0000001", "10": "10",
                 "100.010": "100.01", "99999999999999999999999999999999999999999": "99999999999999999999999999999999999999999"}
    df = spark.createDataFrame([(v,) for v in spellings], "v string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert {r.v: r.key for r in df.select("v", number_key("v").alias("key")).collect()} == spellings
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def _brute_round(total: Decimal, n: int) -> float | None:
    if n == 0:
        return None
    q = (total / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q)


def test_exact_rounding_from_exact_sums(spark):
    cases = [("100.00", 20001), ("1.00", 200), ("-1.00", 200), ("2.50", 2), ("0.00", 0)]
    df = spark.createDataFrame(cases, "s string, n bigint")
    got = [r.r for r in df.select(rounded_mean(F.col("s").cast("decimal(25,2)"), F.col("n")).alias("r")).collect()]
    # 100 / 20001 = 0.0049997...: rounding a 6-decimal average again would give 0.01
    assert got == [0.0, 0.01, -0.01, 1.25, None]
    pct = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5), (5, 5)], "d bigint, n bigint").select(
        rounded_percent(F.col("d"), F.col("n")).alias("p")).collect()
    assert [r.p for r in pct] == [33.33, 66.67, 12.5, 0.0, 100.0]
    rng = random.Random(7)
    rows = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(rows, "cents bigint, n bigint")
    got = df.select("cents", "n", rounded_mean((F.col("cents") / 100).cast("decimal(20,2)"), F.col("n")).alias("r")).collect()
    for r in got:
        assert r.r == _brute_round(Decimal(r.cents) / 100, r.n), (r.cents, r.n)
    means = spark.createDataFrame([(7, 2), (1, 0)], "s bigint, n bigint").select(exact_mean(F.col("s"), F.col("n")).alias("m"))
    assert [r.m for r in means.collect()] == [3.5, None]


@pytest.mark.parametrize("partitions,ranges", [(1, 9), (3, None), (7, 1), (4, 40)])
def test_number_rows_matches_global_row_number(spark, partitions, ranges):
    rng = random.Random(partitions)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", None, "B", "é"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "x int, s string, u bigint").repartition(partitions)
    order = ["x", "s", "u"]
    expected = df.withColumn("rn", F.row_number().over(
        Window.orderBy(*[F.col(c).asc_nulls_last() for c in order]))).select("u", "rn")
    # many key ranges for few rows: boundaries come from Spark's range sampling
    got = number_rows(df, order, "rn", start=11, ranges=ranges)
    assert sorted((r.u, r.rn - 10) for r in got.collect()) == sorted((r.u, r.rn) for r in expected.collect())


def test_number_rows_spreads_a_hot_group_of_equal_rows(spark):
    rows = [(1, "same")] * 400 + [(i, "other") for i in range(2, 102)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(4)
    got = number_rows(df, ["k", "s"], "rn", ranges=10).collect()
    assert sorted(r.rn for r in got) == list(range(1, 501))
    assert all(r.rn <= 400 for r in got if r.k == 1)


def test_number_rows_descending_key(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "x int")
    got = number_rows(df, [OrderKey("x", descending=True, nulls_last=False)], "rn", ranges=3)
    assert [r.x for r in got.orderBy("rn").collect()] == [None, 3, 2, 1]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 7, 9, 40])
def test_ntile_formula_matches_sql_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "i")
    expected = df.withColumn("b", F.ntile(4).over(Window.orderBy("i")))
    got = df.withColumn("b", ntile_from_number(F.col("i"), n, 4))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_first_per_key_ignores_input_order(spark):
    rows = [(1, None, 5), (1, "a", 9), (1, "a", 3), (2, "z", None), (2, "z", 1)]
    expected = {(1, "a", 3), (2, "z", 1)}
    for parts in (1, 2, 5):
        df = spark.createDataFrame(list(reversed(rows)) if parts % 2 else rows, "k int, s string, v int")
        got = first_per_key(df.repartition(parts), "k", ["s", "v"])
        assert {tuple(r) for r in got.collect()} == expected


def test_sample_exact_size_and_reproducible(spark):
    rows = [(i % 13, f"r{i % 50}") for i in range(1000)]  # many repeated rows
    df = spark.createDataFrame(rows, "a int, b string")
    for fraction, size in ((0.5, 500), (0.0, 0), (1.0, 1000), (0.3333, 333)):
        s = sample_exact(df, fraction, seed=42, salt="feed")
        assert s.count() == size
    one = sorted(sample_exact(df.repartition(1), 0.25, 42, "feed").collect())
    many = sorted(sample_exact(df.repartition(9), 0.25, 42, "feed").collect())
    assert one == many
    assert sorted(sample_exact(df, 0.25, 43, "feed").collect()) != one


def test_histogram_counts_add_up_and_match_brute_force(spark):
    rng = random.Random(3)
    values = [Decimal(rng.randint(-5000, 90000)) / 100 for _ in range(700)] + [None]
    rows = [(v, i % 2) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "x decimal(15,2), t int")
    hist = equal_width_histogram(df, "x", 13, series="t").collect()
    assert sum(r["count"] for r in hist) == 700
    cents = [int(v * 100) for v in values if v is not None]
    lo, hi = min(cents), max(cents)
    brute = {}
    for (v, t) in rows:
        if v is None:
            continue
        b = min((int(v * 100) - lo) * 13 // (hi - lo), 12)
        brute[(t, b)] = brute.get((t, b), 0) + 1
    assert {(r.t, r.bin): r["count"] for r in hist} == brute
    same = equal_width_histogram(spark.createDataFrame([(5,), (5,)], "x int"), "x", 4).collect()
    assert [(r.bin, r["count"]) for r in same] == [(0, 2)]
