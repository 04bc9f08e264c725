"""Settled instalments and portfolio losses. All rows are made up for the tests."""

from __future__ import annotations

from itertools import product
from statistics import NormalDist

import pytest

from loanbook.plans.losses import portfolio_loss_quantiles
from loanbook.plans.settlement import payment_allocation
from loanbook.sources.feeds import conform

FACT = "application_id bigint, education string, target int, loan_amount decimal(15,2)"
NORMAL = NormalDist()


def test_payments_cover_the_oldest_instalments(spark):
    rows = [
        # loan, number, due, amount due, paid day, payment
        ("1", "1", "-90", "100", "-95", "60"), ("1", "1", "-90", "100", "-80", "60"), ("1", "1", "-90", "100", "-80", "60"),
        ("1", "2", "-60", "100", "-50.9", "70.005"), ("1", "3", "-60", "0", None, None), ("1", "4", "-30", "100", "x", "500"),
        ("2", "1", "-10", "0", "-5", "10"), ("2", "2", "-9", "-7", None, None), ("2", "3", "-9", "11", None, None), ("2", "4", "-8", "oops", None, None),
        ("3", "1", "-10", "0", None, "10"), (None, "1", "-10", "5", "-5", "5"), ("4", "1", "soon", "5", "-5", "5"),
    ]
    feed = conform(spark.createDataFrame(rows, "SK_ID_PREV string, NUM_INSTALMENT_NUMBER string, DAYS_INSTALMENT string, "
                                               "AMT_INSTALMENT string, DAYS_ENTRY_PAYMENT string, AMT_PAYMENT string"), "installment_payment_feed")
    got = {(r[0], r[1]): (float(r.amount_due), r.settled_day, r.days_late, float(r.amount_open)) for r in payment_allocation(feed).collect()}
    assert got == {
        (1, 1): (100, -80, 10, 0), (1, 2): (100, None, None, 9.99), (1, 3): (0, None, None, 0), (1, 4): (100, None, None, 100),
        (2, 1): (0, -5, 5, 0), (2, 2): (0, -5, 4, 0), (2, 3): (11, None, None, 1), (2, 4): (0, None, None, 0),
        (3, 1): (0, None, None, 0)}


def test_larger_feeds_are_settled_in_more_tasks(spark):
    feed = conform(spark.createDataFrame([(str(i), "1", "-90", "100", "-95", "100") for i in range(40)], "SK_ID_PREV string, NUM_INSTALMENT_NUMBER string, "
                   "DAYS_INSTALMENT string, AMT_INSTALMENT string, DAYS_ENTRY_PAYMENT string, AMT_PAYMENT string"), "installment_payment_feed")
    settled = payment_allocation(feed, task_rows=2)
    assert settled.rdd.getNumPartitions() == 20 and settled.where("settled_day = -95").count() == 40


def _exact_loss(loans, correlation, exceeded):
    """The smallest loss exceeded with at most the given probability, over all sets of defaults."""
    chances = {}
    for step in range(400):
        z = NORMAL.inv_cdf((step + 0.5) / 400)
        now = [p if p in (0, 1) else NORMAL.cdf((NORMAL.inv_cdf(p) + correlation ** 0.5 * z) / (1 - correlation) ** 0.5) for p, _ in loans]
        for defaults in product((0, 1), repeat=len(loans)):
            chance = 1.0
            for d, p in zip(defaults, now):
                chance *= p if d else 1 - p
            loss = sum(d * a for d, (_, a) in zip(defaults, loans))
            chances[loss] = chances.get(loss, 0) + chance / 400
    above = 1.0
    for loss in sorted(chances):
        above -= chances[loss]
        if above <= exceeded + 1e-12:
            return loss
    return max(chances)


def test_losses_of_few_loans_lie_between_the_exact_ones(spark):
    rows = [(1, "a", 1, 100), (2, "a", 0, 250), (3, "a", 0, 30), (4, "a", None, 700), (5, None, 0, 55), (6, None, 1, None), (7, "b", 0, 10**6), (8, "c", 1, 40)]
    fact = spark.createDataFrame(rows, FACT.replace("decimal(15,2)", "bigint"))
    p = {"a": 0.25, None: 0.5, "b": 0.0, "c": 1.0}
    loans = [(p[e], a or 0) for _, e, _, a in rows]
    got = portfolio_loss_quantiles(fact).collect()
    assert [r.level for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        assert r.expected_loss == pytest.approx(sum(q * a for q, a in loans))
        assert _exact_loss(loans, 0.15, 1.25 * (1 - r.level)) <= r.loss_quantile <= _exact_loss(loans, 0.15, 0.75 * (1 - r.level))


def test_losses_of_very_many_equal_loans_follow_the_limit(spark):
    fact = spark.range(200_000).selectExpr("id application_id", "'a' education", "int(id % 10 = 0) target", "10 loan_amount")
    for r in portfolio_loss_quantiles(fact).collect():
        low, high = (2_000_000 * NORMAL.cdf((NORMAL.inv_cdf(0.1) + 0.15 ** 0.5 * NORMAL.inv_cdf(1 - w * (1 - r.level))) / 0.85 ** 0.5) for w in (1.25, 0.75))
        assert low <= r.loss_quantile <= high


def test_no_applications_lose_nothing(spark):
    assert [tuple(r)[1:] for r in portfolio_loss_quantiles(spark.createDataFrame([], FACT)).collect()] == [(0, 0)] * 3
