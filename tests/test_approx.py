"""Approximate jobs stay inside their stated error bounds, checked against exact
answers computed here."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanbook import jobs


def test_days_late_quantiles_rank_bounds(spark, sf001):
    values = sorted(r.days_late for r in jobs.load_installments(spark, sf001).collect()
                    if r.days_late is not None)
    n = len(values)
    for row in jobs.days_late_quantiles_approx(spark, sf001).collect():
        v = row.days_late
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= row.p * n + 0.005 * n and at_most >= row.p * n - 0.005 * n


def test_distinct_borrowers_within_three_percent(spark, sf001):
    feeds = jobs._feeds(spark, sf001)
    for row in jobs.distinct_borrowers_approx(spark, sf001).collect():
        exact = feeds.get(row.feed).filter(F.col("SK_ID_CURR").isNotNull()).select("SK_ID_CURR").distinct().count()
        assert abs(row.approx_distinct - exact) <= 0.03 * exact


def test_approximate_quartiles_keep_ties_together_and_measures_exact(spark, sf001):
    fact = jobs.fact_loan_applications(spark, sf001)
    rows = jobs.risk_segmentation_approx(spark, sf001).collect()
    incomes = sorted(float(r.income) for r in fact.collect() if r.income is not None)
    n = len(incomes)
    cuts = [float(r.cut_high) for r in rows if r.cut_high is not None]
    for q, c in enumerate(cuts, start=1):
        assert sum(1 for x in incomes if x <= c) >= q * n / 4 - 0.01 * n
        assert sum(1 for x in incomes if x < c) <= q * n / 4 + 0.01 * n
    assert sum(r.total_applications for r in rows) == fact.count()
