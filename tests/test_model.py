"""The default model never sees held-out labels, scores every application with a
probability, and separates defaults on the held-out borrowers."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import model


def test_model_scores_every_application_and_generalises(spark):
    import os

    sf01 = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.1"
    wh = jobs.warehouse_for(spark, sf01)
    rows = model.features(wh.mart("fact_loan_applications"), wh.mart("dim_borrowers"),
                          wh.base("bureau_records"), wh.base("previous_loans"), wh.feeds.installments)
    fitted = model.train(rows, f"{wh.store.root}/models/test")
    scored = model.score(fitted, rows)
    assert scored.count() == wh.mart("fact_loan_applications").count()
    assert scored.filter((F.col("default_probability") < 0) | (F.col("default_probability") > 1)
                         | F.col("default_probability").isNull()).count() == 0
    held = rows.filter(model.is_holdout(F.col("borrower_id"))).count()
    assert held >= 1000
    assert model.holdout_auc(fitted, rows) >= 0.60


def test_training_ignores_held_out_labels(spark, sf001):
    wh = jobs.warehouse_for(spark, sf001)
    rows = model.features(wh.mart("fact_loan_applications"), wh.mart("dim_borrowers"),
                          wh.base("bureau_records"), wh.base("previous_loans"), wh.feeds.installments)
    flipped = rows.withColumn("label", F.when(model.is_holdout(F.col("borrower_id")), 1.0 - F.col("label"))
                              .otherwise(F.col("label")))
    a = model.score(model.train(rows, f"{wh.store.root}/models/a"), rows)
    b = model.score(model.train(flipped, f"{wh.store.root}/models/b"), rows)
    diff = a.join(b.withColumnRenamed("default_probability", "p2"), ["application_id", "borrower_id"]) \
        .agg(F.max(F.abs(F.col("default_probability") - F.col("p2")))).first()[0]
    assert diff < 1e-9
