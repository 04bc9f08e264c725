"""A default-probability model trained with Spark ML.

Features are per-borrower aggregates computed on the cluster: the application
and its borrower attributes from the fact, bureau exposure, previous loans,
and payment behaviour from the raw installment feed, where the due day
(DAYS_INSTALMENT) is still available, so lateness is measured as paid day
minus due day. Borrowers whose id is a multiple of 5 are held out: their
labels never reach the training set, and their scores measure the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.parsing import is_number_text, parse_amount

HOLDOUT_MODULUS = 5

NUMERIC_FEATURES = [
    "log_income", "employed_days", "not_employed", "total_bureau_records", "log_credit",
    "log_overdue", "active_credit_count", "overdue_share", "previous_loan_count",
    "log_previous_amount", "refused_share", "payment_rows", "mean_days_after_due",
    "late_share", "underpaid_share", "paid_ratio",
]
CATEGORICAL_FEATURES = ["education", "family_status", "occupation_type", "gender"]


def _number(col: str):
    return F.when(is_number_text(F.col(col)), F.col(col).try_cast("double"))


def payment_features(installment_feed: DataFrame) -> DataFrame:
    """Per applicant: payment rows, mean days paid after the due day, share paid late,
    share paid short and total paid over total due (map-side combined aggregates)."""
    paid_day, due_day = _number("DAYS_ENTRY_PAYMENT"), _number("DAYS_INSTALMENT")
    paid, due = _number("AMT_PAYMENT"), parse_amount("AMT_INSTALMENT").cast("double")
    return installment_feed.groupBy(F.col("SK_ID_CURR").alias("borrower_id")).agg(
        F.count(F.lit(1)).cast("double").alias("payment_rows"),
        F.avg(paid_day - due_day).alias("mean_days_after_due"),
        F.avg(F.when(paid_day > due_day, 1.0).when(paid_day.isNotNull(), 0.0)).alias("late_share"),
        F.avg(F.when(F.coalesce(paid, F.lit(0.0)) < due, 1.0).otherwise(0.0)).alias("underpaid_share"),
        F.try_divide(F.sum(F.coalesce(paid, F.lit(0.0))), F.sum(due)).alias("paid_ratio"),
    )


def features(fact: DataFrame, dim_borrowers: DataFrame, bureau_records: DataFrame,
             previous_loans: DataFrame, installment_feed: DataFrame) -> DataFrame:
    """One row per application with the label and every feature column.

    All sides grow with the borrowers, so they are merged where the rows are, never sent whole to every executor."""
    bureau = bureau_records.groupBy("borrower_id").agg(
        F.avg(F.when(F.col("overdue_amount") > 0, 1.0).otherwise(0.0)).alias("overdue_share")
    )
    prev = previous_loans.groupBy("borrower_id").agg(
        F.avg(F.when(F.col("contract_status") == "Refused", 1.0).otherwise(0.0)).alias("refused_share")
    )
    base = fact.join(dim_borrowers.select("borrower_id", "gender").hint("merge"), "borrower_id", "left") \
        .join(bureau.hint("merge"), "borrower_id", "left").join(prev.hint("merge"), "borrower_id", "left") \
        .join(payment_features(installment_feed).hint("merge"), "borrower_id", "left")
    days = F.col("years_employed")
    return base.select(
        "application_id", "borrower_id", F.col("target").cast("double").alias("label"),
        F.log1p(F.col("income").cast("double")).alias("log_income"),
        F.when(days != 365243, days.cast("double")).alias("employed_days"),
        F.when(days == 365243, 1.0).otherwise(0.0).alias("not_employed"),
        F.col("total_bureau_records").cast("double").alias("total_bureau_records"),
        F.log1p(F.col("total_credit_amount").cast("double")).alias("log_credit"),
        F.log1p(F.col("total_overdue_amount").cast("double")).alias("log_overdue"),
        F.col("active_credit_count").cast("double").alias("active_credit_count"),
        "overdue_share",
        F.col("previous_loan_count").cast("double").alias("previous_loan_count"),
        F.log1p(F.col("total_previous_loan_amount").cast("double")).alias("log_previous_amount"),
        "refused_share", "payment_rows", "mean_days_after_due", "late_share", "underpaid_share",
        "paid_ratio",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL_FEATURES],
    )


def is_holdout(borrower_id) -> F.Column:
    return (borrower_id % HOLDOUT_MODULUS) == 0


def pipeline() -> Pipeline:
    imputed = [f"{c}_i" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}_oh" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + onehot, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0),
    ])


def train(feature_rows: DataFrame, model_path: str) -> PipelineModel:
    """Fit on non-held-out applications only, store the fitted pipeline at
    ``model_path`` and return the stored copy (which scores without dragging the
    training summary into every task)."""
    training = feature_rows.filter(~is_holdout(F.col("borrower_id")))
    pipeline().fit(training).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def score(fitted: PipelineModel, feature_rows: DataFrame) -> DataFrame:
    scored = fitted.transform(feature_rows)
    return scored.select(
        "application_id", "borrower_id",
        vector_to_array("probability")[1].alias("default_probability"),
    )


def holdout_auc(fitted: PipelineModel, feature_rows: DataFrame) -> float:
    """Area under the ROC curve on the held-out applications."""
    held = fitted.transform(feature_rows.filter(is_holdout(F.col("borrower_id"))))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(held)


def default_probability(warehouse, model_path: str) -> DataFrame:
    """Train on the warehouse of one full load and score every fact row. The features are stored
    once, as every stage of the pipeline reads them again."""
    rows = features(
        warehouse.mart("fact_loan_applications"), warehouse.mart("dim_borrowers"),
        warehouse.base("bureau_records"), warehouse.base("previous_loans"),
        warehouse.feeds.installments,
    ).checkpoint()
    fitted = train(rows, model_path)
    return score(fitted, rows)
