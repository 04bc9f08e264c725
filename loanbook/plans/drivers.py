"""Ranking attributes by how well they separate defaulted from repaid applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXT = ("gender", "education", "family_status", "occupation_type")
NUMBERS = ("income", "years_employed", "total_credit_amount", "total_overdue_amount", "active_credit_count",
           "previous_loan_count")


def _tenths(counted: DataFrame) -> DataFrame:
    """Counts per attribute and number as counts per tenth of the attribute's rows.

    Equal numbers share a group. The running count is made within key ranges and shifted by
    the ranges before, so no task sees a whole attribute."""
    ranged = counted.repartitionByRange("attribute", "number").withColumn("range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("attribute", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("attribute").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("attribute", "range").agg(F.sum("applications").alias("held")).select(
        "attribute", "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("smaller"),
        F.sum("held").over(Window.partitionBy("attribute")).alias("rows"))
    smaller = F.col("smaller") + F.coalesce(F.sum("applications").over(within), F.lit(0))
    return ranged.join(ranges, ["attribute", "range"]).withColumn("smaller", smaller).select(
        "attribute", F.expr("1 + 10 * smaller div rows").cast("string").alias("value"), "applications", "defaults")


def default_drivers(fact: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Weight of evidence of every value or tenth of ten attributes, strongest attribute first.

    ``fact`` holds one row per application, ``borrowers`` their gender. Missing values are a
    group of their own with a null ``value``. Both measures are null if nothing was repaid or
    nothing defaulted."""
    rows = fact.join(borrowers.select("borrower_id", "gender"), "borrower_id", "left")
    default = F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).alias("defaults")

    def counts(columns: tuple[str, ...], kind: str, name: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast(kind).alias(name)) for c in columns])
        return rows.select("target", F.explode(values).alias("v")).groupBy("v.attribute", f"v.{name}").agg(
            F.count(F.lit(1)).alias("applications"), default)

    numbers = counts(NUMBERS, "decimal(38,2)", "number").checkpoint()
    missing = numbers.where("number is null").select("attribute", F.lit(None).cast("string").alias("value"), "applications", "defaults")
    groups = counts(TEXT, "string", "value").unionByName(missing).unionByName(_tenths(numbers.where("number is not null"))) \
        .groupBy("attribute", "value").agg(F.sum("applications").alias("applications"), F.sum("defaults").alias("defaults"))
    whole = Window.partitionBy("attribute")
    repaid, defaulted = F.sum(F.col("applications") - F.col("defaults")).over(whole), F.sum("defaults").over(whole)
    good = (F.col("applications") - F.col("defaults") + 0.5) / F.nullif(repaid, F.lit(0))
    bad = (F.col("defaults") + 0.5) / F.nullif(defaulted, F.lit(0))
    shares = groups.withColumn("good", good).withColumn("bad", bad).withColumn("weight_of_evidence", F.log(F.col("good") / F.col("bad")))
    value = F.sum((F.col("good") - F.col("bad")) * F.col("weight_of_evidence")).over(whole)
    return shares.withColumn("information_value", value).select(
        "attribute", "value", "applications", "defaults", "weight_of_evidence", "information_value") \
        .orderBy(F.desc("information_value"), "attribute", "value")
