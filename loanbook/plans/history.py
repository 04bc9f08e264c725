"""Every version of a borrower's attributes, with the time for which it was valid.

An extract that arrives late can split a version in two, also where both halves hold the same
values as before. So each delivery's observations (who had which values when) are stored, and
the versions of the borrowers in a delivery are made anew from all their observations. Other
borrowers are not touched: of each borrower the versions written last count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.operators.dedup import first_per_key
from loanbook.plans.cleaning import clean_application_with_time
from loanbook.plans.loading import WINNER_ORDER

ATTRIBUTES = {"gender": "code_gender", "income": "amt_income_total", "education": "name_education_type",
              "family_status": "name_family_status"}


def one_per_time(rows: DataFrame) -> DataFrame:
    """Cleaned application rows, one per borrower and extract time: the one that wins in a load."""
    keyed = rows.select(F.struct("sk_id_curr", "extracted_at").alias("key"), *WINNER_ORDER)
    return first_per_key(keyed, "key", WINNER_ORDER).select("key.*", *WINNER_ORDER)


def versions(seen: DataFrame) -> DataFrame:
    """The rows of ``one_per_time`` as versions: one for each time that an attribute differs
    from the time before."""
    seen = seen.select(F.col("sk_id_curr").alias("borrower_id"), *[F.col(c).alias(a) for a, c in ATTRIBUTES.items()], "extracted_at")
    by_time = Window.partitionBy("borrower_id").orderBy("extracted_at")
    values = F.struct(*ATTRIBUTES)
    begins = F.row_number().over(by_time) == 1
    changed = seen.withColumn("begins", begins | ~values.eqNullSafe(F.lag(values).over(by_time))).where("begins")
    return changed.select("borrower_id", *ATTRIBUTES, F.col("extracted_at").alias("valid_from"),
                          F.lead("extracted_at").over(by_time).alias("valid_to"))


class BorrowerHistory:
    """The stored history under ``root``, brought up to date one delivery at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.deliveries = spark, root.rstrip("/"), 0

    def _paths(self, name: str) -> list[str]:
        return [f"{self.root}/{name}/{number}" for number in range(self.deliveries)]

    def apply(self, application: DataFrame) -> None:
        """Fit a delivery of the application feed in, whatever its extract times; rows that
        came before change nothing."""
        path = f"{self.root}/observations/{self.deliveries}"
        one_per_time(clean_application_with_time(application)).write.parquet(path)
        new = self.spark.read.parquet(path)
        seen = self.spark.read.parquet(*self._paths("observations"), path)
        touched = seen.join(new.select("sk_id_curr").distinct(), "sk_id_curr", "left_semi")
        versions(one_per_time(touched)) \
            .withColumn("delivery", F.lit(self.deliveries)).write.parquet(f"{self.root}/versions/{self.deliveries}")
        self.deliveries += 1

    def read(self) -> DataFrame:
        """All versions of all borrowers; the current one has no ``valid_to``."""
        stored = self.spark.read.parquet(*self._paths("versions"))
        last = F.max("delivery").over(Window.partitionBy("borrower_id"))
        return stored.withColumn("last", last).where("delivery = last").drop("delivery", "last")
