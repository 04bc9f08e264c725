"""How many different borrowers the feeds saw in any range of months.

Distinct counts of months can't be added, as borrowers return. Each month is stored as a
sketch instead: a summary of fixed size that can be merged with those of other months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.schemas import FEEDS
from loanbook.sources.feeds import Feeds

# 2^16 registers, 64 KB a sketch: a standard error of 0.4 %, so 3 % is over seven times that.
SKETCH_BITS = 16


def store_months(feeds: Feeds, folder: str) -> None:
    """Add a sketch of the borrowers of every feed and month (UTC) in ``feeds`` to ``folder``.

    Earlier months are not read. A delivery stored twice, or a late one for a month that is
    stored already, adds a further sketch, which changes nothing but what it newly saw."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    monthly = [
        feed.where("extracted_at is not null").groupBy(F.lit(name).alias("feed"), F.date_format(day, "yyyy-MM").alias("month"))
        .agg(F.hll_sketch_agg("SK_ID_CURR", SKETCH_BITS).alias("borrowers")) for name, feed in feeds.by_name().items()]
    reduce(DataFrame.unionByName, monthly).write.mode("append").parquet(folder)


def borrowers_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """The estimated number of borrowers per feed and range of stored months, from the sketches alone.

    Both ends of a range are months in which any feed has rows; a feed without rows has 0 borrowers.
    A range takes the merged sketch of the range that is one month shorter."""
    stored = spark.read.schema("feed string, month string, borrowers binary").parquet(folder)
    every_feed = stored.select("month").distinct().select(F.explode(F.array(*map(F.lit, FEEDS))).alias("feed"), "month")
    months = every_feed.join(stored.groupBy("feed", "month").agg(F.hll_union_agg("borrowers").alias("borrowers")), ["feed", "month"], "left")
    in_order = Window.partitionBy("feed").orderBy("month")
    ranges = months.withColumn("first_months", F.collect_list("month").over(in_order)).withColumn("first_month", F.explode("first_months"))
    longer = Window.partitionBy("feed", "first_month").orderBy("month")
    merged = F.hll_union_agg("borrowers").over(longer)
    return ranges.select("feed", "first_month", F.col("month").alias("last_month"),
                         F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("bigint").alias("borrowers"))
