"""Groups of values that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest value that each linked value can reach (``value``, ``first``).

    ``links`` holds pairs ``a``, ``b`` of one comparable type; nulls link nothing, and values
    without a link to another one are left out. Every step points the larger neighbours of a value
    at its smallest one, then the smaller ones, until nothing moves; long chains take few steps,
    each of which is stored, so that a lost executor costs one step."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(both.groupBy("a").agg(F.least("a", F.min("b")).alias("first")), "a").where("b > a") \
            .select(F.col("b").alias("a"), F.col("first").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("first"))
        smaller = larger.join(smallest, "a").where("b != first").select(F.col("b").alias("a"), F.col("first").alias("b"))
        moved = smaller.unionByName(smallest.select("a", F.col("first").alias("b"))).distinct().checkpoint()
        if moved.exceptAll(links).isEmpty() and links.exceptAll(moved).isEmpty():
            return links.select(F.col("a").alias("value"), F.col("b").alias("first")).unionByName(
                links.select(F.col("b").alias("value"), F.col("b").alias("first")).distinct())
        links = moved
