"""Dense row numbers in a global order, without pulling the table into one task.

``Window.orderBy`` without ``partitionBy`` moves the whole table into a single
partition. Instead the rows are range-partitioned on the ordering (Spark samples
the boundaries and finds each row's range by binary search), sorted within each
range, and numbered there: a row's position in its range comes from
``monotonically_increasing_id``, whose low bits count rows within a partition.
These positions are materialized once (the caller's staged write, or a reliable
checkpoint in ``spark.checkpoint.dir``), because range boundaries are sampled anew
on every execution; the per-range row counts then become offsets, at most one small
row per range, joined back by broadcast.

Rows equal in every ordering column are interchangeable here (callers order
either by a unique key or by all the columns they keep). A hash of the whole row is
the next ordering column, so a task that runs again deals different rows to the same
ranges; a random last one spreads a very large group of identical rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = "__range"
POSITION = "__position"
_SALT = "__order_salt"
_ROW_HASH = "__row_hash"


@dataclass(frozen=True)
class OrderKey:
    """One ordering column: ascending or descending, NULLs placed last or first."""

    name: str
    descending: bool = False
    nulls_last: bool = True

    def sort_order(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def _as_keys(order: list[str | OrderKey]) -> list[OrderKey]:
    return [o if isinstance(o, OrderKey) else OrderKey(o) for o in order]


def default_ranges(df: DataFrame) -> int:
    """Key ranges when a caller names none: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def positions_in_ranges(df: DataFrame, order: list[str | OrderKey], ranges: int | None = None,
                        seed: int = 17) -> DataFrame:
    """Add ``__range`` (0-based, in global order) and ``__position`` (0-based within
    the range) for the given order. One range shuffle and a sort within ranges.
    Materialize the result before :func:`assign_numbers` reads it: range boundaries are sampled anew on every execution."""
    keys = _as_keys(order)
    n_ranges = max(1, ranges or default_ranges(df))
    orders = [k.sort_order() for k in keys] + [F.col(_ROW_HASH).asc(), F.col(_SALT).asc()]
    ranged = (
        df.withColumns({_ROW_HASH: F.xxhash64(*[F.col(c) for c in df.columns]), _SALT: F.rand(seed)})
        .repartitionByRange(n_ranges, *orders)
        .sortWithinPartitions(*orders)
    )
    row_id = F.monotonically_increasing_id()
    part = F.spark_partition_id()
    return ranged.withColumn(RANGE, part).withColumn(
        POSITION, row_id - F.shiftleft(part.cast("bigint"), 33)
    ).drop(_ROW_HASH, _SALT)


def assign_numbers(positioned: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Turn range positions into dense numbers ``start, start+1, ...``.

    The per-range counts (one row per range) are collected, turned into offsets and
    broadcast back: the size is bounded by the number of ranges, not by the data."""
    spark = positioned.sparkSession
    counts = sorted((r[0], r[1]) for r in positioned.groupBy(RANGE).count().collect())
    offsets, acc = [], 0
    for rng, n in counts:
        offsets.append((rng, acc))
        acc += n
    if not offsets:
        return positioned.withColumn(id_col, F.lit(None).cast("bigint")).drop(RANGE, POSITION)
    table = spark.createDataFrame(offsets, f"{RANGE} int, __offset bigint")
    numbered = positioned.join(F.broadcast(table), RANGE).withColumn(
        id_col, (F.col("__offset") + F.col(POSITION) + F.lit(start)).cast("bigint")
    )
    return numbered.drop(RANGE, POSITION, "__offset")


def number_rows(df: DataFrame, order: list[str | OrderKey], id_col: str, start: int = 1,
                ranges: int | None = None, seed: int = 17) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in the given order.

    ``ranges`` defaults to the shuffle partition count. The positions are written once
    to the session's checkpoint folder, which also cuts the lineage, so the counts and
    the numbers read the same rows. The numbering does not depend on the number or
    layout of input partitions, except among rows equal in all ordering columns, which
    are interchangeable."""
    return assign_numbers(positions_in_ranges(df, order, ranges, seed).checkpoint(eager=True), id_col, start)


def ntile_from_number(row_number: Column, n: int, buckets: int) -> Column:
    """Bucket 1..buckets of row ``i`` of ``n`` as SQL ``ntile`` assigns it: the first
    ``n mod buckets`` buckets hold one row more than the others."""
    q, r = divmod(n, buckets)
    big = r * (q + 1)
    if q == 0:
        return row_number.cast("int")
    return F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1).otherwise(
        F.floor((row_number - big - 1) / q) + r + 1
    ).cast("int")
