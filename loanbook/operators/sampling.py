"""Seeded samples of an exact size.

``DataFrame.sample`` only approximates the requested fraction. Here every row
gets a 64-bit hash of the seed, a salt (the feed name) and its own contents;
rows are numbered in hash order with the distributed row number and the first
``round(fraction * n)`` are kept. The choice depends only on seed, salt and row
contents, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.numbering import number_rows

_HASH = "__sample_hash"
_RN = "__sample_rn"


def sample_exact(df: DataFrame, fraction: float, seed: int = 42, salt: str = "") -> DataFrame:
    """Exactly ``round(fraction * n)`` distinct input rows (Python rounding, as the
    load's sampling step uses), chosen by seeded content hash."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = df.columns
    n = df.count()
    k = round(fraction * n)
    if k == n:
        return df
    hashed = df.withColumn(
        _HASH, F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in cols])
    )
    numbered = number_rows(hashed, [_HASH, *cols], _RN)
    return numbered.filter(F.col(_RN) <= k).select(*cols)


def choose_rows(df: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Up to ``k`` rows of a small, bounded input, the same ones on every run:
    the ``k`` smallest by seeded content hash, ties broken by content."""
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.orderBy(key, *[F.col(c).asc_nulls_last() for c in cols]).limit(k)
