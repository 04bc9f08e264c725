"""Row dedup and winner-per-key selection that survive skewed keys.

Both are aggregations, so Spark combines rows map-side before the shuffle: a
key that holds a third of all rows leaves each map task as one partial row
instead of landing on one reducer as a third of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.parsing import missing_as_null, number_key


def comparison_key(df: DataFrame, columns: list[str], numeric_text: set[str] | frozenset[str]) -> list[Column]:
    """One key column per read column: numbers compare by value, NA tokens equal NULL,
    other text is compared exactly; typed columns compare as they are."""
    out = []
    for c in columns:
        dtype = df.schema[c].dataType.simpleString()
        if dtype != "string":
            out.append(F.col(c).alias(f"__k_{c}"))
        elif c in numeric_text:
            out.append(number_key(c).alias(f"__k_{c}"))
        else:
            out.append(missing_as_null(c).alias(f"__k_{c}"))
    return out


def distinct_rows(
    df: DataFrame, columns: list[str], numeric_text: set[str] | frozenset[str], count_col: str | None = None
) -> DataFrame:
    """One row per distinct combination of ``columns`` under :func:`comparison_key`.

    The smallest raw text of each column within a group is kept (members differ
    only in how a number or a missing value is spelled). With ``count_col`` the number of input
    rows of each group is added.
    """
    keyed = df.select(*comparison_key(df, columns, numeric_text), *columns)
    key_names = [f"__k_{c}" for c in columns]
    aggs = [F.min(c).alias(c) for c in columns]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return keyed.groupBy(*key_names).agg(*aggs).select(*columns, *([count_col] if count_col else []))


def distinct_normalized(
    df: DataFrame, columns: list[str], numeric_text: set[str] | frozenset[str]
) -> DataFrame:
    """Distinct rows over ``columns`` as their comparison keys, under the original
    column names: NA tokens become NULL and numbers their canonical text, which
    parses to the same value as any spelling of it.

    Grouping by the keys alone (no aggregate over raw text) keeps the dedup a hash
    aggregate with map-side combining; carrying raw text would force a sort-based
    aggregate."""
    keys = comparison_key(df, columns, numeric_text)
    return df.select(*keys).distinct().select(
        *[F.col(f"__k_{c}").alias(c) for c in columns]
    )


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row per ``key`` in ascending ``order`` (NULLs last, text by code point).

    Computed as a ``min`` over a struct, so the choice is the same on every run and
    partitioning, and is made with a map-side partial aggregate.
    """
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    others = [c for c in df.columns if c != key and c not in order]
    for c in others:
        fields.append(F.col(c).alias(c))
    best = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("__best"))
    return best.select(
        key,
        *[F.col(f"__best.v{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"__best.{c}").alias(c) for c in others],
    ).select(*df.columns)
