"""Equal-width histograms computed on the cluster.

Two scalars (minimum and maximum) come back to the driver; every row then
gets its bin from integer arithmetic (cents for money, days for day counts),
so bin edges never suffer from floating-point drift, and the counting is a
grouped aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

HISTOGRAM_SCHEMA = "bin int, bin_low double, bin_high double, count bigint"


def _units(df: DataFrame, column: str):
    """The value as an exact integer: cents for a 2-decimal column, else itself."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, DecimalType) or dtype.simpleString() == "double":
        scale = dtype.scale if isinstance(dtype, DecimalType) else 2
        return (F.col(column) * (10 ** scale)).cast("decimal(38,0)"), 10 ** scale
    return F.col(column).cast("decimal(38,0)"), 1


def equal_width_histogram(df: DataFrame, column: str, nbins: int, series: str | None = None) -> DataFrame:
    """Count non-null values of ``column`` in ``nbins`` equal-width bins over
    [min, max] (the last bin closed), optionally per ``series``; empty bins omitted.

    A value ``x`` falls in bin ``floor((x - lo) * nbins / (hi - lo))`` capped at
    ``nbins - 1``; all values share bin 0 when ``hi = lo``.
    """
    units, scale = _units(df, column)
    vals = df.select(*([F.col(series)] if series else []), units.alias("__x")).filter(
        F.col("__x").isNotNull()
    )
    stats = vals.agg(F.min("__x").alias("lo"), F.max("__x").alias("hi")).first()
    lo, hi = stats.lo, stats.hi
    keys = [series] if series else []
    if lo is None:
        schema = (f"{series} {df.schema[series].dataType.simpleString()}, " if series else "") + HISTOGRAM_SCHEMA
        return df.sparkSession.createDataFrame([], schema)
    lo, hi = int(lo), int(hi)
    width = hi - lo
    if width == 0:
        bin_col = F.lit(0)
    else:
        offset = (F.col("__x") - F.lit(lo)).cast("decimal(38,0)") * nbins
        exact_floor = ((offset - offset % width) / width).cast("bigint")
        bin_col = F.least(exact_floor, F.lit(nbins - 1))
    counted = vals.withColumn("bin", bin_col.cast("int")).groupBy(*keys, "bin").count()
    lo_u, width_u = lo / scale, width / scale
    return counted.select(
        *keys,
        "bin",
        (F.lit(lo_u) + F.col("bin") * F.lit(width_u) / nbins).cast("double").alias("bin_low"),
        (F.lit(lo_u) + (F.col("bin") + 1) * F.lit(width_u) / nbins).cast("double").alias("bin_high"),
        F.col("count").cast("bigint"),
    ).orderBy(*keys, "bin")
