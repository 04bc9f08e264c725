"""Links between rows: comparing large groups in blocks, and the components that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_pair_blocks(rows: DataFrame, keys: list[str], id_col: str, size: int) -> DataFrame:
    """Split groups of more than ``size`` rows so that every two rows of a group meet in one task.

    Each row gets a block of its group (``own``) and is repeated for each pair of blocks
    (``low``, ``high``) that holds its own; groups of up to ``size`` rows are one pair."""
    large = rows.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > size) \
        .withColumn("blocks", F.ceil(F.col("n") / size * 2).cast("int")).drop("n").checkpoint()
    counted = rows.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = counted.withColumn("own", F.pmod(F.xxhash64(F.lit(7), id_col), "blocks").cast("int"))
    return own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *rows.columns, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def map_groups(rows: DataFrame, keys: list[str], change: Callable[[dict[str, np.ndarray]], dict], schema: str) -> DataFrame:
    """Apply ``change`` to the columns of each group of integer keys.

    Spark's grouped maps spend more on starting a call than small groups take. Here the
    rows of a task arrive sorted by key and are cut where a key changes; a task holds one
    group at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rest = [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            names = table.column_names
            key = np.stack([table.column(k).to_numpy() for k in keys])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            if len(cuts):
                yield from results(table.slice(0, cuts[-1]), cuts[:-1])
                table = table.slice(cuts[-1])
            rest = table
        if names and rest.num_rows:
            yield from results(rest, np.empty(0, np.int64))

    def results(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = {c: table.column(c).to_numpy() for c in table.column_names}
        edges = [0, *cuts.tolist(), table.num_rows]
        found = [change({c: v[a:b] for c, v in columns.items()}) for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_pydict({c: np.concatenate([f[c] for f in found]) for c in found[0]})

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id it reaches."""
    ids = ids.copy()
    first, second = np.nonzero(linked)
    while True:
        lower = ids.copy()
        np.minimum.at(lower, first, ids[second])
        if (lower == ids).all():
            return ids
        ids = lower


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``; the component is the
    smallest id that links reach.

    Every round hangs the neighbours of each id below the smallest of them, first the
    larger ones, then the smaller ones, until each component is a star. Links stay as
    many as before, and the neighbours of one id are never gathered."""

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges (u, v), v below u, with the chosen side of each neighbourhood moved."""
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
        lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        joined = around.join(lowest, "u")
        moved = joined.where("v > u") if larger else joined
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
        return (moved if larger else moved.unionByName(lowest.select("u", F.col("m").alias("v")))).where("u != v").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = hang(hang(edges, larger=True), larger=False).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
