"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of their projection on a
random direction. Vectors near a split go to both sides, so close ones rarely part, and
several trees make up for those that do. Only vectors that share a leaf are compared,
exactly and as whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.links import connected_components, in_pair_blocks, smallest_linked

_NODE_BITS = 48


class Forest:
    """Random directions and, per node, the projection where it splits."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, spill: float, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.spill, self.directions, self.splits = spill, draw.normal(size=(trees, depth, max(sample.shape[1], 1))), []
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        for tree in self.directions:
            node, levels = np.zeros(len(sample), np.int64), []
            for direction in tree:
                place = sample @ direction
                middle = float(np.median(place)) if len(place) else 0.0
                splits = {-1: middle}  # for nodes that the sample hardly reaches
                order = np.argsort(node, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                    if len(own) >= 16:
                        splits[int(node[own[0]])] = float(np.median(place[own]))
                levels.append((np.array(sorted(splits)), np.array([splits[n] for n in sorted(splits)])))
                node = 2 * node + (place > self._split(levels[-1], node))
            self.splits.append(levels)

    @staticmethod
    def _split(level: tuple[np.ndarray, np.ndarray], node: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(level[0], node), len(level[0]) - 1)
        return level[1][np.where(level[0][at] == node, at, 0)]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows and leaves of all vectors; a vector can be in several leaves of a tree."""
        rows, leaves = [], []
        for t, levels in enumerate(self.splits):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for direction, level in zip(self.directions[t], levels):
                place = (vectors @ direction[:vectors.shape[1]])[row]
                split = self._split(level, node)
                left, right = place <= split + self.spill, place > split - self.spill
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node + (t << _NODE_BITS))
        return np.concatenate(rows), np.concatenate(leaves)


def _compare(threshold: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links within one leaf, or between two blocks of it. A pair that also shares an
        earlier leaf is counted there."""
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        own, leaf = group["own"].to_numpy(), group["leaf"].iloc[0]
        vectors = np.stack(group["vector"].to_numpy())
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            linked &= own[:, None] != own[None, :]
        near = np.flatnonzero(linked.any(axis=1))
        linked, ids, copies = linked[np.ix_(near, near)], ids[near], copies[near]
        earlier = [np.asarray(x)[np.asarray(x) < leaf] for x in group["leaves"].iloc[near]]
        known, which = np.unique(np.concatenate([*earlier, np.empty(0, np.int64)]), return_inverse=True)
        held = np.zeros((len(near), len(known)), np.float32)
        held[np.repeat(np.arange(len(near)), [len(e) for e in earlier]), which] = 1
        counted = linked & (held @ held.T == 0)
        return pd.DataFrame({"id": ids, "links": counted @ copies, "root": smallest_linked(linked, ids)})

    return compare


def link_similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                         threshold: float = 0.98, trees: int = 3, leaf_rows: int = 256, sample_rows: int = 5_000,
                         block_rows: int = 1_024) -> DataFrame:
    """One row per vector id: ``n_links`` (other vectors of the same label with a cosine of
    at least ``threshold``), ``component_id`` (the smallest id that links reach) and ``kept``.

    Vectors that are null, empty or zero, or hold null or non-finite numbers, link with
    nothing, and neither do those without label or of another length. Rows repeated with
    the same id count as one; rows without id are left out. ``sample_rows`` vectors set
    where the trees split; every vector is indexed. A split spills vectors whose projection
    is within a tenth of the greatest distance of a link, so at 64 dimensions a pair at the
    threshold parts in all of three trees about once in ten thousand cases."""
    spark = vectors.sparkSession
    everyone = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector")).dropDuplicates(["id"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = everyone.where(F.col("label").isNotNull() & finite & (norm > 0) & (norm < float("inf")))
    hashed = usable.select("*", F.xxhash64("label", "vector").alias("h1"), F.xxhash64(F.lit(1), "label", "vector").alias("h2"),
                           F.transform("vector", lambda x: x / norm).alias("unit"))
    # equal vectors are compared once, however many there are
    distinct = hashed.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                              F.first("label").alias("label"), F.first("unit").alias("vector")).checkpoint()
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").collect()
    width = max((len(r["vector"]) for r in sample), default=1)
    rows = np.array([r["vector"] for r in sample if len(r["vector"]) == width]).reshape(-1, width)
    longest = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    depth = int(np.ceil(np.log2(max(n / leaf_rows, 1))))
    forest = spark.sparkContext.broadcast(vars(Forest(np.pad(rows, ((0, 0), (0, longest - width))), trees, depth,
                                                      spill=0.1 * float(np.sqrt(2 - 2 * threshold)))))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Forest.__new__(Forest)
        vars(index).update(forest.value)
        for batch in batches:
            held = batch.column("vector").to_pylist()
            found = [[] for _ in held]
            for size in {len(v) for v in held}:
                at = np.array([i for i, v in enumerate(held) if len(v) == size])
                for row, leaf in zip(*index.leaves(np.array([held[i] for i in at]))):
                    found[at[row]].append(leaf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([sorted(f) for f in found], pa.list_(pa.int64()))],
                                             [*batch.schema.names, "leaves"])

    routed = distinct.select("id", "label", "copies", "vector").mapInArrow(
        route, "id long, label string, copies long, vector array<double>, leaves array<long>").checkpoint()
    entries = routed.select("*", F.size("vector").alias("length"), F.explode("leaves").alias("leaf"))
    keys = ["label", "length", "leaf"]
    blocks = [*keys, "low", "high"]
    # dealt out by block, or a leaf's blocks would stay in the task that counted the leaf
    compared = in_pair_blocks(entries, keys, "id", block_rows).repartition(*blocks).groupBy(*blocks).applyInPandas(
        _compare(threshold), "id long, links long, root long").checkpoint()
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = distinct.join(links, "id", "left").join(components, "id", "left").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).checkpoint()
    joined = hashed.select("id", "h1", "h2").join(groups, ["h1", "h2"]).select("id", "n_links", "component_id")
    return everyone.select("id").join(joined, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
