"""Toxicity scores from the nearest labelled examples.

Labelled texts become TF-IDF vectors over the words that tell the labels apart, each
weighted by how surely it does, so that a few examples are enough to learn from. An
inverted index in blocks finds the nearest examples exactly without reading most entries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.columns import Reader, with_text_columns
from loanbook.llm.words import ALPHANUMERIC, read_words


def _term_counts(text_col: str, terms: np.ndarray | None) -> Callable[[], Reader]:
    """Each text's distinct words, or those among the sorted ``terms``, with how often they occur."""

    def read(rows: pa.RecordBatch) -> list:
        words = read_words(rows.column(text_col), ALPHANUMERIC)
        found = []
        for i in range(rows.num_rows):
            own = words.of(i)
            if terms is not None:
                own = own[np.searchsorted(terms, own, "right") > np.searchsorted(terms, own)]
            found.append(np.unique(own, return_counts=True))
        return [pa.array([w.view(np.int64) for w, _ in found], pa.list_(pa.int64())),
                pa.array([n for _, n in found], pa.list_(pa.int64()))]

    return lambda: read


def _telling_terms(examples: DataFrame, min_lift: float) -> DataFrame:
    """Words whose share of toxic texts differs from the overall one by a factor of at least
    ``min_lift``, with their evidence, a likelihood ratio (G). It must be more than a word
    has that occurs in a single text, since that word may be there by chance."""
    totals = examples.agg(F.count("*"), F.sum("toxic")).first()
    rate = min(max((totals[1] or 0) / max(totals[0], 1), 1e-6), 1 - 1e-6)
    per_term = with_text_columns(examples, "text", "terms array<long>, times array<long>", _term_counts("text", None)) \
        .select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(
            F.count("*").alias("texts"), F.sum("toxic").alias("bad"))
    bad, good = F.col("bad"), F.col("texts") - F.col("bad")

    def part(n: Column, share: float) -> Column:
        return F.when(n > 0, n * F.log(n / (F.col("texts") * share))).otherwise(0.0)

    single = -2 * np.log(min(rate, 1 - rate)) * (1 + 1e-9)
    lift = (bad + rate) / (F.col("texts") + 1) / rate
    return per_term.withColumn("evidence", 2 * (part(bad, rate) + part(good, 1 - rate))) \
        .where((F.col("evidence") > single) & (F.greatest(lift, 1 / lift) >= min_lift)).select("term", "texts", "evidence")


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 min_lift: float = 2.0) -> dict:
    """An index of labelled examples, as plain values for :func:`score_toxicity`.

    ``labelled`` is a bounded sample (see :func:`sample_labels`) with labels 0 and 1;
    rows without id or label are left out, a null text has no words. Examples without any
    telling word only set the score of such texts."""
    examples = labelled.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("example"), F.col(text_col).alias("text"),
        F.col(label_col).cast("long").alias("toxic")).checkpoint()
    terms = _telling_terms(examples, min_lift).toPandas()
    hashes = terms["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    rows = with_text_columns(examples, "text", "terms array<long>, times array<long>", _term_counts("text", hashes)) \
        .select("example", "toxic", "terms", "times").orderBy("example").toArrow().to_pylist()
    idf = np.log((1 + len(rows)) / (1 + terms["texts"].to_numpy(float))) + 1
    empty = [r["toxic"] for r in rows if not r["terms"]]
    full = [r for r in rows if r["terms"]]
    model = {
        "terms": hashes, "weights": (idf * terms["evidence"].to_numpy(float))[order],
        "examples": [r["example"] for r in full], "toxic": np.array([r["toxic"] for r in full], float),
        "vectors": [(np.array(r["terms"], np.int64).view(np.uint64), np.array(r["times"], float)) for r in full],
        "prior": (sum(empty) + 0.5) / (len(empty) + 2)}
    return model | {"calibration": _calibration(model, empty)}


def _log_odds(votes: np.ndarray) -> np.ndarray:
    votes = np.clip(votes, 1e-4, 1 - 1e-4)
    return np.log(votes / (1 - votes))


def _calibration(model: dict, empty: list[int], k: int = 15, rows: int = 2_000) -> tuple[float, float]:
    """Slope and offset that turn the log odds of a vote into those of the label.

    Fitted to what up to ``rows`` examples get from the others, and to the labels of those
    without telling words, with smoothed targets so that few examples give careful scores."""
    index, step = ExampleIndex(model), max(1, -(-len(model["vectors"]) // rows))
    votes = [index.vote(*model["vectors"][i], model["prior"], k, but=i)[0] for i in range(0, len(model["vectors"]), step)]
    x = _log_odds(np.array([*votes, model["prior"], model["prior"]]))
    toxic = np.concatenate([model["toxic"][::step], [1, 0]])
    times = np.concatenate([np.ones(len(votes)), np.array([sum(empty), len(empty) - sum(empty)]) / step])
    bad, good = times @ toxic, times @ (1 - toxic)
    target = np.where(toxic == 1, (bad + 1) / (bad + 2), 1 / (good + 2))
    points, fit = np.stack([x, np.ones(len(x))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-fit @ points))
        # held a little towards leaving votes as they are, so it is defined for any examples
        slope = points @ (times * (chance - target)) + 0.1 * (fit - [1, 0])
        fit = fit - np.linalg.solve((points * times * chance * (1 - chance)) @ points.T + 0.1 * np.eye(2), slope)
    return (float(fit[0]), float(fit[1])) if np.isfinite(fit).all() and fit[0] > 0 else (1.0, 0.0)


def sample_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", rows: int = 20_000) -> DataFrame:
    """At most ``rows`` labels (id and label), the same ones for the same table."""
    return labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, label_col) \
        .orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col).limit(rows)


class ExampleIndex:
    """Exact nearest examples by TF-IDF cosine, from postings in blocks with stored maxima.

    A block holds the entries of a term for ``block`` consecutive examples and the highest
    weight among them. The maxima of a text's terms bound every cosine in a block of examples,
    so blocks are read in the order of their bounds until none can hold a nearer example."""

    def __init__(self, model: dict, block: int = 32):
        self.terms, self.term_weights, self.toxic, self.block = model["terms"], model["weights"], model["toxic"], block
        vectors = [self.vector(*v) for v in model["vectors"]]
        terms = np.concatenate([np.empty(0, np.int64), *(at for at, _ in vectors)])
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        self.examples = np.repeat(np.arange(len(vectors)), np.array([len(at) for at, _ in vectors], np.int64))[order]
        self.weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])[order]
        blocks = self.examples // block
        first = np.flatnonzero(np.append(len(terms) > 0, (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1]))[:len(terms)])
        self.entries = np.append(first, len(terms))  # where each block of postings starts
        self.block_of, self.maxima = blocks[first], np.maximum.reduceat(self.weights, first) if len(first) else np.empty(0)
        self.starts = np.searchsorted(terms[first], np.arange(len(self.terms) + 1))  # the blocks of each term

    def vector(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.terms, terms)
        weights = (1 + np.log(times)) * self.term_weights[at]
        return at, weights / np.sqrt((weights ** 2).sum())

    def nearest(self, terms: np.ndarray, times: np.ndarray, k: int, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples other than ``but`` and their cosines, the earlier one on a tie."""
        at, weights = self.vector(terms, times)
        held, owner = _ranges(self.starts[at], self.starts[at + 1])
        bounds = np.bincount(self.block_of[held], self.maxima[held] * weights[owner])
        order = np.argsort(-bounds, kind="stable")
        near, cosines, read, step = np.empty(0, np.int64), np.empty(0), 0, 8
        while read < len(order) and bounds[order[read]] > 0:
            if len(near) == k and bounds[order[read]] < cosines[-1] - 1e-12:
                break
            wanted = np.zeros(len(bounds), bool)
            wanted[order[read:read + step]] = True
            chosen = wanted[self.block_of[held]]
            postings, which = _ranges(self.entries[held[chosen]], self.entries[held[chosen] + 1])
            found = np.bincount(self.examples[postings], self.weights[postings] * weights[owner[chosen]][which])
            more = np.flatnonzero(found)
            more = more[more != but]
            near, cosines = np.append(near, more), np.append(cosines, found[more])
            best = np.lexsort((near, -cosines))[:k]
            near, cosines, read, step = near[best], cosines[best], read + step, step * 2
        return near, cosines

    def vote(self, terms: np.ndarray, times: np.ndarray, prior: float, k: int, but: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic votes, each weighted by its cosine, next to one vote of the
        ``prior``; with the examples that voted and their cosines."""
        near, cosines = self.nearest(terms, times, k, but) if len(terms) else (np.empty(0, np.int64), np.empty(0))
        return (prior + cosines @ self.toxic[near]) / (1 + cosines.sum()), near, cosines


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some ranges, one range after the other, and the range of each."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), owner


def score_toxicity(docs: DataFrame, model: dict, text_col: str = "text", k: int = 15) -> DataFrame:
    """``docs`` with ``score``, the chance that a text is toxic, and ``evidence``, the ids
    and cosines of the examples that voted.

    Each of the ``k`` nearest examples votes with its cosine, next to one vote of the
    share of toxic ones among examples without telling words, which alone decides for null
    and empty texts. A calibration learned from the examples turns votes into chances.
    Columns named like the added ones are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Reader:
        parts = shared.value
        index, count = ExampleIndex(parts), _term_counts(text_col, parts["terms"])()
        slope, offset = parts["calibration"]

        def read(rows: pa.RecordBatch) -> list:
            votes, evidence = [], []
            for terms, times in zip(*(column.to_pylist() for column in count(rows))):
                vote, near, cosine = index.vote(np.array(terms, np.int64).view(np.uint64), np.array(times, float), parts["prior"], k)
                votes.append(vote)
                evidence.append([{"example": parts["examples"][i], "cosine": c} for i, c in zip(near, cosine)])
            kind = pa.list_(pa.struct([("example", pa.string()), ("cosine", pa.float64())]))
            scores = 1 / (1 + np.exp(-(slope * _log_odds(np.array(votes, float)) + offset)))
            return [pa.array(scores, pa.float64()), pa.array(evidence, kind)]

        return read

    return with_text_columns(docs, text_col, "score double, evidence array<struct<example string, cosine double>>", start)
