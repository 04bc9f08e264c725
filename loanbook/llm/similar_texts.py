"""Groups of texts that share most of their word n-grams, found exactly.

Each distinct set of n-grams is indexed under its rarest ones. The list of an n-gram is
kept per range of set sizes and holds only entries early enough in their sets to belong
to a link; the rest is skipped. Small bit patterns show which sets of a list cannot link.
The others are compared with one of them first; that answer settles most other pairs
without another comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.columns import Reader, with_text_columns
from loanbook.llm.links import connected_components, in_pair_blocks, map_groups, smallest_linked
from loanbook.llm.words import SPACE_SEPARATED, mix, pieces, read_words, shingle_hashes

_BUCKETS = 1 << 16
_MARKS = 1 << 20


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]]


def _sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    words = read_words(texts, SPACE_SEPARATED)
    return [_distinct(shingle_hashes(words.of(i), shingle)) for i in range(len(texts))]


def _name(own: np.ndarray) -> int | None:
    """A 64-bit name for a set; the empty one has none."""
    if not len(own):
        return None
    return int((mix(own).sum(dtype=np.uint64) ^ mix(np.array([len(own)], np.uint64))[0]).astype(np.int64))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(_BUCKETS)).astype(np.int64)


def _bucket_counts(docs: DataFrame, shingle: int) -> np.ndarray:
    """How many n-grams of all texts fall into each of a fixed number of buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for part in pieces(batch.column("text")):
                sets = _sets(batch.column("text")[part.start:part.stop], shingle)
                total += np.bincount(_bucket(np.concatenate(sets)), minlength=_BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _parities(own: np.ndarray) -> bytes:
    """One bit per remainder: whether an odd number of elements has it. At least one bit per element."""
    size = 1 << max(6, len(own).bit_length())
    return np.packbits(np.bincount((own % np.uint64(size)).astype(np.int64), minlength=size).astype(np.uint8) & 1).tobytes()


def _screen(threshold: Fraction) -> Callable[[dict], dict]:
    top, bottom = threshold.numerator, threshold.denominator

    def screen(group: dict) -> dict:
        """The sets of a list that may link with another. Every differing bit stands for an
        element that only one of two sets has, which bounds what they share."""
        width = min(map(len, group["bits"]))
        # remainders of a larger power of two fold onto those of a smaller one
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint8).reshape(-1, width)) for b in group["bits"]])
        equal = np.zeros((len(bits), len(bits)), np.float32)
        for start in range(0, width, 512):
            signs = 1 - 2 * np.unpackbits(bits[:, start:start + 512], axis=1).astype(np.float32)
            equal += signs @ signs.T
        both = group["n"][:, None] + group["n"][None, :]
        most = (both - (8 * width - equal) / 2) / 2
        own = group["size_range"] == group["range"]  # two others meet in their own range's list
        open_pairs = ((bottom + top) * most >= top * both) & (own[:, None] | own[None, :])
        np.fill_diagonal(open_pairs, False)
        kept = open_pairs.any(axis=1)
        return {c: group[c][kept] for c in ("first", "range", "set")}

    return screen


def _compare(threshold: Fraction) -> Callable[[dict], dict]:
    top, bottom = threshold.numerator, threshold.denominator

    def overlaps(sets: list[np.ndarray]) -> np.ndarray:
        """How many elements each two sets share."""
        names, which, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.cumsum(n > 1) - 1
        common = n[which] > 1
        owner, column = owner[common], column[which[common]]
        total = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int((n > 1).sum()), 8192):
            inside = (column >= start) & (column < start + 8192)
            held = np.zeros((len(sets), 8192), np.float32)
            held[owner[inside], column[inside] - start] = 1
            total += held @ held.T
        return total.astype(np.int64)

    def compare(group: dict) -> dict:
        """For each set its smallest partner, directly or through others of the group."""
        ids, sets = group["set"], group["elements"]
        size = np.array([len(s) for s in sets])
        base = int(size.argmax())
        with_base = np.array([np.isin(s, sets[base], assume_unique=True).sum() for s in sets])
        both, outside = size[:, None] + size[None, :], size - with_base
        # x and y share at least what their overlaps with the base force, and at most what they leave room for
        least = with_base[:, None] + with_base[None, :] - size[base]
        most = np.minimum.outer(with_base, with_base) + np.minimum.outer(outside, outside)
        linked = (bottom + top) * least >= top * both
        open_pairs = ~linked & ((bottom + top) * most >= top * both)
        np.fill_diagonal(open_pairs, False)
        rest = np.flatnonzero(open_pairs.any(axis=1))
        if len(rest):
            exact = (bottom + top) * overlaps([sets[i] for i in rest]) >= top * both[np.ix_(rest, rest)]
            linked[np.ix_(rest, rest)] |= exact
        return {"a": ids, "b": smallest_linked(linked, ids)}

    return compare


def group_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                        threshold: float = 0.8, block_rows: int = 512) -> DataFrame:
    """One row per document id: ``n_shingles``, the size of its set, and ``component_id``,
    the smallest id that links reach.

    A set holds the distinct runs of ``shingle`` words (separated by ASCII white space, A-Z
    in lower case); a shorter text is one run. Two documents link when the Jaccard
    similarity of their sets is at least ``threshold`` (0 to 1, taken as written in
    decimal). Null texts and texts without words have empty sets and link with nothing.
    Rows without id are left out; of rows repeated with one id, one is returned, that with
    the smallest ``component_id``."""
    share = Fraction(str(threshold))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = docs.sparkSession.sparkContext.broadcast(_bucket_counts(rows, shingle))

    def index() -> Reader:
        def read(batch: pa.RecordBatch) -> list:
            names, sizes, early, bits = [], [], [], []
            for own in _sets(batch.column("text"), shingle):
                n = len(own)
                names.append(_name(own))
                sizes.append(n)
                bits.append(_parities(own))
                order = np.lexsort((own, counts.value[_bucket(own)]))
                early.append(own[order[:n - -(-share.numerator * n // share.denominator) + 1]].view(np.int64) if n else [])
            return [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(early, pa.list_(pa.int64())),
                    pa.array(bits, pa.binary())]

        return read

    sets = with_text_columns(rows, "text", "set long, n long, early array<long>, bits binary", index).drop("text").checkpoint()
    entries = sets.where("n > 0").select("set", "n", F.posexplode("early").alias("place", "gram"))

    ends = [F.min("set").alias("first"), F.max("set").alias("last")]
    met = entries.join(entries.groupBy("gram").agg(*ends).where("first < last").select("gram").checkpoint(), "gram")
    # sizes of one range differ by less than a link allows, so linked sets are in one range or in neighbours;
    # a list holds the sets of its range and of the next one, and is of use only if it has one of its own
    step = log(1 / float(share)) if share < 1 else 1.0
    size_range = F.floor(F.log("n") / step + 1e-9).cast("int")
    ranged = met.withColumn("range", F.explode(F.array(size_range, size_range - 1)))
    partner = F.greatest(F.floor(F.exp(F.col("range") * step) - 1e-6), F.col("n") * float(share))
    needed = (F.col("n") + partner) * float(share / (1 + share)) - 1e-6
    useful = ranged.where(F.col("n") - F.col("place") >= needed).select(
        "set", "gram", "range", (size_range == F.col("range")).alias("own")).checkpoint()
    places = ["gram", "range"]
    shared = useful.groupBy(*places).agg(*ends, F.max("own").alias("own")).where("first < last and own").select(*places, "first")
    met_in = useful.join(shared.checkpoint(), places).select("first", "range", "set").distinct()
    lists = ["first", "range"]
    known = sets.where("n > 0").select("set", "n", "bits", size_range.alias("size_range")).dropDuplicates(["set"])
    blocks = [*lists, "low", "high"]
    pairs = map_groups(in_pair_blocks(met_in.checkpoint(), lists, "set", block_rows).join(known, "set"), blocks,
                       _screen(share), "first long, range int, set long").distinct().checkpoint()

    # only sets that met another one are built again; the marks of a fixed size sort out most others
    marks = np.zeros(_MARKS, bool)
    marks[pairs.select(F.pmod("set", F.lit(_MARKS)).alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True
    marked = docs.sparkSession.sparkContext.broadcast(marks)

    def elements() -> Reader:
        def read(batch: pa.RecordBatch) -> list:
            sets = _sets(batch.column("text"), shingle)
            names = [_name(own) for own in sets]
            kept = [None if name is None or not marked.value[name % _MARKS] else own.view(np.int64)
                    for name, own in zip(names, sets)]
            return [pa.array(names, pa.int64()), pa.array(kept, pa.list_(pa.int64()))]

        return read

    full = with_text_columns(rows.select("text"), "text", "set long, elements array<long>", elements) \
        .where("elements is not null").select("set", "elements").dropDuplicates(["set"])
    compared = map_groups(in_pair_blocks(pairs, lists, "set", block_rows).join(full, "set"), blocks,
                          _compare(share), "a long, b long")
    components = connected_components(compared)
    named = sets.select("id", "n", "set").join(components.withColumnRenamed("id", "set"), "set", "left").select(
        "id", "n", F.coalesce("component", "set").alias("group")).checkpoint()
    smallest = named.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id")).checkpoint()
    found = named.join(smallest, "group", "left").select("id", F.coalesce("component_id", "id").alias("component_id"), "n")
    return found.groupBy("id").agg(F.min(F.struct("component_id", "n")).alias("row")).select(
        F.col("id").alias(id_col), F.col("row.n").alias("n_shingles"), F.col("row.component_id").alias("component_id"))
