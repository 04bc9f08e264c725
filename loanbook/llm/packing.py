"""Packing token sequences: a linear program over configurations, solved for counts of lengths.

What fits together depends only on lengths, and a sequence of w tokens has room for at most
w different ones. So the lengths are counted, the program is solved for the counts on the
driver, and every piece then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.bpe import read_vocabulary, shared_encoder
from loanbook.llm.columns import Reader, with_text_columns
from loanbook.session import new_run_folder

#: Lengths of the pieces in one sequence, longest first, and how many sequences look like that.
Configurations = list[tuple[tuple[int, ...], int]]


def _best_fills(price: np.ndarray, sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For every width up to ``room``, the highest total price of pieces that fit in it, and
    the size of one of them (0: the same as for one token less)."""
    value, choice = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for width in range(1, room + 1):
        value[width] = value[width - 1]
        if n := fitting[width]:
            total = value[width - sizes[:n]] + price[:n]
            best = int(total.argmax())
            if total[best] > value[width]:
                value[width], choice[width] = total[best], sizes[best]
    return value, choice


def _filling(choice: np.ndarray, room: int) -> list[int]:
    """The sizes behind the highest price for ``room``."""
    sizes = []
    while room > 0:
        sizes += [int(choice[room])] if choice[room] else []
        room -= int(choice[room]) or 1
    return sizes


def solve_program(counts: np.ndarray, room: int, rounds: int = 12, rate: float = 2.0) -> dict[tuple[int, ...], float]:
    """Fractional numbers of sequences per configuration that cover ``counts`` pieces of each length.

    Multiplicative weights: the price of a length is the share of a sequence that it takes,
    times a weight that falls as the length is covered. Each round prices configurations by a
    knapsack over all widths and uses, for every length that lags, the best one that holds it."""
    sizes = np.flatnonzero(counts)
    wanted, place = counts[sizes].astype(float), {int(s): i for i, s in enumerate(sizes)}
    covered, amounts = np.zeros(len(sizes)), defaultdict(float)
    for step in range(1, rounds + 1):
        weight = np.exp(-rate * (covered - covered.mean()))
        _, choice = _best_fills(sizes / room * weight, sizes, room)
        for i in np.argsort(covered, kind="stable"):
            size = int(sizes[i])
            if covered[i] >= step / rounds:
                continue
            held = Counter([size, *_filling(choice, room - size)])
            # no length runs ahead by more than a round
            amount = min((step + (s != size)) / rounds * wanted[place[s]] / k - covered[place[s]] * wanted[place[s]] / k
                         for s, k in held.items())
            if amount > 0:
                amounts[tuple(sorted(held.elements(), reverse=True))] += amount
                for s, k in held.items():
                    covered[place[s]] += amount * k / wanted[place[s]]
    return amounts


def best_fit(counts: np.ndarray, room: int) -> Configurations:
    """Longest pieces first, each into the sequence that it fills best; equal ones at once."""
    gaps, by_gap = [], defaultdict(list)

    def put(held: tuple[int, ...], copies: int, gap: int) -> None:
        if not by_gap[gap]:
            insort(gaps, gap)
        by_gap[gap].append((held, copies))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                each = room // size
                for held, copies in ((each, left // each), (left % each, 1)):
                    if held and copies:
                        put((size,) * held, copies, room - size * held)
                break
            gap = gaps[at]
            held, copies = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps.pop(at)
            moved = min(left, copies)
            if copies > moved:
                put(held, copies - moved, gap)
            put((*held, size), moved, gap - size)
            left -= moved
    return [entry for gap in gaps for entry in by_gap[gap]]


def choose_configurations(counts: np.ndarray, room: int, passes: int = 4) -> Configurations:
    """Configurations that hold exactly ``counts[size]`` pieces of each size.

    The program's solution is rounded down, and the rest is placed by best fit. While that
    needs more sequences than the tokens would fill, the program is solved again for the
    rest. Where best fit alone needs fewer sequences, it is used."""
    fewest = -(-int(counts @ np.arange(room + 1)) // room)

    def n_sequences(found: Configurations) -> int:
        return sum(copies for _, copies in found)

    left, chosen, results = counts.copy(), [], []
    for _ in range(passes if fewest else 0):
        before = len(chosen)
        for held, amount in sorted(solve_program(left, room).items(), key=lambda entry: (-entry[1], entry[0])):
            pieces = Counter(held)
            copies = min(int(amount), *(int(left[s]) // k for s, k in pieces.items()))
            if copies:
                chosen.append((held, copies))
                for s, k in pieces.items():
                    left[s] -= k * copies
        results.append(chosen + best_fit(left, room))
        if n_sequences(results[-1]) == fewest or len(chosen) == before or not left.any():
            break
    return min([*results, best_fit(counts, room)], key=n_sequences)


def _slots(configurations: Configurations, room: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of their numbers, sorted by length and number."""
    used, rows, sequence = np.zeros(room + 1, np.int64), [], 0
    for held, copies in configurations:
        offset = 0
        for size, k in Counter(held).items():  # in the order of ``held``
            rows.append((size, used[size], k, sequence, offset))
            used[size] += k * copies
            offset += k * size
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("size", "first", "each", "sequence", "offset"), table.T.copy()))


def cut_into_pieces(docs: DataFrame, vocabulary_path: str, room: int, end_token: int = 0,
                    text_col: str = "text") -> DataFrame:
    """``docs`` with ``pieces``: per piece of its tokens the length, their CRC-32 and bytes, and
    the piece's number among those of its length in the same task (``task``).

    A document ends with ``end_token``, also an empty or null one. Only documents of more
    than ``room`` tokens are cut."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.array([end_token], "<u4").tobytes()

    def start() -> Reader:
        encoder, task, seen = shared_encoder(vocabulary), TaskContext.get().partitionId(), [0] * (room + 1)

        def read(rows: pa.RecordBatch) -> list:
            found = []
            for tokens in encoder.encode([t or "" for t in rows.column(text_col).to_pylist()]):
                data, pieces = tokens.tobytes() + end, []
                for at in range(0, len(data), 4 * room):
                    part = data[at:at + 4 * room]
                    size = len(part) // 4
                    pieces.append({"length": size, "ids_crc32": zlib.crc32(part), "tokens": part, "number": seen[size]})
                    seen[size] += 1
                found.append(pieces)
            kind = pa.list_(pa.struct({"length": pa.int64(), "ids_crc32": pa.int64(), "tokens": pa.binary(), "number": pa.int64()}))
            return [pa.array([task] * len(found), pa.int64()), pa.array(found, kind)]

        return read

    return with_text_columns(docs, text_col, "task long, pieces array<struct<length: long, ids_crc32: long, "
                                             "tokens: binary, number: long>>", start)


def pack_documents(docs: DataFrame, vocabulary_path: str, room: int = 2048, end_token: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", keep_tokens: bool = False) -> DataFrame:
    """Every document's tokens, packed into few sequences of at most ``room`` tokens.

    One row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence; with
    ``keep_tokens`` also ``tokens``, little-endian 32-bit ids. Rows that repeat an id are
    packed one by one. The pieces are stored once without their texts; what reaches the
    driver is a count per length and what it sends out grows with ``room`` alone."""
    spark = docs.sparkSession
    cut = cut_into_pieces(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                          vocabulary_path, room, end_token)
    folder = new_run_folder(spark, "pieces")
    cut.select("doc_id", "task", F.posexplode("pieces").alias("piece", "p")).select(
        "doc_id", "task", "piece", (F.col("piece") * F.lit(room).cast("long")).alias("start"), "p.length", "p.ids_crc32",
        "p.number", *["p.tokens"] * keep_tokens).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.join(per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")),
                           ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))

    counts = np.zeros(room + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    slots = spark.sparkContext.broadcast(_slots(choose_configurations(counts, room), room))

    def place(batches):
        table = slots.value
        keys = (table["size"] << 50) + table["first"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, (length << 50) + number, "right") - 1
            copy, nth = np.divmod(number - table["first"][at], table["each"][at])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(table["sequence"][at] + copy), pa.array(table["offset"][at] + nth * length)],
                kept + ["sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["tokens"] * keep_tokens
    types = dict(numbered.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in kept) + ", sequence_id long, offset long"
    return numbered.select(*kept, "number").mapInArrow(place, schema)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves, from pieces packed with their tokens: ``sequence_id``,
    ``n_tokens`` and ``tokens``. A group holds no more tokens than a sequence."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("offset", "tokens"))), lambda part: F.hex(part["tokens"]))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.unhex(F.array_join(parts, "")).alias("tokens"))
