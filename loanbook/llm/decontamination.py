"""Finding and removing benchmark passages in training documents.

Each slice of documents is a shard with an FM-index of its own; the windows of the
benchmark are searched in it backwards, all at once. Only benchmark words matter to
the search: other words become separators, and stretches too short to hold a window
are left out of the index. No document leaves the task that read it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.columns import Reader, with_text_columns
from loanbook.llm.fm_index import SEPARATOR, FMIndex
from loanbook.llm.words import ALPHANUMERIC, Words, read_words, text_bytes


@dataclass
class Windows:
    """The distinct windows of some benchmark items, as symbols of their vocabulary."""

    vocabulary: np.ndarray  # sorted word hashes; symbol i + 1 is vocabulary[i]
    patterns: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray  # window w occurs in items[item_starts[w]:item_starts[w + 1]]
    items: np.ndarray

    @classmethod
    def of(cls, ids: list[str], texts: list[str], size: int) -> Windows:
        words = read_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        rows, owners = [np.empty((0, size), np.int64)], [np.empty(0, np.int64)]
        for i in range(len(ids)):
            own = symbols[words.starts[i]:words.starts[i + 1]] + 1
            padded = np.pad(own, (0, max(0, size - len(own))))
            found = np.lib.stride_tricks.sliding_window_view(padded, size)[:len(own)]
            rows.append(found)
            owners.append(np.full(len(found), i))
        patterns, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
        return cls(vocabulary, patterns, (patterns > 0).sum(axis=1),
                   np.searchsorted(pairs[0], np.arange(len(patterns) + 1)), np.array(ids, object)[pairs[1]])

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The symbol of each word; words outside the vocabulary separate."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, SEPARATOR)


def find_windows(words: Words, windows: Windows) -> tuple[np.ndarray, list[list[str]]]:
    """Which words lie inside an occurrence of a window, and the items found in each text."""
    n_texts, n_words = len(words.starts) - 1, len(words.hashes)
    items: list[list[str]] = [[] for _ in range(n_texts)]
    hit = np.zeros(n_words, bool)
    if not n_words or not len(windows.patterns):
        return hit, items
    # a separator stands before each text, so no window spans two of them
    place = np.arange(n_words) + np.repeat(np.arange(1, n_texts + 1), np.diff(words.starts))
    symbols = np.zeros(n_words + n_texts + 1, np.int64)
    symbols[place] = windows.symbols(words.hashes)
    breaks = np.flatnonzero(symbols == SEPARATOR)
    long = np.diff(breaks) - 1 >= windows.lengths.min()
    edges = np.zeros(len(symbols) + 1, np.int64)
    edges[breaks[:-1][long]] += 1
    edges[breaks[1:][long]] -= 1
    kept = np.flatnonzero(np.cumsum(edges[:-1]))  # each long stretch with the separator before it
    if not len(kept):
        return hit, items
    index = FMIndex(np.append(symbols[kept], SEPARATOR))
    low, high = index.search(windows.patterns, windows.lengths)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    rows = np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(len(which))
    start = np.searchsorted(place, kept[index.locate(rows)])
    cover = np.zeros(n_words + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + windows.lengths[which], -1)
    owner = np.searchsorted(words.starts, start, side="right") - 1
    for text, window in np.unique(np.stack([owner, which]), axis=1).T:
        items[text].extend(windows.items[windows.item_starts[window]:windows.item_starts[window + 1]])
    return np.cumsum(cover[:-1]) > 0, [sorted(set(found)) for found in items]


def _spans(inside: np.ndarray) -> np.ndarray:
    """Begin and end of each run of True, alternating."""
    return np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))


def _search(windows: Broadcast, text_col: str, last: bool) -> Callable[[], Reader]:
    """Adds what one block of the benchmark finds; the last block also cuts the text."""

    def read(rows: pa.RecordBatch) -> list:
        texts = rows.column(text_col)
        words = read_words(texts, ALPHANUMERIC)
        hit, found = find_windows(words, Windows(**windows.value))
        data, offsets = text_bytes(texts)
        columns: tuple[list, ...] = ([], [], [], [], [])
        for i, (spans, items) in enumerate(zip(rows.column("__spans").to_pylist(), rows.column("items").to_pylist())):
            own = slice(words.starts[i], words.starts[i + 1])
            inside = hit[own]
            for begin, end in zip(spans[::2], spans[1::2]):
                inside[begin:end] = True
            spans = _spans(inside)
            text = texts[i].as_py()
            if last and len(spans):
                raw, parts, at = data[offsets[i]:offsets[i + 1]].tobytes(), [], 0
                for begin, end in zip(spans[::2], spans[1::2]):
                    parts.append(raw[at:words.first[own][begin]])
                    at = words.last[own][end - 1]
                text = b"".join([*parts, raw[at:]]).decode()
            for column, value in zip(columns, (text, len(inside), int(inside.sum()), spans.tolist(),
                                               sorted({*items, *found[i]}))):
                column.append(value)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()))
        return [pa.array(column, kind) for column, kind in zip(columns, kinds)]

    return lambda: read


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                              item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                              block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` without the words that lie in a benchmark window, plus ``n_words`` (before),
    ``n_hit`` and ``items`` (ids of the items found, as sorted strings).

    A window is ``window`` consecutive words of an item; a shorter item is one window.
    Items without words or id find nothing; a null text stays null and has no words.
    The benchmark is broadcast in blocks of about ``block_chars`` characters, each one
    pass over the documents. Columns named like the added ones are replaced."""
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words"))
    blocks = int((items.agg(F.sum(F.length("words"))).first()[0] or 0) // block_chars) + 1
    columns = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    found = docs.select(*columns, F.array().cast("array<long>").alias("__spans"),
                        F.array().cast("array<string>").alias("items"))
    schema = f"`{text_col}` string, n_words long, n_hit long, __spans array<long>, items array<string>"
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        windows = docs.sparkSession.sparkContext.broadcast(
            vars(Windows.of([r["item"] for r in own], [r["words"] for r in own], window)))
        last = block == blocks - 1
        found = with_text_columns(found, text_col, schema, _search(windows, text_col, last), 4 << 20)
        found = found if last else found.checkpoint()
    return found.select(*columns, "n_words", "n_hit", "items")
