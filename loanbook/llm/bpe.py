"""Byte-pair encoding by speculation: propose tokens greedily, verify, repair.

For every distinct word the longest matching tokens are proposed from left to right.
A proposal is what merging would give exactly if no merge can cross the border between
two neighbours, which is checked for all neighbours of all words in one vectorised
pass. Only words with a failing border are merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from loanbook.llm.columns import Reader, with_text_columns

_END = "</w>"
_NEVER = 1 << 40
#: Bytes of a word whose pairs are looked through each time instead of kept in a heap.
_SHORT = 48


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a visible character: printable ones as
    themselves, the others as the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> dict:
    """The parts of a ``tokenizers`` JSON file that encoding needs, as plain values.

    Raises when the file is not a BPE with word ends, lower case and byte letters."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, steps = spec["model"], spec["normalizer"]["normalizers"]
    if model["end_of_word_suffix"] != _END or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]:
        raise ValueError(f"{path}: only lower-casing BPE vocabularies with word ends are supported")
    vocab = model["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    return {"tokens": vocab, "merges": [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges],
            "special": {t["content"]: t["id"] for t in spec["added_tokens"]},
            "pattern": spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]}


class WordEncoder:
    """Encodes words, given as UTF-8 bytes, many at a time."""

    def __init__(self, vocabulary: dict):
        letters = _byte_of_letter()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, i in vocabulary["tokens"].items():
            ends = token.endswith(_END) and token != _END
            name = bytes(letters[c] for c in (token[:-len(_END)] if ends else token))
            (self.final if ends else self.inner)[name] = i
        self.longest = max(map(len, [*self.inner, *self.final]))
        # by their first three bytes, which lengths tokens have: longest first, then 2 and 1
        starts: dict[bytes, set[int]] = {}
        for name in self.inner:
            if len(name) > 2:
                starts.setdefault(name[:3], {1, 2}).add(len(name))
        self.lengths = {start: tuple(sorted(sizes, reverse=True)) for start, sizes in starts.items()}
        merges = np.array(vocabulary["merges"], np.int64).reshape(-1, 3)
        self.size = max(vocabulary["tokens"].values()) + 1
        self.rank = {(a, b): (n, c) for n, (a, b, c) in enumerate(merges.tolist())}
        self.order = {pair: n for pair, (n, _) in self.rank.items()}
        self.made = merges[:, 2].tolist()
        self.letter = [self.inner.get(bytes([b])) for b in range(256)]
        keys = merges[:, 0] * self.size + merges[:, 1]
        self.merge_order = np.argsort(keys)
        self.merge_keys = keys[self.merge_order]
        self.right = self._edges(merges, 1)
        self.left = self._edges(merges, 0)

    def _edges(self, merges: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token, what stands at one of its edges while it is built: starts, the
        symbols, and the merge that ends each of them."""
        built: list[list[tuple[int, int]]] = [[(i, _NEVER)] for i in range(self.size)]
        for n, merge in enumerate(merges.tolist()):
            token, part = merge[2], merge[side]
            built[token] = [(token, _NEVER), (part, n), *built[part][1:]]
        starts = np.append(0, np.cumsum([len(b) for b in built]))
        flat = np.array([x for b in built for x in b], np.int64)
        return starts, flat[:, 0], flat[:, 1]

    def borders_hold(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge joins the end of token ``a`` to the start of token ``b``.

        While both tokens are built, each symbol at the end of ``a`` can meet each at the
        start of ``b``. Their merge happens if it comes before the merges that end them;
        of equal merges the left one comes first."""
        (a_at, a_symbol, a_end), (b_at, b_symbol, b_end) = self.right, self.left
        wide, deep = a_at[a + 1] - a_at[a], b_at[b + 1] - b_at[b]
        count = wide * deep
        pair = np.repeat(np.arange(len(a)), count)
        step = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        i, j = a_at[a][pair] + step // deep[pair], b_at[b][pair] + step % deep[pair]
        key = a_symbol[i] * self.size + b_symbol[j]
        at = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        merge = np.where(self.merge_keys[at] == key, self.merge_order[at], _NEVER)
        holds = np.ones(len(a), bool)
        holds[pair[(merge < a_end[i]) & (merge <= b_end[j]) & (merge < _NEVER)]] = False
        return holds

    def propose(self, word: bytes) -> list[int]:
        """The longest token at each place, from left to right."""
        tokens, at, size, inner, lengths = [], 0, len(word), self.inner.get, self.lengths.get
        while at < size:
            if size - at <= self.longest:
                token = self.final.get(word[at:])
                if token is not None:
                    tokens.append(token)
                    break
            for length in lengths(word[at:at + 3], (2, 1)):
                # the last byte of a word is only in tokens that end words
                if at + length < size and (token := inner(word[at:at + length])) is not None:
                    tokens.append(token)
                    at += length
                    break
        return tokens

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by merging pairs in order of rank, leftmost first."""
        if len(word) <= _SHORT:
            return self._merge_short(word)
        symbols: list[int | None] = [self.inner[word[i:i + 1]] for i in range(len(word) - 1)] + [self.final[word[-1:]]]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        rank, heap = self.rank, []
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            if pair in rank:
                heap.append((rank[pair][0], i, *pair))
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = rank[a, b][1], None
            after[i] = after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(symbols) and (pair := (symbols[left], symbols[right])) in rank:
                    heapq.heappush(heap, (rank[pair][0], left, *pair))
        return [s for s in symbols if s is not None]

    def _merge_short(self, word: bytes) -> list[int]:
        """The same by looking through all pairs each time, which is faster for few of them."""
        order, made = self.order.get, self.made
        symbols = [self.letter[b] for b in word[:-1]] + [self.final[word[-1:]]]
        ranks = [order(pair, _NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) != _NEVER:
            i = ranks.index(rank)
            symbols[i:i + 2] = [made[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = order((symbols[i - 1], symbols[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = order((symbols[i], symbols[i + 1]), _NEVER)
        return symbols

    def encode(self, words: list[bytes]) -> list[list[int]]:
        found = [self.propose(word) for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for tokens in found for t in tokens), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(found)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        holds = self.borders_hold(pairs // self.size, pairs % self.size)[which]
        for i in np.unique(owner[inside[~holds]]):
            found[i] = self.merge(words[i])
        return found


class TextEncoder:
    """Encodes and decodes whole texts as the ``tokenizers`` library does."""

    def __init__(self, vocabulary: dict, remembered_runs: int = 1_000_000):
        self.words = WordEncoder(vocabulary)
        self.special = vocabulary["special"]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # the same white space as the library's, whatever the session's locale
        self.find = regex.compile(vocabulary["pattern"].replace(r"\s", r"\p{White_Space}")).findall
        self.runs = regex.compile(r"\P{White_Space}+").findall
        self.names = np.full(max([self.words.size - 1, *self.special.values()]) + 1, "", object)
        for name, i in (vocabulary["tokens"] | self.special).items():
            self.names[i] = name
        self.remembered_runs = remembered_runs
        self.known: dict[str | int, bytes] = {}

    def _split(self, text: str) -> list[str | int]:
        """The runs of a text between white space, which no word crosses, and the ids of the
        special tokens in it."""
        runs: list[str | int] = []
        for part in self.cut.split(text) if self.cut and "<|" in text else [text]:
            if part in self.special:
                runs.append(self.special[part])
            else:
                # letter by letter, so a sigma at the end of a word stays as it is elsewhere
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # Python also splits at these, the library does not
                runs += self.runs(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
        return runs

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._split(text) for text in texts]
        known = self.known
        if len(known) > self.remembered_runs:
            known.clear()
        fresh = set().union(*split).difference(known)
        known.update((i, np.array([i], "<u4").tobytes()) for i in fresh if isinstance(i, int))
        words = {run: self.find(run) for run in fresh if isinstance(run, str)}
        # a word is a run of its own, so both are remembered in one place
        new = list(set().union(*words.values()).difference(known))
        known.update((word, np.array(tokens, "<u4").tobytes())
                     for word, tokens in zip(new, self.words.encode([w.encode() for w in new])))
        known.update((run, b"".join(map(known.__getitem__, held))) for run, held in words.items())
        return [np.frombuffer(b"".join(map(known.__getitem__, runs)), "<u4") for runs in split]

    def decode(self, tokens: np.ndarray) -> str:
        return " ".join(self.names[tokens].tolist())


def shared_encoder(vocabulary: Broadcast) -> TextEncoder:
    """The encoder of this worker process; it remembers the words of earlier tasks."""
    parts = vocabulary.value
    if "encoder" not in parts:
        parts["encoder"] = TextEncoder(parts)
    return parts["encoder"]


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tokens``, the ids as little-endian 32-bit integers,
    and with ``decode`` also ``decoded``, the text that the ids stand for.

    A null or empty text has no tokens. Special tokens are recognised where a text holds
    them and never added. The file is read on the driver and its content is broadcast
    (a vocabulary is a few megabytes). Columns named like the added ones are replaced."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def start() -> Reader:
        encoder = shared_encoder(vocabulary)

        def read(rows: pa.RecordBatch) -> list:
            tokens = encoder.encode([t or "" for t in rows.column(text_col).to_pylist()])
            columns = [pa.array([len(t) for t in tokens], pa.int64()), pa.array([t.tobytes() for t in tokens], pa.binary())]
            return columns + [pa.array([encoder.decode(t) for t in tokens], pa.string())] * decode

        return read

    return with_text_columns(docs, text_col, "n_tokens long, tokens binary" + ", decoded string" * decode, start)


def decode_tokens(rows: DataFrame, vocabulary_path: str, tokens_col: str = "tokens") -> DataFrame:
    """``rows`` with ``decoded``, the text that the ids in ``tokens_col`` stand for; null stays null."""
    vocabulary = rows.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def start() -> Callable[[pa.RecordBatch], list]:
        decode = shared_encoder(vocabulary).decode
        return lambda batch: [pa.array([None if t is None else decode(np.frombuffer(t, "<u4"))
                                        for t in batch.column(tokens_col).to_pylist()], pa.string())]

    return with_text_columns(rows, tokens_col, "decoded string", start)
