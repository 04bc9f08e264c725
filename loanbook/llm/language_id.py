"""Language identification with interpolated Kneser-Ney models of characters.

Spark counts the character n-grams of every labelled text. Each language gets a model;
the n-grams of all models stand in one sorted array of 64-bit keys per order with a row
of log-probabilities each, so one search scores a character under every language.
Models too large for one broadcast are split into blocks, each one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.columns import Reader, with_text_columns
from loanbook.llm.words import pieces

ORDER = 4
_BITS = 16
_SPACE = 32
_DISCOUNT = 0.75
_SPREAD = 1_000_003


def _letter_table() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


class GramReader:
    """Turns texts into the keys of their n-grams: the characters of an n-gram stand in
    the 16-bit fields of a key, the last one lowest. Runs of non-letters are one space."""

    def __init__(self):
        self.letters = _letter_table()

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of all texts, where each text starts, and how many letters it has."""
        joined = "\0".join((t or "").replace("\0", " ") for t in texts).lower() + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        ends = points == 0
        letter = self.letters[points]
        kept = letter | ends
        kept[1:] |= letter[:-1]  # the first non-letter after a letter stands for the run
        text = np.cumsum(ends) - ends
        counts = np.bincount(text[letter], minlength=len(texts))
        kept &= ~ends
        chars = np.where(letter, np.minimum(points, 0xFFFF), _SPACE).astype(np.uint64)[kept]
        text = text[kept]
        starts = np.searchsorted(text, np.arange(len(texts) + 1))
        place = np.arange(len(chars)) - starts[text]
        keys = chars.copy()
        for back in range(1, ORDER):
            earlier = np.full(len(chars), _SPACE, np.uint64)
            earlier[back:] = chars[:-back]
            earlier[place < back] = _SPACE
            keys |= earlier << np.uint64(_BITS * back)
        return keys, starts, counts


def count_grams(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """How often each n-gram occurs per language (lang, gram, n), over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, totals = GramReader(), {}

        def flush(lang: str) -> pa.RecordBatch:
            grams, n = totals.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

        for batch in batches:
            for part in pieces(batch.column("text")):
                texts = batch.column("text")[part.start:part.stop].to_pylist()
                langs = np.array(batch.column("lang")[part.start:part.stop].to_pylist(), object)
                keys, starts, _ = reader.read(texts)
                for lang in set(langs):
                    own = keys[np.repeat(langs == lang, np.diff(starts))]
                    grams, n = np.unique(own, return_counts=True)
                    if lang in totals:
                        both = np.concatenate([totals[lang][0], grams])
                        grams, which = np.unique(both, return_inverse=True)
                        n = np.bincount(which, np.concatenate([totals[lang][1], n])).astype(np.int64)
                    totals[lang] = grams, n
                    if len(grams) > 1_000_000:
                        yield flush(lang)
        for lang in list(totals):
            yield flush(lang)

    return labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _field_mask(order: int) -> np.uint64:
    return np.uint64((1 << (_BITS * order)) - 1)


def _count_pairs(grams: DataFrame) -> DataFrame:
    """How many different characters precede each pair of characters per language."""
    def last(n: int) -> Column:
        return F.col("gram").bitwiseAND(F.lit(int(_field_mask(n)))).alias("gram")

    return grams.select("lang", last(3)).distinct().groupBy("lang", last(2)).agg(F.count("*").alias("n"))


@dataclass
class Block:
    """Some languages, or of a very large one the n-grams of one part: those whose two
    characters before the last fall into it, so that a part also has what they back off to."""

    languages: list[str]
    part: int = 0
    parts: int = 1

    def has(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(_BITS) & _field_mask(2)) % np.uint64(_SPREAD) % np.uint64(self.parts) == self.part

    def rows(self) -> Column:
        """The condition of :meth:`has` and the languages, for a table of n-grams."""
        pair = F.shiftrightunsigned("gram", _BITS).bitwiseAND(F.lit(int(_field_mask(2))))
        return F.col("lang").isin(self.languages) & (pair % _SPREAD % self.parts == self.part)


def _split(sizes: dict[str, int], cells: int) -> list[Block]:
    """Blocks of at most about ``cells`` n-grams times languages."""
    groups: list[list[str]] = []
    total = 0
    for lang, size in sorted(sizes.items()):
        if groups and (total + size) * (len(groups[-1]) + 1) <= cells:
            groups[-1].append(lang)
            total += size
        else:
            groups.append([lang])
            total = size
    parts = [-(-sizes[g[0]] // cells) if len(g) == 1 else 1 for g in groups]
    return [Block(g, part, n) for g, n in zip(groups, parts) for part in range(n)]


class LanguageModels:
    """Log-probabilities of characters under the languages of a block at once.

    ``grams`` are the block's longest n-grams per language, ``pairs`` all pairs of
    characters with how many different ones precede them."""

    def __init__(self, block: Block, grams: list[tuple[np.ndarray, np.ndarray]],
                 pairs: list[tuple[np.ndarray, np.ndarray]], letters: int):
        self.block, self.languages = block, block.languages
        self.tables: list[tuple[np.ndarray, ...]] = []  # per order: grams, their scores, contexts, their back-off
        levels = [self._levels(*both) for both in zip(grams, pairs)]
        self.unseen = -np.log(letters + 1)
        for order in range(1, ORDER + 1):
            # 0 is no n-gram; with it no table is empty
            keys = np.unique(np.concatenate([np.zeros(1, np.uint64), *(level[order][0] for level in levels)]))
            contexts = np.unique(keys >> np.uint64(_BITS))
            back_off = np.zeros((len(contexts), len(self.languages)), np.float32)
            seen = np.zeros((len(keys), len(self.languages)))
            for i, level in enumerate(levels):
                own, counts = level[order]
                context, which = np.unique(own >> np.uint64(_BITS), return_inverse=True)
                total = np.bincount(which, counts)
                back_off[np.searchsorted(contexts, context), i] = np.log(_DISCOUNT * np.bincount(which) / total)
                seen[np.searchsorted(keys, own), i] = (counts - _DISCOUNT) / total[which]
            lower = self._score(keys & _field_mask(order - 1), order - 1)
            lower = lower + back_off[np.searchsorted(contexts, keys >> np.uint64(_BITS))]
            self.tables.append((keys, np.log(seen + np.exp(lower)).astype(np.float32), contexts, back_off))

    @staticmethod
    def _levels(grams: tuple, pairs: tuple) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Counts of the longest n-grams, and for shorter ones how many different characters precede them."""
        return {4: grams, 3: np.unique(grams[0] & _field_mask(3), return_counts=True),
                2: pairs, 1: np.unique(pairs[0] & _field_mask(1), return_counts=True)}

    def _score(self, keys: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full((len(keys), len(self.languages)), self.unseen, np.float32)
        known, scores, contexts, back_off = self.tables[order - 1]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        result = scores[at]
        missing = np.flatnonzero(known[at] != keys)
        if len(missing):
            context = keys[missing] >> np.uint64(_BITS)
            where = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            step = np.where((contexts[where] == context)[:, None], back_off[where], 0)
            result[missing] = step + self._score(keys[missing] & _field_mask(order - 1), order - 1)
        return result

    def cross_entropy(self, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What the block's n-grams add to the nats per character of each text under each
        of its languages; texts without any character have 0."""
        result = np.zeros((len(starts) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(starts))
        if len(full):
            scores, own = np.zeros((len(keys), len(self.languages)), np.float32), self.block.has(keys)
            scores[own] = self._score(keys[own], ORDER)
            result[full] = -np.add.reduceat(scores, starts[full], axis=0, dtype=np.float64) / np.diff(starts)[full, None]
        return result


def _per_language(table: pa.Table, languages: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams and their counts."""
    result = []
    for lang in languages:
        own = table.filter(pc.equal(table["lang"], lang))
        keys, n = own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy()
        order = np.argsort(keys)
        result.append((keys[order], n[order]))
    return result


def _block_models(model: dict) -> Iterator[LanguageModels]:
    """The models of one block after the other, so that only one is in memory."""
    for block in model["blocks"]:
        grams = model["grams"].where(block.rows()).toArrow()
        pairs = model["pairs"].where(F.col("lang").isin(block.languages)).toArrow()
        yield LanguageModels(block, _per_language(grams, block.languages), _per_language(pairs, block.languages), model["letters"])


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    block_cells: int = 4_000_000, calibration_rows: int = 2_000) -> dict:
    """Models of the languages of ``labelled`` for :func:`identify_languages`.

    All n-grams of all rows with a text and a language are counted and kept, as tables;
    ``block_cells`` (n-grams times languages) bounds what is in memory at a time.
    ``calibration_rows`` rows set how cross-entropies become probabilities and above which
    one a text is rejected."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    grams = count_grams(rows, text_col, lang_col).checkpoint()
    pairs = _count_pairs(grams).checkpoint()
    sizes = {r["lang"]: r["count"] for r in grams.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    alphabet = pairs.select(F.col("gram").bitwiseAND(F.lit(int(_field_mask(1))))).distinct().count()
    model = {"languages": languages, "grams": grams, "pairs": pairs, "letters": alphabet,
             "blocks": _split(sizes, block_cells), "sharpness": 1.0, "limit": float("inf")}
    # first the hashes, so that only the texts of the sample are gathered
    text = rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("h"))
    last = text.select("h").distinct().orderBy("h").limit(calibration_rows).agg(F.max("h")).first()[0]
    sample = text.where(F.col("h") <= F.lit(last)).dropDuplicates(["h"]).select("text", "lang").collect() if languages else []
    sample = [r for r in sample if r["lang"] in languages]
    if sample:
        texts, starts, letters = GramReader().read([r["text"] for r in sample])
        entropy = np.zeros((len(sample), len(languages)))
        for models in _block_models(model):
            entropy[:, np.searchsorted(languages, models.languages)] += models.cross_entropy(texts, starts)
        true = np.array([languages.index(r["lang"]) for r in sample])
        own = entropy[np.arange(len(true)), true]
        loss = {s: np.log(np.exp(s * (own[:, None] - entropy)).sum(axis=1)).mean() for s in (1, 2, 4, 8, 16, 32)}
        model |= {"sharpness": float(min(loss, key=loss.get)), "limit": float(np.quantile(own[letters > 0], 0.99)) * 1.25
                  if (letters > 0).any() else float("inf")}
    return model


def _plain(models: LanguageModels) -> dict:
    """The models as containers and arrays, which need no package where they arrive."""
    return vars(models) | {"block": vars(models.block)}


def _rebuilt(values: dict) -> LanguageModels:
    models = LanguageModels.__new__(LanguageModels)
    vars(models).update(values | {"block": Block(**values["block"])})
    return models


def _judge(shared: Broadcast | None, languages: list[str], sharpness: float, limit: float, text_col: str) -> Callable[[], Reader]:
    """Adds the cross-entropies of one block, and judges by those of all blocks so far."""

    def start() -> Reader:
        reader, names = GramReader(), np.array([*languages, "und"], object)
        models = _rebuilt(shared.value) if shared else None

        def read(rows: pa.RecordBatch) -> list:
            keys, starts, letters = reader.read(rows.column(text_col).to_pylist())
            best, score, rejected = np.full(len(letters), -1), np.zeros(len(letters)), np.ones(len(letters), bool)
            nats = np.array(rows.column("__nats").to_pylist(), float).reshape(len(letters), len(languages))
            if models:
                nats[:, np.searchsorted(languages, models.languages)] += models.cross_entropy(keys, starts)
                best = np.where(letters > 0, nats.argmin(axis=1), -1)
                gap = nats.min(axis=1, keepdims=True) - nats
                score = np.where(letters > 0, 1 / np.exp(sharpness * gap).sum(axis=1), 0)
                rejected = (best < 0) | (nats.min(axis=1) > limit)
            return [pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected),
                    pa.array(nats.tolist(), pa.list_(pa.float64()))]

        return read

    return start


def identify_languages(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score`` and ``rejected``.

    The language with the lowest cross-entropy per character wins, the first by name on a
    tie. ``und`` with score 0 is for null texts, texts without letters, and all texts when
    nothing was learned. ``rejected`` marks texts unlike every language that was learned,
    and ``und``. Each block of the models is one pass over ``docs``. Columns named like the
    added ones are replaced."""
    added = ["lang_pred", "score", "rejected"]
    columns = [c for c in docs.columns if c not in added]
    found = docs.select(*columns, F.array_repeat(F.lit(0.0), len(model["languages"])).alias("__nats"))
    blocks = (docs.sparkSession.sparkContext.broadcast(_plain(models)) for models in _block_models(model))
    for i, models in enumerate(blocks if model["blocks"] else [None]):
        found = found.checkpoint() if i else found
        found = with_text_columns(found, text_col, "lang_pred string, score double, rejected boolean, __nats array<double>",
                                  _judge(models, model["languages"], model["sharpness"], model["limit"], text_col))
    return found.select(*columns, *added)
