"""Repairing the structure of conversations by aligning their turns to the alternating grammar.

A well-formed conversation is nothing, or an optional system turn and then one or more pairs
of user and assistant. For every feasible length of such a string the turns are aligned to it
with a Wagner-Fischer table, filled only inside the band that the cheapest alignment so far
leaves open. The alignment with the lowest cost is the audit: one letter per edit.

Turns are aligned in segments, whose alignments join at what the grammar expects next. So
the work grows with the length of a conversation and no task holds its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; a truncated turn that stays costs ``TRUNCATED`` more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
_WHITE = " \t\n\x0b\f\r"
_FAR = 1 << 60
#: What the grammar expects: its start, a user turn after the system turn, an assistant
#: turn, or another user turn or the end.
_START, _FIRST, _ANSWER, _NEXT = range(4)

#: Faults of a turn, each found only where no earlier one is.
_BLANK, _DUPLICATE, _CUT_OFF = 1, 2, 3

# A turn is one letter: the initial of its role (s, u, a, or o for others), upper case when
# it is truncated, or x when it must go.


def _edits(turn: str, wanted: str) -> tuple[tuple[str, int, int, int], ...]:
    """What can be done with a turn where ``wanted`` should stand: letter, cost, turns and
    wanted letters used. Letters come in ASCII order."""
    edits = [("D", DELETE, 1, 0)] if turn else []
    if wanted in ("u", "a"):
        edits.append(("I", INSERT, 0, 1))
    kept = TRUNCATED if turn.isupper() else 0
    if turn and wanted and turn.lower() == wanted:
        edits.append(("K", kept, 1, 1))
    elif turn not in ("", "x") and wanted in ("u", "a"):
        edits.append(("R", REROLE + kept, 1, 1))
    return tuple(edits)


_EDITS = {(turn, wanted): _edits(turn, wanted) for turn in ("", *"suaoSUAOx") for wanted in ("", *"sua")}


def _align(turns: str, target: str, limit: int, last: bool) -> tuple[int, str] | None:
    """The cheapest edits from ``turns`` to ``target`` that cost up to ``limit``, the first in
    ASCII order of equal ones. Turns are inserted before others; at the end only if ``last``."""
    n, m = len(turns), len(target)
    low = max(-(limit // DELETE), m - n - limit // INSERT)
    high = min(limit // INSERT, m - n + limit // DELETE)
    cost = [[_FAR] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    for i in range(n if last else n - 1, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            for _, price, di, dj in _EDITS[turns[i:i + 1], target[j:j + 1]]:
                cost[i][j] = min(cost[i][j], price + cost[i + di][j + dj])
    if cost[0][0] > limit:
        return None
    i, j, audit = 0, 0, ""
    while (i, j) != (n, m):
        letter, _, di, dj = next(e for e in _EDITS[turns[i:i + 1], target[j:j + 1]]
                                 if e[1] + cost[i + e[2]][j + e[3]] == cost[i][j])
        i, j, audit = i + di, j + dj, audit + letter
    return cost[0][0], audit


def _targets(phase: int, turns: int, last: bool) -> list[tuple[str, int]]:
    """The strings that the grammar allows from ``phase`` on and the phases they lead to, those
    nearest to the number of turns first. Longer ones than these are never the cheapest."""
    longest = 2 * turns + 2
    pairs = ("au" if phase == _ANSWER else "ua") * (longest // 2 + 1)
    strings = [pairs[:k] for k in range(longest + 1)]
    if phase == _START:
        strings += ["s" + s for s in strings]
    ends = [(s, {"": phase, "s": _FIRST, "u": _ANSWER, "a": _NEXT}[s[-1:]]) for s in strings]
    return sorted((e for e in ends if not last or e[1] in (_START, _NEXT)), key=lambda e: abs(len(e[0]) - turns))


def align_segment(turns: str, phase: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest audit of some turns, from ``phase`` to each phase that can follow."""
    best: dict[int, tuple[int, str]] = {}
    for target, end in _targets(phase, len(turns), last):
        surplus = len(target) - len(turns)
        limit = best[end][0] if end in best else max(8, DELETE * abs(surplus))
        found = _align(turns, target, limit, last)
        while found is None and end not in best and limit < DELETE * len(turns) + INSERT * len(target):
            limit *= 2  # nothing to compare with yet, so the band widens until it holds an alignment
            found = _align(turns, target, limit, last)
        if found and found < best.get(end, (_FAR,)):
            best[end] = found
    return best


class Auditor:
    """Audits one conversation from the letters of its turns, a segment at a time. ``align`` is
    ``align_segment``, possibly with a memory."""

    def __init__(self, segment_turns: int, align: Callable[[str, int, bool], dict]):
        self.segment_turns, self.align = segment_turns, align
        self.turns, self.best = "", {_START: (0, "")}

    def _advance(self, last: bool) -> None:
        joined: dict[int, tuple[int, str]] = {}
        for phase, (cost, audit) in self.best.items():
            for end, (more, edits) in self.align(self.turns, phase, last).items():
                joined[end] = min(joined.get(end, (_FAR, "")), (cost + more, audit + edits))
        self.best, self.turns = joined, ""

    def add(self, turn: str) -> None:
        if len(self.turns) == self.segment_turns:
            self._advance(last=False)
        self.turns += turn

    def finish(self) -> tuple[int, str]:
        """The lowest cost and the audit."""
        self._advance(last=True)
        return min(self.best.values())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, letters: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``letters`` characters of text in the last column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1] or "")
        if size >= letters:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _audit(turns: Iterator[tuple], segment_turns: int, align: Callable[[str, int, bool], dict] = align_segment) -> tuple:
    """The audit row of one conversation from (turn number, initial of the role, fault) in order."""
    lowest = latest = before = None
    numbers, illegal, faults, auditor = 0, 0, [0] * 4, Auditor(segment_turns, align)
    for number, initial, fault in turns:
        if number is not None and number != latest:
            lowest, latest, numbers = number if lowest is None else lowest, number, numbers + 1
        faults[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        letter = initial if initial in ("s", "u", "a") else "o"
        auditor.add("x" if fault in (_BLANK, _DUPLICATE) else letter.upper() if fault == _CUT_OFF else letter)
    gaps = 0 if latest is None else latest - lowest + 1 - numbers
    return gaps, *faults[1:], illegal, *auditor.finish()


def audit_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text", segment_turns: int = 32) -> DataFrame:
    """One row per conversation (``conv_col``): its faults and the cheapest repair.

    ``gaps``: turn numbers missing between the smallest and the largest. ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (no final ``.``, ``!`` or
    ``?``) turns, each counted once for the first that applies. ``illegal``: neighbours
    other than system-user, user-assistant and assistant-user. ``cost`` and ``audit``: K
    keeps a turn, R gives it another role, D deletes it, I inserts an empty one; of equally
    cheap audits the first in ASCII order. Turns are taken by number, missing ones first,
    equal ones by role and text. A null text is blank, a null role fits nowhere, and rows
    without a conversation id are one conversation.

    Texts are not moved, only facts about them; a long conversation streams through a task."""
    shown = F.rtrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(_WHITE))
    role = F.coalesce(F.col(role_col), F.lit(""))
    facts = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(text_col).alias("place"), F.md5(F.col(text_col).cast("binary")).alias("digest"),
        F.when(shown == "", _BLANK).when(~F.substring(shown, -1, 1).isin(".", "!", "?"), _CUT_OFF)
        .otherwise(0).alias("fault")).repartition("conv")
    copies = Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    repeated = (F.col("copy") > 1) & (F.col("fault") != _BLANK)
    ordered = facts.withColumn("copy", F.row_number().over(copies)).withColumn(
        "fault", F.when(repeated, _DUPLICATE).otherwise(F.col("fault"))).sortWithinPartitions(
        "conv", F.col("turn").asc_nulls_first(), "role", "place").select("conv", "turn", F.substring("role", 1, 1), "fault")
    conv_type = dict(facts.dtypes)["conv"]
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv", first.schema[0].type), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
        groups = groupby(_rows(chain([first], batches)), key=itemgetter(0))
        align = lru_cache(maxsize=100_000)(align_segment)  # most conversations look like others
        yield from _batches(((conv, *_audit((row[1:] for row in rows), segment_turns, align)) for conv, rows in groups), schema)

    found = ordered.mapInArrow(run, f"conv {conv_type}, " + ", ".join(f"{c} long" for c in counts) + ", audit string")
    return found.withColumnRenamed("conv", conv_col)


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of one conversation after the edits of its audit, which comes first."""
    edits, role = iter(next(rows)[-1]), ""

    def missing() -> Iterator[tuple[str, str]]:
        """Turns to insert here; leaves the edit of the next turn in ``edit``."""
        nonlocal role, edit
        while (edit := next(edits, None)) == "I":
            role = "assistant" if role[:1] == "u" else "user"
            yield role, ""

    edit = None
    for *_, kept, text in rows:
        yield from missing()
        if edit != "D":
            role = kept if edit == "K" else "assistant" if role[:1] == "u" else "user"
            yield role, text
    yield from missing()


def apply_audits(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns: ``conv_col``, ``place`` (from 0), ``role`` and ``text``.

    ``audits`` come from ``audit_conversations`` for the same turns. The turns of a
    conversation stay in one partition, together and in order; they are streamed, not held."""
    moved = turns.select(F.col(conv_col).alias("conv"), F.lit(1).alias("kind"), F.col(turn_col).cast("long").alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.col(text_col).alias("text"))
    letters = audits.select(F.col(conv_col).alias("conv"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                            F.lit("").alias("role"), F.col("audit").alias("text"))
    ordered = letters.unionByName(moved).repartition("conv").sortWithinPartitions(
        "conv", "kind", F.col("turn").asc_nulls_first(), "role", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv", first.schema[0].type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        groups = groupby(_rows(chain([first], batches)), key=itemgetter(0))
        yield from _batches(((conv, place, *turn) for conv, rows in groups for place, turn in enumerate(_repair(rows))), schema)

    repaired = ordered.mapInArrow(run, f"conv {dict(moved.dtypes)['conv']}, place long, role string, text string")
    return repaired.withColumnRenamed("conv", conv_col)


def digest_conversations(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of every repaired conversation, written as ``role:text`` lines.

    Takes the turns as ``apply_audits`` leaves them, so nothing is moved or sorted again."""

    def digest(rows: Iterator[tuple]) -> str:
        sha = hashlib.sha256()
        for _, place, role, text in rows:
            sha.update(f"{chr(10) if place else ''}{role}:{text or ''}".encode())
        return sha.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv", first.schema[0].type), ("sha256", pa.string())])
        yield from _batches(((conv, digest(rows)) for conv, rows in
                             groupby(_rows(chain([first], batches)), key=itemgetter(0))), schema)

    digests = repaired.select(conv_col, "place", "role", "text").mapInArrow(
        run, f"conv {dict(repaired.dtypes)[conv_col]}, sha256 string")
    return digests.withColumnRenamed("conv", conv_col)


def repair_report(turns: DataFrame, conv_col: str = "conv_id", **columns) -> DataFrame:
    """The rows of ``audit_conversations`` with ``repaired_sha256``, the digest of the repaired
    turns; that of an empty text where none is left."""
    audits = audit_conversations(turns, conv_col, **columns).checkpoint()
    digests = digest_conversations(apply_audits(turns, audits, conv_col, **columns), conv_col)
    same = audits[conv_col].eqNullSafe(digests[conv_col])
    return audits.join(digests, same, "left").select(
        audits["*"], F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
