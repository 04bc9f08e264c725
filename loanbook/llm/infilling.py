"""Fill-in-the-middle training texts, made and undone with piece tables.

A document is a table of pieces: each piece names a span of an immutable buffer, which is
the text itself or one of the sentinels. Cutting splits pieces, rearranging permutes them,
and digests are taken piece by piece, so no step copies or changes the text. The order
that a form gives the parts is a permutation; its inverse restores the document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from loanbook.llm.columns import Reader, with_text_columns

#: What stands before the prefix, the suffix and the middle of a document.
SENTINELS = ("<P>", "<S>", "<M>")
#: The order in which a form writes prefix (0), suffix (1) and middle (2).
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
#: The same parts in the order in which the text has them.
_IN_TEXT = (0, 2, 1)


class Piece(NamedTuple):
    """The characters from ``start`` to ``stop`` of a buffer."""

    buffer: str
    start: int
    stop: int


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after the character at ``at``; the one that holds it is split."""
    before, after = [], []
    for piece in pieces:
        edge = min(max(piece.start + at, piece.start), piece.stop)
        if edge > piece.start:
            before.append(piece._replace(stop=edge))
        if edge < piece.stop:
            after.append(piece._replace(start=edge))
        at -= piece.stop - piece.start
    return before, after


def write(pieces: list[Piece]) -> str:
    return "".join(p.buffer[p.start:p.stop] for p in pieces)


def digest(pieces: list[Piece], step: int = 1 << 20) -> str:
    """The SHA-256 of the text that the pieces stand for, in lower-case hex."""
    sha = hashlib.sha256()
    for buffer, start, stop in pieces:
        for at in range(start, stop, step):
            sha.update(buffer[at:min(at + step, stop)].encode())
    return sha.hexdigest()


def rearrange(text: str, form: str, first: int, second: int) -> list[Piece]:
    """``text`` cut at two places, its parts in the order of ``form`` behind their sentinels."""
    before, suffix = cut([Piece(text, 0, len(text))], second)
    prefix, middle = cut(before, first)
    parts = (prefix, suffix, middle)
    return [piece for i in ORDERS[form] for piece in (Piece(SENTINELS[i], 0, len(SENTINELS[i])), *parts[i])]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of a rearranged text in their first order, without sentinels."""
    if form not in ORDERS:
        return [Piece(output, 0, len(output))]
    rest, parts = [Piece(output, 0, len(output))], {}
    order = ORDERS[form]
    for i, after in zip(order, (*order[1:], None)):
        _, rest = cut(rest, len(SENTINELS[i]))
        start = rest[0].start if rest else len(output)
        end = len(output) if after is None else output.index(SENTINELS[after], start)
        parts[i], rest = cut(rest, end - start)
    return [piece for i in _IN_TEXT for piece in parts[i]]


def _draws(seed: str, doc_id: object) -> Iterator[int]:
    """32-bit numbers drawn from the seed and the document's id, the same on every run."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return (int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 32, 4))


def plan(text: str, doc_id: object, seed: str = "1", rearranged_percent: int = 90,
         suffix_first_percent: int = 20) -> tuple[str, int, int]:
    """The form of a document and the two places at which it is cut.

    Texts that are empty or hold a sentinel stay plain, and so does the share of the others
    that is not to be rearranged."""
    a, b, share, order = (n for n, _ in zip(_draws(seed, doc_id), range(4)))
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or share % 100 >= rearranged_percent or any(s in text for s in SENTINELS):
        return "plain", 0, 0
    return ("spm" if order % 100 < suffix_first_percent else "psm"), first, second


def rearrange_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **shares) -> DataFrame:
    """``docs`` with ``n`` (characters), ``form`` (plain, psm or spm), ``prefix_chars`` and
    ``middle_chars`` (null where plain), ``output`` and its SHA-256 ``output_sha256``.

    ``shares`` are the further arguments of ``plan``. A null text is an empty one, a null
    id draws like an empty one, and repeated rows are rearranged alike. Columns named like
    the added ones are replaced."""

    def start() -> Reader:
        def read(rows: pa.RecordBatch) -> list:
            found = []
            for doc_id, text in zip(rows.column(id_col).to_pylist(), rows.column(text_col).to_pylist()):
                text = text or ""
                form, first, second = plan(text, doc_id, **shares)
                if form == "plain":
                    pieces, sizes = [Piece(text, 0, len(text))], (None, None)
                else:
                    pieces, sizes = rearrange(text, form, first, second), (first, second - first)
                found.append((len(text), form, *sizes, write(pieces), digest(pieces)))
            return _arrays(found, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))

        return read

    return with_text_columns(docs, text_col, "n long, form string, prefix_chars long, middle_chars long, "
                                             "output string, output_sha256 string", start)


def restore_texts(rows: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """``rows`` with ``restored``, the document that was rearranged, and ``restored_sha256``.

    Needs only the output and its form. A null output is an empty one, a null form plain."""

    def start() -> Reader:
        def read(batch: pa.RecordBatch) -> list:
            pieces = [restore(output or "", form) for output, form in
                      zip(batch.column(output_col).to_pylist(), batch.column(form_col).to_pylist())]
            return _arrays([(write(p), digest(p)) for p in pieces], (pa.string(), pa.string()))

        return read

    return with_text_columns(rows, output_col, "restored string, restored_sha256 string", start)


def _arrays(rows: list[tuple], types: tuple) -> list[pa.Array]:
    return [pa.array(values, kind) for values, kind in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
