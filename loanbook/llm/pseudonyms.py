"""Replacing personal data by pseudonyms of the same format.

Numbers, dates and addresses that pass their own checks are permuted within their
format by a keyed Feistel network: a card number becomes another valid card number, a
date another date. Under one key equal values get equal pseudonyms in every document
and different values different ones, so records stay linked without naming anyone.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from loanbook.llm.columns import Reader, with_text_columns

_ROUNDS = 8
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = blake2b(key).digest()

    def __call__(self, value: int, size: int, kind: str) -> int:
        """The number below ``size`` that stands for ``value``."""
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        while True:  # until the walk is back below the size; it starts there, so it ends
            left, right = value >> half, value & ((1 << half) - 1)
            for i in range(_ROUNDS):
                said = blake2b(f"{kind}:{size}:{i}:{right}".encode(), key=self.key, digest_size=max(16, -(-half // 8))).digest()
                left, right = right, left ^ (int.from_bytes(said) & ((1 << half) - 1))
            value = left << half | right
            if value < size:
                return value


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _luhn(digits: str) -> int:
    """The sum that is divisible by ten for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def _card(text: str, move: Permutation) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _luhn(digits) % 10 or len(set(digits)) == 1:
        return None
    body = str(move(int(digits[:-1]), 10 ** (len(digits) - 1), "card")).zfill(len(digits) - 1)
    return _refill(text, body + str(-_luhn(body + "0") % 10))


def _address(text: str, move: Permutation) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))


def _phone(text: str, move: Permutation) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 9 <= len(digits) <= 15:
        return None
    kept = len(digits) - 9  # the country code, if any, and what follows it directly
    return _refill(text, digits[:kept] + str(move(int(digits[kept:]), 10 ** 9, "phone")).zfill(9))


def _issued(digits: str) -> bool:
    """Whether area, group and serial number of a social security number are in use."""
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _social(text: str, move: Permutation) -> str | None:
    """Moves among the numbers that can be issued; others are none."""
    digits = text.replace("-", "")
    if not _issued(digits):
        return None
    while True:  # the walk starts at such a number, so it comes back to one
        digits = str(move(int(digits), 10 ** 9, "social")).zfill(9)
        if _issued(digits):
            return _refill(text, digits)


_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049  # up to 2099


def _date(text: str, move: Permutation) -> str | None:
    """Year first, or day first, or month first where only that is a date. Days and months
    keep their number of digits, so a date has one pseudonym whether or not it is padded."""
    mark = re.search(r"\D", text)[0]
    a, b, c = map(int, text.split(mark))
    orders = [(0, 1, 2)] if a > 31 else [(2, 1, 0), (2, 0, 1)]
    for order in orders:
        try:
            day = (date(*((a, b, c)[i] for i in order)) - _FIRST_DAY).days
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            old = new = _FIRST_DAY + timedelta(days=day)
            while new is old or (new.month > 9, new.day > 9) != (old.month > 9, old.day > 9):
                day = move(day, _DAYS, "date")
                new = _FIRST_DAY + timedelta(days=day)
            parts = {i: str(n).zfill(len(text.split(mark)[i])) for i, n in zip(order, (new.year, new.month, new.day))}
            return mark.join(parts[i] for i in range(3))
    return None


def _email(text: str, move: Permutation) -> str | None:
    """Letters and digits of the name move within their kind; the domain stays."""
    name, domain = text.rsplit("@", 1)
    sizes = [26 if c.isascii() and c.isalpha() else 10 if c.isascii() and c.isdigit() else 1 for c in name]
    value, total = 0, 1
    for c, size in zip(name, sizes):
        digit = _LETTERS.index(c.lower()) if size == 26 else int(c) if size == 10 else 0
        value, total = value * size + digit, total * size
    value, new = move(value, total, "email" + domain), []
    for c, size in zip(reversed(name), reversed(sizes)):
        value, digit = divmod(value, size)
        new.append(_LETTERS[digit] if size == 26 else str(digit) if size == 10 else c)
    return "".join(reversed(new)) + "@" + domain


#: Format, pattern and pseudonym of each kind; a pseudonym of None leaves an invalid value.
_KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "date": (r"\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\g<mark>\d{4}", _date),
    "ip": (r"\d{1,3}(?:\.\d{1,3}){3}", _address),
    "social": (r"\d{3}-\d\d-\d{4}", _social),
    "card": (r"\d(?:[ -]?\d){12,18}", _card),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", _phone),
}
_NUMBER = re.compile(r"(?<![\w.+-])(?=[\d(+])(?:" + "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _KINDS.items()).replace(
        r"([./])\d\d?\g<mark>", r"(?P<mark>[./])\d\d?(?P=mark)") + r")(?![\w-]|\.\d)")
_EMAIL = re.compile(r"(?<![\w.+-])[\w+-][\w.+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def pseudonymise(text: str, move: Permutation) -> tuple[str, list[dict]]:
    """The text with its personal data replaced, and what was found (kind, start, length)."""
    found, finds = [], [(m, "email", _email) for m in _EMAIL.finditer(text)] if "@" in text else []
    finds += [(m, kind, _KINDS[kind][1]) for m in _NUMBER.finditer(text) for kind in _KINDS if m[kind]]
    parts, at = [], 0
    for match, kind, change in sorted(finds, key=lambda f: f[0].start()):
        new = change(match[0], move) if match.start() >= at else None
        if new is not None:
            parts += [text[at:match.start()], new]
            at = match.end()
            found.append({"kind": kind, "start": match.start(), "length": len(match[0])})
    return "".join([*parts, text[at:]]), found


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with e-mail addresses, card, phone and social security numbers, IPv4
    addresses and dates replaced by pseudonyms, plus ``found`` (kind, start and length in
    characters of the text as it was).

    The same key gives the same pseudonyms; whoever has it can undo them. A null text
    stays null. A column named ``found`` is replaced."""

    def start() -> Reader:
        move = Permutation(key.encode())

        def read(rows: pa.RecordBatch) -> list:
            done = [(None, []) if t is None else pseudonymise(t, move) for t in rows.column(text_col).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
            return [pa.array([t for t, _ in done], pa.string()), pa.array([f for _, f in done], kind)]

        return read

    columns = docs.columns
    schema = f"`{text_col}` string, found array<struct<kind string, start int, length int>>"
    return with_text_columns(docs, text_col, schema, start).select(*[c for c in columns if c != "found"], "found")
