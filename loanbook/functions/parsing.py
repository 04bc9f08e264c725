"""Column expressions that turn feed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.schemas import MONEY

# Text that a CSV export writes for a missing value; compared exactly (no trimming,
# no case folding), so 'XNA' or ' NA' are ordinary values.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# A number as the load accepts it: optional minus sign, digits, optional point and digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: str | Column) -> Column:
    """True for text equal to one of the missing-value tokens."""
    return _col(c).isin(list(NA_TOKENS))


def missing_as_null(c: str | Column) -> Column:
    """The text, or NULL when it is NULL or a missing-value token."""
    col = _col(c)
    return F.when(is_na_token(col), F.lit(None).cast("string")).otherwise(col)


def is_number_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number; NULL stays NULL."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_amount(c: str | Column) -> Column:
    """Money to cents as ``decimal(15,2)``; missing, NA-like, junk or too large gives 0."""
    col = _col(c)
    parsed = F.when(is_number_text(col), col.try_cast(MONEY))
    return F.coalesce(parsed, F.lit(0).cast(MONEY))


def parse_int_truncated(c: str | Column) -> Column:
    """The integer part of a numeric text, truncated toward zero; otherwise NULL."""
    col = _col(c)
    return F.when(is_number_text(col), col.try_cast("decimal(38,10)").try_cast("int"))


def parse_id(c: str | Column) -> Column:
    """A 64-bit id from text: NULL when missing, '100002.0' is 100002; other text is an error."""
    text = missing_as_null(c)
    return F.regexp_replace(text, r"^(-?[0-9]+)\.0*$", "$1").cast("bigint")


def number_key(c: str | Column) -> Column:
    """A text key under which numbers compare by value and NA tokens equal NULL.

    '100', '0100' and '100.0' share the key '100'. The key is made from the text alone,
    so it is exact at any length and the same in every session. Unparseable text does
    not match the pattern and keeps its exact characters.
    """
    # the sign of a zero, leading zeros and zeros that end the fraction say nothing
    spelled = r"^(?:-(?=[0.]+$))?(-?)0*([0-9]+?)(?:\.0+|(\.[0-9]*[1-9])0*)?$"
    return F.regexp_replace(missing_as_null(c), spelled, "$1$2$3")


def floor_at_zero(c: str | Column) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest``)."""
    col = _col(c)
    return F.when(col < 0, F.lit(0)).otherwise(col)
