"""Cleaning of the four raw feeds.

Each cleaner reads only the columns the load uses, drops rows repeated in
those columns (before any filling, comparing numbers by value and treating
NA-like text as missing), then fills defaults and parses numbers. Because the
parsed values are functions of the comparison key, parsing the kept member of
a group gives the same result as parsing any other member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.parsing import (
    missing_as_null,
    parse_amount,
    parse_int_truncated,
)
from loanbook.operators.dedup import distinct_normalized, distinct_rows
from loanbook.schemas import (
    APPLICATION,
    BUREAU,
    INSTALLMENTS,
    NUMERIC_TEXT_COLUMNS,
    PREVIOUS,
    READ_COLUMNS,
)


def dedup_feed(feed: DataFrame, feed_name: str, count_col: str | None = None) -> DataFrame:
    """Distinct rows of a raw feed over the columns the load reads, raw text kept
    (the smallest spelling within a group), with the group's row count if asked."""
    cols = list(READ_COLUMNS[feed_name])
    return distinct_rows(feed, cols, NUMERIC_TEXT_COLUMNS, count_col)


def distinct_read_rows(feed: DataFrame, feed_name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rows over the read columns, normalized (NA tokens NULL, numbers in
    canonical form); every cleaner parses from these."""
    cols = list(READ_COLUMNS[feed_name]) + [c for c in extra if c not in READ_COLUMNS[feed_name]]
    return distinct_normalized(feed, cols, NUMERIC_TEXT_COLUMNS)


def _label(c: str, fill: str | None = None):
    value = missing_as_null(c)
    return F.coalesce(value, F.lit(fill)) if fill is not None else value


def clean_application(feed: DataFrame, extra_amounts: tuple[str, ...] = ()) -> DataFrame:
    """Repeated rows dropped; gender 'XNA' and target 0 when missing; income to cents
    (0 when missing or junk); employment days as an integer, NULL when missing.

    ``extra_amounts`` names further amount columns to read and parse (for example
    AMT_CREDIT when the loan amount is to come from the credit amount).
    """
    return application_values(distinct_read_rows(feed, APPLICATION, extra_amounts), extra_amounts)


def clean_application_with_time(feed: DataFrame) -> DataFrame:
    """Cleaned application rows that keep ``extracted_at``: rows are distinct over the
    read columns and the extract time, so each content keeps every time it was seen."""
    rows = distinct_read_rows(feed, APPLICATION, ("extracted_at",))
    return application_values(rows, passthrough=("extracted_at",))


def application_values(rows: DataFrame, extra_amounts: tuple[str, ...] = (),
                       passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Fill and parse already-deduplicated raw application rows."""
    target = parse_int_truncated(missing_as_null("TARGET"))
    extra = [c for c in extra_amounts if c not in READ_COLUMNS[APPLICATION]]
    return rows.select(
        F.col("SK_ID_CURR").alias("sk_id_curr"),
        _label("CODE_GENDER", "XNA").alias("code_gender"),
        parse_amount("AMT_INCOME_TOTAL").alias("amt_income_total"),
        F.coalesce(target, F.lit(0)).cast("int").alias("target"),
        parse_int_truncated("DAYS_EMPLOYED").alias("days_employed"),
        _label("OCCUPATION_TYPE").alias("occupation_type"),
        _label("NAME_EDUCATION_TYPE").alias("name_education_type"),
        _label("NAME_FAMILY_STATUS").alias("name_family_status"),
        *[parse_amount(c).alias(c.lower()) for c in extra],
        *passthrough,
    )


def clean_bureau(feed: DataFrame, keep_missing_borrower: bool = False) -> DataFrame:
    """Repeated rows dropped; missing labels 'UNKNOWN'; amounts to cents (0 when
    missing or junk); rows without a borrower dropped unless asked to keep them."""
    return bureau_values(distinct_read_rows(feed, BUREAU), keep_missing_borrower)


def bureau_values(rows: DataFrame, keep_missing_borrower: bool = False) -> DataFrame:
    """Fill and parse already-deduplicated raw bureau rows."""
    out = rows.select(
        F.col("SK_ID_CURR").alias("sk_id_curr"),
        _label("CREDIT_ACTIVE", "UNKNOWN").alias("credit_active"),
        _label("CREDIT_TYPE", "UNKNOWN").alias("credit_type"),
        parse_amount("AMT_CREDIT_SUM").alias("amt_credit_sum"),
        parse_amount("AMT_CREDIT_SUM_OVERDUE").alias("amt_credit_sum_overdue"),
    )
    return out if keep_missing_borrower else out.filter(F.col("sk_id_curr").isNotNull())


def clean_previous(feed: DataFrame, keep_missing_borrower: bool = False) -> DataFrame:
    """Repeated rows dropped; missing status and type 'UNKNOWN'; credit to cents
    (0 when missing or junk); rows without a borrower dropped unless asked."""
    return previous_values(distinct_read_rows(feed, PREVIOUS), keep_missing_borrower)


def previous_values(rows: DataFrame, keep_missing_borrower: bool = False) -> DataFrame:
    """Fill and parse already-deduplicated raw rows of previous applications."""
    out = rows.select(
        F.col("SK_ID_PREV").alias("sk_id_prev"),
        F.col("SK_ID_CURR").alias("sk_id_curr"),
        parse_amount("AMT_CREDIT").alias("amt_credit"),
        _label("NAME_CONTRACT_STATUS", "UNKNOWN").alias("name_contract_status"),
        _label("NAME_CONTRACT_TYPE", "UNKNOWN").alias("name_contract_type"),
    )
    return out if keep_missing_borrower else out.filter(F.col("sk_id_curr").isNotNull())


def clean_installments(feed: DataFrame, keep_missing_loan: bool = False) -> DataFrame:
    """Repeated rows dropped; amounts to cents and the payment day truncated toward
    zero, each 0 when missing or junk; rows without a loan id dropped unless asked."""
    rows = distinct_read_rows(feed, INSTALLMENTS)
    return installment_values(rows, keep_missing_loan)


def installment_values(rows: DataFrame, keep_missing_loan: bool = False) -> DataFrame:
    """Parse already-deduplicated raw installment rows (shared with the stream load)."""
    out = rows.select(
        F.col("SK_ID_PREV").alias("sk_id_prev"),
        parse_amount("AMT_INSTALMENT").alias("amt_instalment"),
        parse_amount("AMT_PAYMENT").alias("amt_payment"),
        F.coalesce(parse_int_truncated("DAYS_ENTRY_PAYMENT"), F.lit(0)).alias("days_entry_payment"),
    )
    return out if keep_missing_loan else out.filter(F.col("sk_id_prev").isNotNull())
