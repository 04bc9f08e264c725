"""Removing borrowers whose data has passed its retention date from every stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.schemas import BASE_TABLE_ORDER, MART_ORDER
from loanbook.sources.store import TableStore

DEFAULT_CUTOFF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def expired_borrowers(application: DataFrame, borrowers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Ids of stored borrowers whose every application row was extracted before ``cutoff``."""
    latest = application.groupBy(F.col("SK_ID_CURR").alias("borrower_id")).agg(F.max("extracted_at").alias("latest"))
    return borrowers.select("borrower_id").join(latest.where(F.col("latest") < F.lit(cutoff)), "borrower_id", "left_semi")


def expire_borrowers(store: TableStore, application: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> list[tuple[str, int, int, int]]:
    """Remove all rows of expired borrowers from the six base tables and five marts.

    A table that holds such rows is written anew without them, all other rows as they were,
    and the files it had are deleted. Returns per table its name and the rows before,
    removed and left. Running it again removes nothing."""
    gone = expired_borrowers(application, store.read("borrowers"), cutoff).checkpoint()
    gone_loans = store.read("previous_loans").join(gone, "borrower_id", "left_semi").select("previous_loan_id").checkpoint()
    report = []
    for table in (*BASE_TABLE_ORDER, *MART_ORDER):
        rows, before = store.read(table), store.row_count(table)
        keys, key = (gone_loans, "previous_loan_id") if table == "installments" else (gone, "borrower_id")
        if before and not rows.join(keys, key, "left_semi").isEmpty():
            store.replace(table, rows.join(keys, key, "left_anti").select(rows.columns))
            store.remove_replaced(table)
        report.append((table, before, before - store.row_count(table), store.row_count(table)))
    return report
