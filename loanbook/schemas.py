"""Column lists and table schemas of the loan warehouse.

Raw feeds arrive as the text a CSV export gives: ids are typed, everything the
load has to parse (amounts, day counts, the default flag) is a string. The base
tables are typed; money is ``decimal(15,2)``, sums of money ``decimal(25,2)``.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "timestamp": T.TimestampType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "decimal(15,2)": T.DecimalType(15, 2), "decimal(25,2)": T.DecimalType(25, 2),
}


def struct(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` using the simple types above
    (built without a Spark session, so the module imports anywhere)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[dtype.strip()], True))
    return T.StructType(fields)

# Feed names, in the order the load consumes them.
APPLICATION = "application_feed"
BUREAU = "bureau_feed"
PREVIOUS = "previous_application_feed"
INSTALLMENTS = "installment_payment_feed"
FEEDS = (APPLICATION, BUREAU, PREVIOUS, INSTALLMENTS)

# Full raw layout of each feed (what a parquet or CSV delivery carries).
FEED_SCHEMAS: dict[str, T.StructType] = {
    APPLICATION: struct(
        "SK_ID_CURR bigint, TARGET string, CODE_GENDER string, AMT_INCOME_TOTAL string, "
        "AMT_CREDIT string, AMT_ANNUITY string, DAYS_EMPLOYED string, OCCUPATION_TYPE string, "
        "NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, extracted_at timestamp"
    ),
    BUREAU: struct(
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_TYPE string, "
        "DAYS_CREDIT int, AMT_CREDIT_SUM string, AMT_CREDIT_SUM_OVERDUE string, "
        "extracted_at timestamp"
    ),
    PREVIOUS: struct(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_CREDIT string, NAME_CONTRACT_STATUS string, "
        "NAME_CONTRACT_TYPE string, DAYS_DECISION int, extracted_at timestamp"
    ),
    INSTALLMENTS: struct(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT string, "
        "DAYS_ENTRY_PAYMENT string, AMT_INSTALMENT string, AMT_PAYMENT string, "
        "extracted_at timestamp"
    ),
}

# The columns the load reads from each feed; dedup compares only these.
READ_COLUMNS: dict[str, tuple[str, ...]] = {
    APPLICATION: (
        "SK_ID_CURR", "CODE_GENDER", "AMT_INCOME_TOTAL", "TARGET", "DAYS_EMPLOYED",
        "OCCUPATION_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    ),
    BUREAU: (
        "SK_ID_CURR", "CREDIT_ACTIVE", "CREDIT_TYPE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_OVERDUE",
    ),
    PREVIOUS: (
        "SK_ID_PREV", "SK_ID_CURR", "AMT_CREDIT", "NAME_CONTRACT_STATUS", "NAME_CONTRACT_TYPE",
    ),
    INSTALLMENTS: ("SK_ID_PREV", "AMT_INSTALMENT", "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT"),
}

# Text columns the load parses as numbers; every other string column is a label.
NUMERIC_TEXT_COLUMNS = frozenset({
    "TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_EMPLOYED",
    "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_OVERDUE", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
    "AMT_INSTALMENT", "AMT_PAYMENT",
})

# Base tables, parent first: the order a load writes them in.
BASE_TABLES: dict[str, T.StructType] = {
    "borrowers": struct(
        "borrower_id bigint, gender string, income decimal(15,2), education string, "
        "family_status string"
    ),
    "employment": struct(
        "employment_id bigint, borrower_id bigint, years_employed int, occupation_type string"
    ),
    "loan_applications": struct(
        "application_id bigint, borrower_id bigint, loan_amount decimal(15,2), "
        "annuity decimal(15,2), credit_term int, target int"
    ),
    "bureau_records": struct(
        "bureau_id bigint, borrower_id bigint, credit_active string, credit_type string, "
        "credit_amount decimal(15,2), overdue_amount decimal(15,2)"
    ),
    "previous_loans": struct(
        "previous_loan_id bigint, borrower_id bigint, loan_amount decimal(15,2), "
        "contract_status string, loan_type string"
    ),
    "installments": struct(
        "installment_id bigint, previous_loan_id bigint, installment_amount decimal(15,2), "
        "payment_amount decimal(15,2), days_late int"
    ),
}
BASE_TABLE_ORDER = tuple(BASE_TABLES)

# Surrogate id column of each base table that numbers its rows (natural keys have none).
SURROGATE_IDS: dict[str, str] = {
    "employment": "employment_id",
    "loan_applications": "application_id",
    "bureau_records": "bureau_id",
    "installments": "installment_id",
}

MART_SCHEMAS: dict[str, T.StructType] = {
    "dim_borrowers": struct(
        "borrower_id bigint, gender string, education string, family_status string, "
        "income decimal(15,2)"
    ),
    "dim_employment": struct(
        "borrower_id bigint, occupation_type string, years_employed int"
    ),
    "dim_credit_profile": struct(
        "borrower_id bigint, total_bureau_records bigint, total_credit_amount decimal(25,2), "
        "total_overdue_amount decimal(25,2), active_credit_count bigint"
    ),
    "dim_previous_loan_summary": struct(
        "borrower_id bigint, previous_loan_count bigint, avg_previous_loan_amount double, "
        "total_previous_loan_amount decimal(25,2)"
    ),
    "fact_loan_applications": struct(
        "application_id bigint, borrower_id bigint, loan_amount decimal(15,2), target int, "
        "income decimal(15,2), education string, family_status string, occupation_type string, "
        "years_employed int, total_bureau_records bigint, total_credit_amount decimal(25,2), "
        "total_overdue_amount decimal(25,2), active_credit_count bigint, "
        "previous_loan_count bigint, avg_previous_loan_amount double, "
        "total_previous_loan_amount decimal(25,2)"
    ),
}
MART_ORDER = tuple(MART_SCHEMAS)

MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)
