"""The star schema built from the base tables, and its declared data tests.

Staging views are plain projections of the base tables. The four dimensions
and the fact are rebuilt in full on every build (replaced, never appended).
All five join on borrower_id, so the fact's four left joins shuffle the
application side once and reuse that partitioning for every join.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.rounding import exact_mean
from loanbook.schemas import MART_ORDER, MONEY_SUM
from loanbook.sources.store import TableStore

# Staging views: name -> (base table, columns kept).
STAGING = {
    "stg_borrowers": ("borrowers", ["borrower_id", "gender", "income", "education", "family_status"]),
    "stg_employment": ("employment", ["borrower_id", "occupation_type", "years_employed"]),
    "stg_loan_applications": ("loan_applications", ["application_id", "borrower_id", "loan_amount", "target"]),
    "stg_bureau_records": ("bureau_records", ["bureau_id", "borrower_id", "credit_active", "credit_type",
                                              "credit_amount", "overdue_amount"]),
    "stg_previous_loans": ("previous_loans", ["previous_loan_id", "borrower_id", "loan_amount",
                                              "contract_status", "loan_type"]),
    "stg_installments": ("installments", ["installment_id", "previous_loan_id", "installment_amount",
                                          "payment_amount", "days_late"]),
}


def staging_views(store: TableStore, publish: bool = True) -> dict[str, DataFrame]:
    """The six staging projections; with ``publish`` also registered as temp views."""
    views = {}
    for name, (table, cols) in STAGING.items():
        df = store.read(table).select(*cols)
        if publish:
            df.createOrReplaceTempView(name)
        views[name] = df
    return views


def dim_borrowers(stg_borrowers: DataFrame) -> DataFrame:
    return stg_borrowers.select("borrower_id", "gender", "education", "family_status", "income")


def dim_employment(stg_employment: DataFrame) -> DataFrame:
    """One row per employment row; no dedup (repeated loads show up in the tests)."""
    return stg_employment.select("borrower_id", "occupation_type", "years_employed")


def dim_credit_profile(stg_bureau: DataFrame) -> DataFrame:
    """Per borrower: bureau rows, exact credit and overdue totals, rows exactly 'Active'."""
    return stg_bureau.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("total_bureau_records"),
        F.sum("credit_amount").cast(MONEY_SUM).alias("total_credit_amount"),
        F.sum("overdue_amount").cast(MONEY_SUM).alias("total_overdue_amount"),
        F.sum(F.when(F.col("credit_active") == "Active", 1).otherwise(0)).cast("bigint")
        .alias("active_credit_count"),
    )


def dim_previous_loan_summary(stg_previous: DataFrame) -> DataFrame:
    """Per borrower: previous loans of every status, exact total and mean amount."""
    agg = stg_previous.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("previous_loan_count"),
        F.sum("loan_amount").cast(MONEY_SUM).alias("total_previous_loan_amount"),
    )
    return agg.select(
        "borrower_id",
        "previous_loan_count",
        exact_mean(F.col("total_previous_loan_amount"), F.col("previous_loan_count"))
        .alias("avg_previous_loan_amount"),
        "total_previous_loan_amount",
    )


def fact_loan_applications(
    stg_loan_applications: DataFrame,
    dim_b: DataFrame,
    dim_e: DataFrame,
    dim_c: DataFrame,
    dim_p: DataFrame,
) -> DataFrame:
    """Each application with borrower attributes, employment and bureau and
    previous-loan measures; only the seven measures default to 0 when unmatched."""
    # every side grows with the borrowers: merged where the rows are, never sent whole to every executor
    f = stg_loan_applications.alias("f")
    joined = (
        f.join(dim_b.alias("b").hint("merge"), F.col("f.borrower_id") == F.col("b.borrower_id"), "left")
        .join(dim_e.alias("e").hint("merge"), F.col("f.borrower_id") == F.col("e.borrower_id"), "left")
        .join(dim_c.alias("c").hint("merge"), F.col("f.borrower_id") == F.col("c.borrower_id"), "left")
        .join(dim_p.alias("p").hint("merge"), F.col("f.borrower_id") == F.col("p.borrower_id"), "left")
    )
    zero = F.lit(0)
    return joined.select(
        F.col("f.application_id").alias("application_id"),
        F.col("f.borrower_id").alias("borrower_id"),
        F.col("f.loan_amount").alias("loan_amount"),
        F.col("f.target").alias("target"),
        F.col("b.income").alias("income"),
        F.col("b.education").alias("education"),
        F.col("b.family_status").alias("family_status"),
        F.col("e.occupation_type").alias("occupation_type"),
        F.col("e.years_employed").alias("years_employed"),
        F.coalesce(F.col("c.total_bureau_records"), zero.cast("bigint")).alias("total_bureau_records"),
        F.coalesce(F.col("c.total_credit_amount"), zero.cast(MONEY_SUM)).alias("total_credit_amount"),
        F.coalesce(F.col("c.total_overdue_amount"), zero.cast(MONEY_SUM)).alias("total_overdue_amount"),
        F.coalesce(F.col("c.active_credit_count"), zero.cast("bigint")).alias("active_credit_count"),
        F.coalesce(F.col("p.previous_loan_count"), zero.cast("bigint")).alias("previous_loan_count"),
        F.coalesce(F.col("p.avg_previous_loan_amount"), zero.cast("double")).alias("avg_previous_loan_amount"),
        F.coalesce(F.col("p.total_previous_loan_amount"), zero.cast(MONEY_SUM))
        .alias("total_previous_loan_amount"),
    )


def build_marts(views: dict[str, DataFrame], store: TableStore | None = None) -> dict[str, DataFrame]:
    """The five marts as DataFrames, in dependency order.

    With a ``store`` the four dimensions, which depend only on staging views, are
    written concurrently and then committed (each replacing the previous build);
    the fact is built from the stored dimensions and written last."""
    dims = {
        "dim_borrowers": dim_borrowers(views["stg_borrowers"]),
        "dim_employment": dim_employment(views["stg_employment"]),
        "dim_credit_profile": dim_credit_profile(views["stg_bureau_records"]),
        "dim_previous_loan_summary": dim_previous_loan_summary(views["stg_previous_loans"]),
    }
    if store is None:
        marts = dict(dims)
        marts["fact_loan_applications"] = fact_loan_applications(
            views["stg_loan_applications"], *[dims[n] for n in MART_ORDER[:4]]
        )
        return marts

    def write(item):
        name, df = item
        path = store.new_path(name)
        rows, _ = store.write_files(df, path)
        return name, path, rows, df.schema

    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        written = list(pool.map(write, dims.items()))
    for name, path, rows, schema in written:
        store.commit_files(name, path, rows, schema=schema, replace=True, step=f"build:{name}")
    marts = {name: store.read(name) for name in dims}
    fact = fact_loan_applications(views["stg_loan_applications"], *[marts[n] for n in MART_ORDER[:4]])
    store.replace("fact_loan_applications", fact, step="build:fact_loan_applications")
    marts["fact_loan_applications"] = store.read("fact_loan_applications")
    return marts


def warehouse_build(store: TableStore) -> list[tuple[str, int]]:
    """Publish the staging views, then overwrite the four dimensions and the fact.
    Returns rows stored per mart."""
    build_marts(staging_views(store), store)
    return [(name, store.row_count(name)) for name in MART_ORDER]


def read_marts(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in MART_ORDER}


# ---------------------------------------------------------------- mart tests
MART_TESTS = [
    ("unique", "dim_borrowers", "borrower_id"),
    ("not_null", "dim_borrowers", "borrower_id"),
    ("unique", "dim_employment", "borrower_id"),
    ("not_null", "dim_employment", "borrower_id"),
    ("unique", "dim_credit_profile", "borrower_id"),
    ("not_null", "dim_credit_profile", "borrower_id"),
    ("unique", "dim_previous_loan_summary", "borrower_id"),
    ("not_null", "dim_previous_loan_summary", "borrower_id"),
    ("unique", "fact_loan_applications", "application_id"),
    ("not_null", "fact_loan_applications", "application_id"),
    ("not_null", "fact_loan_applications", "borrower_id"),
    ("relationships", "fact_loan_applications", "borrower_id"),
]

MART_TEST_SCHEMA = "test string, table_name string, column_name string, failures bigint, passed boolean"


def mart_tests(spark: SparkSession, marts: dict[str, DataFrame]) -> DataFrame:
    """The twelve declared tests, one row each with its failure count; computed as one
    union of small aggregates, so all twelve run in a single job."""
    parts = []
    for test, table, col in MART_TESTS:
        df = marts[table]
        if test == "unique":
            failures = (
                df.filter(F.col(col).isNotNull()).groupBy(col).count()
                .agg(F.count(F.when(F.col("count") > 1, 1)).alias("failures"))
            )
        elif test == "not_null":
            failures = df.agg(F.count(F.when(F.col(col).isNull(), 1)).alias("failures"))
        else:
            parent = marts["dim_borrowers"].select(F.col("borrower_id").alias(col))
            failures = (
                df.filter(F.col(col).isNotNull()).join(parent, col, "left_anti")
                .agg(F.count(F.lit(1)).alias("failures"))
            )
        parts.append(failures.select(
            F.lit(test).alias("test"), F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"), F.col("failures").cast("bigint").alias("failures"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# ------------------------------------------------------------ clustered layout
def cluster_tables_by_key(store: TableStore, partitions: int | None = None) -> list[tuple[str, int]]:
    """Rewrite tables laid out by their join and filter keys, in place of indexes.

    installments by previous_loan_id, previous_loans and bureau_records by
    borrower_id: range-partitioned and sorted on the key, so each file covers a
    narrow key range and Parquet min/max statistics let filtered scans skip files
    and row groups. The fact is split into folders by target and sorted by income
    within files. Each table's own id is the last range key, so the rows of a very
    common loan, borrower or income spread over several files. Contents are unchanged;
    returns rows per rewritten table.
    """
    spark = store.spark
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    layouts = {
        "installments": ["previous_loan_id", "installment_id"],
        "previous_loans": ["borrower_id", "previous_loan_id"],
        "bureau_records": ["borrower_id", "bureau_id"],
        "fact_loan_applications": ["target", "income", "application_id"],
    }
    folders = {"fact_loan_applications": ["target"]}
    out = []
    for table, keys in layouts.items():
        if not store.exists(table):
            continue
        laid = store.read(table).repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys]) \
            .sortWithinPartitions(*keys)
        store.replace(table, laid, partition_by=folders.get(table), step=f"cluster:{table}")
        out.append((table, store.row_count(table)))
    return out
