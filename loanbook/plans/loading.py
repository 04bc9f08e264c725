"""Loading cleaned feeds into the six base tables.

A load writes the tables parent first: borrowers, employment,
loan_applications, bureau_records, previous_loans, installments. Each child
batch is filtered against its parent *as stored after this load's parent
write*, so the parent is re-read from the store rather than taken from the
batch. Every batch is written to a staging folder first, which cuts its
lineage, is validated there against the table's rules, and only then gets its
surrogate ids and is committed. A rejected batch stops the load; tables
written earlier stay written.

Borrowers and previous loans are insert-only (stored ids are skipped); the
other four tables are appended for every qualifying row, which keeps the
established load's behaviour: loading the same delivery twice duplicates them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.parsing import floor_at_zero
from loanbook.operators.dedup import first_per_key
from loanbook.operators.numbering import assign_numbers, positions_in_ranges
from loanbook.operators.sampling import sample_exact
from loanbook.plans.cleaning import (
    clean_application,
    clean_bureau,
    clean_installments,
    clean_previous,
)
from loanbook.schemas import BASE_TABLE_ORDER, BASE_TABLES, SURROGATE_IDS
from loanbook.sources.feeds import Feeds
from loanbook.sources.store import TableStore

# Order in which the winning application row per borrower is chosen.
WINNER_ORDER = [
    "code_gender", "amt_income_total", "target", "days_employed",
    "occupation_type", "name_education_type", "name_family_status",
]

# Columns that order new rows when they receive surrogate ids (the DDL order of the
# table's other columns).
ID_ORDER = {
    "employment": ["borrower_id", "years_employed", "occupation_type"],
    "loan_applications": ["borrower_id", "loan_amount", "annuity", "credit_term", "target"],
    "bureau_records": ["borrower_id", "credit_active", "credit_type", "credit_amount",
                       "overdue_amount"],
    "installments": ["previous_loan_id", "installment_amount", "payment_amount", "days_late"],
}

# The amount of each base table whose exact sum tells whether two loads hold the same rows.
CONTROL_COLUMNS = {
    "borrowers": "income", "employment": "years_employed", "loan_applications": "loan_amount",
    "bureau_records": "credit_amount", "previous_loans": "loan_amount", "installments": "payment_amount",
}

# Validation rules per base table: (rule, column, detail).
RULES: dict[str, list[tuple[str, str, object]]] = {
    "borrowers": [
        ("primary_key", "borrower_id", None),
        ("accepted_values", "gender", ["M", "F", "XNA"]),
        ("non_negative", "income", None),
    ],
    "employment": [
        ("not_null", "borrower_id", None),
        ("non_negative", "years_employed", None),
        ("foreign_key", "borrower_id", ("borrowers", "borrower_id")),
    ],
    "loan_applications": [
        ("not_null", "borrower_id", None),
        ("accepted_values", "target", [0, 1]),
        ("non_negative", "loan_amount", None),
        ("foreign_key", "borrower_id", ("borrowers", "borrower_id")),
    ],
    "bureau_records": [
        ("not_null", "borrower_id", None),
        ("foreign_key", "borrower_id", ("borrowers", "borrower_id")),
    ],
    "previous_loans": [
        ("primary_key", "previous_loan_id", None),
        ("not_null", "borrower_id", None),
        ("foreign_key", "borrower_id", ("borrowers", "borrower_id")),
    ],
    "installments": [
        ("not_null", "previous_loan_id", None),
        ("foreign_key", "previous_loan_id", ("previous_loans", "previous_loan_id")),
    ],
}


# --------------------------------------------------------------- batch builders
def _keys(stored: DataFrame, key: str) -> DataFrame:
    """The keys of a stored table to join with. They grow with the table, so they are merged
    where the rows are, and never collected to be sent to every executor."""
    return stored.select(key).hint("merge")


def application_winners(clean_app: DataFrame) -> DataFrame:
    """The one cleaned application row per borrower that feeds borrowers and employment."""
    return first_per_key(clean_app, "sk_id_curr", WINNER_ORDER)


def borrowers_batch(winners: DataFrame, stored_borrowers: DataFrame) -> DataFrame:
    """New borrowers: one per id not already stored."""
    rows = winners.select(
        F.col("sk_id_curr").alias("borrower_id"),
        F.col("code_gender").alias("gender"),
        F.col("amt_income_total").alias("income"),
        F.col("name_education_type").alias("education"),
        F.col("name_family_status").alias("family_status"),
    )
    return rows.join(_keys(stored_borrowers, "borrower_id"), "borrower_id", "left_anti")


def employment_batch(winners: DataFrame, stored_borrowers: DataFrame) -> DataFrame:
    """Employment rows (without ids) of stored borrowers: occupation 'UNKNOWN' when
    missing, employment days floored at 0 (the 365243 sentinel stays, days stay days)."""
    rows = winners.select(
        F.col("sk_id_curr").alias("borrower_id"),
        floor_at_zero("days_employed").cast("int").alias("years_employed"),
        F.coalesce(F.col("occupation_type"), F.lit("UNKNOWN")).alias("occupation_type"),
    )
    return rows.join(_keys(stored_borrowers, "borrower_id"), "borrower_id", "left_semi")


def loan_applications_batch(clean_app: DataFrame, amount_column: str = "amt_income_total") -> DataFrame:
    """Every cleaned application row (no dedup by borrower), the loan amount taken from
    ``amount_column`` (income by default, as the established load fills it)."""
    return clean_app.select(
        F.col("sk_id_curr").alias("borrower_id"),
        F.col(amount_column).cast("decimal(15,2)").alias("loan_amount"),
        F.lit(None).cast("decimal(15,2)").alias("annuity"),
        F.lit(None).cast("int").alias("credit_term"),
        F.col("target").cast("int").alias("target"),
    )


def bureau_batch(clean_bur: DataFrame, stored_borrowers: DataFrame) -> DataFrame:
    """Cleaned bureau rows (without ids) of stored borrowers."""
    rows = clean_bur.select(
        F.col("sk_id_curr").alias("borrower_id"),
        "credit_active",
        "credit_type",
        F.col("amt_credit_sum").alias("credit_amount"),
        F.col("amt_credit_sum_overdue").alias("overdue_amount"),
    )
    return rows.join(_keys(stored_borrowers, "borrower_id"), "borrower_id", "left_semi")


def previous_loans_batch(clean_prev: DataFrame, stored_borrowers: DataFrame,
                         stored_previous: DataFrame) -> DataFrame:
    """Cleaned previous loans of stored borrowers whose loan id is not stored yet."""
    rows = clean_prev.select(
        F.col("sk_id_prev").alias("previous_loan_id"),
        F.col("sk_id_curr").alias("borrower_id"),
        F.col("amt_credit").alias("loan_amount"),
        F.col("name_contract_status").alias("contract_status"),
        F.col("name_contract_type").alias("loan_type"),
    )
    rows = rows.join(_keys(stored_previous, "previous_loan_id"), "previous_loan_id", "left_anti")
    return rows.join(_keys(stored_borrowers, "borrower_id"), "borrower_id", "left_semi").select(
        "previous_loan_id", "borrower_id", "loan_amount", "contract_status", "loan_type"
    )


def installments_batch(clean_inst: DataFrame, stored_previous: DataFrame) -> DataFrame:
    """Cleaned payments (without ids) of stored previous loans; the payment day is
    stored as days_late (it is an offset, not a lateness)."""
    rows = clean_inst.select(
        F.col("sk_id_prev").alias("previous_loan_id"),
        F.col("amt_instalment").alias("installment_amount"),
        F.col("amt_payment").alias("payment_amount"),
        F.col("days_entry_payment").cast("int").alias("days_late"),
    )
    return rows.join(_keys(stored_previous, "previous_loan_id"), "previous_loan_id", "left_semi")


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, exact total of the control column and largest surrogate id (0 if none) per base table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_stored"),
               F.coalesce(F.sum(CONTROL_COLUMNS[name]), F.lit(0)).cast("decimal(25,2)").alias("control_total"),
               F.coalesce(F.max(SURROGATE_IDS[name]) if name in SURROGATE_IDS else F.lit(0), F.lit(0)).cast("bigint").alias("largest_id"))
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ validation
def rule_violations(table: str, batch: DataFrame, store: TableStore) -> list[tuple[str, int]]:
    """Violation counts of each of the table's rules on a (stored) batch, in one job."""
    parts = []
    row_level = []
    for rule, col, detail in RULES[table]:
        c = F.col(col)
        if rule == "not_null":
            row_level.append((rule, c.isNull()))
        elif rule == "accepted_values":
            row_level.append((rule, c.isNotNull() & ~c.isin(list(detail))))
        elif rule == "non_negative":
            row_level.append((rule, c.isNotNull() & (c < 0)))
        elif rule == "primary_key":
            stored = store.read(table).select(col).distinct().withColumn("__stored", F.lit(True)).hint("merge")
            per_key = batch.groupBy(col).count().join(stored, col, "left")
            parts.append(
                per_key.agg(
                    F.coalesce(
                        F.sum(F.when((F.col("count") > 1) | F.col("__stored").isNotNull()
                                     | F.col(col).isNull(), F.col("count"))),
                        F.lit(0),
                    ).cast("bigint").alias("violations")
                ).select(F.lit(rule).alias("rule"), "violations")
            )
        elif rule == "foreign_key":
            parent_table, parent_col = detail
            parent = store.read(parent_table).select(F.col(parent_col).alias(col)).hint("merge")
            # Reduce the batch to (key, rows) first: the anti join then moves one row
            # per key, and a key holding a large share of the batch is one partial row
            # per map task.
            keyed = batch.filter(c.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            orphans = keyed.join(parent, col, "left_anti")
            parts.append(
                orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
                    F.lit(rule).alias("rule"), "violations"
                )
            )
    if row_level:
        agg = batch.agg(
            *[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"r{i}")
              for i, (_, cond) in enumerate(row_level)]
        )
        stacked = agg.select(
            F.explode(F.array(*[
                F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(f"r{i}"), F.lit(0)).alias("violations"))
                for i, (rule, _) in enumerate(row_level)
            ])).alias("v")
        ).select("v.rule", "v.violations")
        parts.insert(0, stacked)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    counts = {r.rule: int(r.violations) for r in result.collect()}
    return [(rule, counts.get(rule, 0)) for rule, _, _ in RULES[table]]


# ------------------------------------------------------------------------ load
class LoadInterrupted(RuntimeError):
    """Raised by a load stopped on purpose (used to exercise restarts)."""


@dataclass
class TableOutcome:
    table_name: str
    rows_written: int = 0
    status: str = "not_run"  # 'written', 'rejected' or 'not_run'
    violations: list[tuple[str, int]] = field(default_factory=list)


@dataclass
class LoadOutcome:
    run_id: str
    tables: dict[str, TableOutcome]

    def report_rows(self) -> list[tuple[str, int, str]]:
        return [(t, o.rows_written, o.status) for t, o in self.tables.items()]

    def gate_rows(self) -> list[tuple[str, str, int, bool]]:
        rows = []
        for t, o in self.tables.items():
            accepted = all(v == 0 for _, v in o.violations)
            rows.extend((t, rule, v, accepted) for rule, v in o.violations)
        return rows

    @property
    def rejected(self) -> bool:
        return any(o.status == "rejected" for o in self.tables.values())


REPORT_SCHEMA = "table_name string, rows_written bigint, status string"
GATE_SCHEMA = "table_name string, rule string, violations bigint, batch_accepted boolean"


def create_base_tables(store: TableStore, run_id: str | None = None) -> None:
    """Recreate the six base tables as empty."""
    store.create_many(BASE_TABLES, run_id=run_id, step="create")


def sample_feeds(feeds: Feeds, fraction: float, seed: int = 42) -> Feeds:
    """Each feed sampled on its own (salted by its name), as the load's sampling step."""
    return feeds.map(lambda name, df: sample_exact(df, fraction, seed, salt=name))


def load_delivery(
    spark: SparkSession,
    feeds: Feeds,
    store: TableStore,
    run_id: str | None = None,
    loan_amount_column: str = "AMT_INCOME_TOTAL",
    sample_fraction: float | None = None,
    seed: int = 42,
    stop_after_writes: int | None = None,
    stop_inside_write: bool = False,
    ranges: int | None = None,
) -> LoadOutcome:
    """Load one delivery of the four feeds onto the stored base tables.

    With a ``run_id`` already seen by the store, tables that run committed are
    skipped, so a stopped load restarts where it stopped. ``stop_after_writes``
    (with ``stop_inside_write``, leaving half-written files of the next table)
    stops the run on purpose after that many commits of this attempt.
    ``ranges`` sets over how many tasks new rows are numbered (the shuffle partition
    count by default).
    """
    run_id = run_id or uuid.uuid4().hex
    done = store.committed_steps(run_id)
    if sample_fraction is not None:
        feeds = sample_feeds(feeds, sample_fraction, seed)
    amount_col = loan_amount_column.lower()
    extra = () if loan_amount_column == "AMT_INCOME_TOTAL" else (loan_amount_column,)
    clean_app = clean_application(feeds.application, extra_amounts=extra)
    winners = application_winners(clean_app)

    builders = {
        "borrowers": lambda: borrowers_batch(winners, store.read("borrowers")),
        "employment": lambda: employment_batch(winners, store.read("borrowers")),
        "loan_applications": lambda: loan_applications_batch(clean_app, amount_col),
        "bureau_records": lambda: bureau_batch(clean_bureau(feeds.bureau), store.read("borrowers")),
        "previous_loans": lambda: previous_loans_batch(
            clean_previous(feeds.previous), store.read("borrowers"), store.read("previous_loans")
        ),
        "installments": lambda: installments_batch(
            clean_installments(feeds.installments), store.read("previous_loans")
        ),
    }

    outcome = LoadOutcome(run_id, {t: TableOutcome(t) for t in BASE_TABLE_ORDER})
    def prepare(table: str) -> _Prepared:
        """Stage, validate and (for tables with surrogate ids) number one batch,
        writing files but committing nothing."""
        batch = builders[table]()
        id_col = SURROGATE_IDS.get(table)
        if id_col:
            # stage the batch already cut into key ranges and sorted, with each row's
            # position in its range: numbering later needs only per-range offsets.
            batch = positions_in_ranges(batch, ID_ORDER[table], ranges)
        staged_path = store.new_path(table) + "-staged"
        rows, _ = store.write_files(batch, staged_path)
        staged = spark.read.schema(batch.schema).parquet(staged_path)
        violations = rule_violations(table, staged, store)
        prepared = _Prepared(table, staged_path, rows, None, violations)
        if id_col and not any(v for _, v in violations):
            numbered = assign_numbers(staged, id_col, start=store.max_id(table) + 1).select(
                *BASE_TABLES[table].fieldNames()
            )
            final_path = store.new_path(table)
            prepared.rows, prepared.max_id = store.write_files(numbered, final_path, id_col=id_col)
            prepared.path, prepared.staged_path = final_path, staged_path
        return prepared

    commits_this_attempt = 0
    for group in LOAD_GROUPS:
        pending = [t for t in group if f"load:{t}" not in done]
        if stop_after_writes is not None:
            # only the tables this attempt will still commit are worth preparing
            pending = pending[:max(0, stop_after_writes - commits_this_attempt)]
        # Tables of one group depend only on tables committed before it, so their
        # batches are prepared concurrently; commits still happen one by one, in order.
        if len(pending) > 1:
            with ThreadPoolExecutor(max_workers=len(pending)) as pool:
                prepared = dict(zip(pending, pool.map(prepare, pending)))
        else:
            prepared = {t: prepare(t) for t in pending}
        for table in group:
            step = f"load:{table}"
            if step in done:
                c = done[step]
                outcome.tables[table] = TableOutcome(
                    table, c.rows, "written", [(r, 0) for r, _, _ in RULES[table]]
                )
                continue
            if stop_after_writes is not None and commits_this_attempt >= stop_after_writes:
                if stop_inside_write and table not in prepared:
                    # Leave uncommitted files behind, as a crash during the write would.
                    store.write_files(builders[table](), store.new_path(table) + "-partial")
                raise LoadInterrupted(f"stopped before committing {table}")
            p = prepared[table]
            outcome.tables[table].violations = p.violations
            if any(v for _, v in p.violations):
                outcome.tables[table].status = "rejected"
                return outcome
            store.commit_files(table, p.path, p.rows, p.max_id, run_id=run_id, step=step)
            if p.staged_path:
                store.remove_own_folder(p.staged_path)
            outcome.tables[table].rows_written = p.rows
            outcome.tables[table].status = "written"
            commits_this_attempt += 1
    return outcome


@dataclass
class _Prepared:
    table: str
    path: str
    rows: int
    max_id: int | None
    violations: list[tuple[str, int]]
    staged_path: str | None = None


# Tables whose batches depend only on tables of earlier groups.
LOAD_GROUPS = (
    ("borrowers",),
    ("employment", "loan_applications", "bureau_records", "previous_loans"),
    ("installments",),
)
