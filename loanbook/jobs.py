"""Runnable jobs: each takes a Spark session and the folder holding the four raw
feeds (``<folder>/<feed>.parquet``) and returns the job's result as a DataFrame.

Reports read the warehouse a full load and build produce from that folder. The
warehouse is built once per session and input folder, in a fresh folder under
``spark.checkpoint.dir``, and later reports in the same session read the stored
tables, as reports read a loaded warehouse in production. Jobs that *are* a
load (``full_load``, ``incremental_load`` ...) always run into a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.dedup import first_per_key
from loanbook.operators.numbering import number_rows
from loanbook.operators.sampling import sample_exact
from loanbook.plans import (
    approx,
    deliveries,
    drivers,
    history,
    known_facts,
    labels,
    losses,
    model,
    periods,
    quality,
    reports,
    retention,
    settlement,
    survival,
    sync,
    warehouse,
)
from loanbook.plans.cleaning import (
    clean_application as _clean_application,
    clean_bureau as _clean_bureau,
    clean_installments as _clean_installments,
    clean_previous as _clean_previous,
    dedup_feed,
)
from loanbook.plans.loading import GATE_SCHEMA, ID_ORDER, REPORT_SCHEMA, WINNER_ORDER, LoadOutcome, loan_applications_batch
from loanbook.schemas import BASE_TABLES, BUREAU, INSTALLMENTS
from loanbook.session import new_run_folder
from loanbook.sources.feeds import Feeds, feed_files, read_feeds
from loanbook.sources.store import TableStore


@dataclass
class Warehouse:
    feeds: Feeds
    store: TableStore
    load: LoadOutcome

    def base(self, table: str) -> DataFrame:
        return self.store.read(table)

    def mart(self, name: str) -> DataFrame:
        """A table of the star schema; raises when the load left out a batch it rests on."""
        rejected = sorted({table for table, _, _, accepted in self.load.gate_rows() if not accepted})
        if rejected:
            raise ValueError(f"the load rejected {', '.join(rejected)}; see the constraint gate for the rules")
        return self.store.read(name)


_BUILT: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, feed_dir: str, rebuild: bool = False) -> Warehouse:
    """Full load plus warehouse build of ``feed_dir``, made once per session and again when the
    feeds' files have changed."""
    key = (spark.sparkContext.applicationId, feed_dir.rstrip("/"), feed_files(spark, feed_dir))
    with _LOCK:
        if rebuild or key not in _BUILT:
            feeds = read_feeds(spark, feed_dir)
            store = TableStore(spark, new_run_folder(spark, "warehouse"))
            outcome = deliveries.full_load(spark, feeds, store)
            warehouse.warehouse_build(store)
            _BUILT[key] = Warehouse(feeds, store, outcome)
        return _BUILT[key]


def _feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    return read_feeds(spark, feed_dir)


def _fact(spark, feed_dir) -> DataFrame:
    return warehouse_for(spark, feed_dir).mart("fact_loan_applications")


def _rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


# ------------------------------------------------------------------ cleaning
def clean_application(spark, feed_dir):
    """The application feed cleaned: repeats dropped, defaults filled, numbers parsed."""
    return _clean_application(_feeds(spark, feed_dir).application)


def clean_bureau(spark, feed_dir):
    """The bureau feed cleaned: repeats dropped, unknown labels filled, amounts parsed."""
    return _clean_bureau(_feeds(spark, feed_dir).bureau)


def clean_previous(spark, feed_dir):
    """The previous-application feed cleaned: repeats dropped, labels filled, credit parsed."""
    return _clean_previous(_feeds(spark, feed_dir).previous)


def clean_installments(spark, feed_dir):
    """The payment feed cleaned: repeats dropped, amounts and the payment day parsed."""
    return _clean_installments(_feeds(spark, feed_dir).installments)


def dedup_feed_rows(spark, feed_dir, feed: str = BUREAU):
    """Distinct rows of one raw feed over the columns the load reads, with row counts."""
    return dedup_feed(_feeds(spark, feed_dir).get(feed), feed, count_col="row_count")


def sample_feed(spark, feed_dir, feed: str = INSTALLMENTS, fraction: float = 0.5, seed: int = 42):
    """An exact-size seeded sample of one raw feed, as the load's sampling step draws it."""
    return sample_exact(_feeds(spark, feed_dir).get(feed), fraction, seed, salt=feed)


def first_row_per_key(spark, feed_dir):
    """The cleaned application row that wins for each borrower id, the same on every run."""
    return first_per_key(_clean_application(_feeds(spark, feed_dir).application), "sk_id_curr", WINNER_ORDER)


# ----------------------------------------------------------------------- load
def load_borrowers(spark, feed_dir):
    """The borrowers one full load writes: one row per borrower id."""
    return warehouse_for(spark, feed_dir).base("borrowers")


def load_employment(spark, feed_dir):
    """The employment rows one full load writes: occupation filled, days floored at 0."""
    return warehouse_for(spark, feed_dir).base("employment")


def load_loan_applications(spark, feed_dir, loan_amount_column: str = "AMT_INCOME_TOTAL"):
    """The loan applications one full load writes, loan amount taken from income unless another
    amount column of the feed is named."""
    if loan_amount_column == "AMT_INCOME_TOTAL":
        return warehouse_for(spark, feed_dir).base("loan_applications")
    cleaned = _clean_application(_feeds(spark, feed_dir).application, extra_amounts=(loan_amount_column,))
    rows = loan_applications_batch(cleaned, loan_amount_column.lower())
    return number_rows(rows, ID_ORDER["loan_applications"], "application_id").select(*BASE_TABLES["loan_applications"].fieldNames())


def load_bureau_records(spark, feed_dir):
    """The bureau records one full load writes: cleaned rows of stored borrowers."""
    return warehouse_for(spark, feed_dir).base("bureau_records")


def load_previous_loans(spark, feed_dir):
    """The previous loans one full load writes; fails when conflicting rows for one
    loan id made the load reject the batch."""
    wh = warehouse_for(spark, feed_dir)
    if wh.load.tables["previous_loans"].status == "rejected":
        raise RuntimeError("previous_loans batch rejected: a loan id carries conflicting rows")
    return wh.base("previous_loans")


def load_installments(spark, feed_dir):
    """The installments one full load writes: cleaned payments of stored previous loans."""
    return warehouse_for(spark, feed_dir).base("installments")


def assign_surrogate_ids(spark, feed_dir, largest_stored_id: int = 0):
    """Bureau rows of one load numbered from ``largest_stored_id + 1``."""
    rows = warehouse_for(spark, feed_dir).base("bureau_records").drop("bureau_id")
    return number_rows(rows, ["borrower_id", "credit_active", "credit_type", "credit_amount",
                              "overdue_amount"], "bureau_id", start=largest_stored_id + 1).select(
        "bureau_id", "borrower_id", "credit_active", "credit_type", "credit_amount", "overdue_amount"
    )


def full_load(spark, feed_dir):
    """Load all four feeds into fresh base tables, parent first; rows written per table."""
    store = TableStore(spark, new_run_folder(spark, "full-load"))
    outcome = deliveries.full_load(spark, _feeds(spark, feed_dir), store)
    return _rows(spark, outcome.report_rows(), REPORT_SCHEMA)


def constraint_gate(spark, feed_dir):
    """Violations of each base table's rules found before its batch was written."""
    return _rows(spark, warehouse_for(spark, feed_dir).load.gate_rows(), GATE_SCHEMA)


def incremental_load(spark, feed_dir, cutoff: dt.datetime = deliveries.DEFAULT_CUTOFF):
    """Two deliveries split by extract time loaded onto stored tables; rows after each."""
    store = TableStore(spark, new_run_folder(spark, "incremental"))
    rows = deliveries.incremental_load(spark, _feeds(spark, feed_dir), store, cutoff)
    return _rows(spark, rows, "table_name string, rows_after_first bigint, rows_after_second bigint, "
                              "rejected boolean")


def resumable_load(spark, feed_dir, stops=((2, True), (1, False), (2, True))):
    """The full load under one run id, stopped on purpose after 2 commits (mid-write
    of the third), then after 1 more, then after 2 more mid-write, then finished."""
    store = TableStore(spark, new_run_folder(spark, "resumable"))
    outcome, _ = deliveries.resumable_load(spark, _feeds(spark, feed_dir), store,
                                           run_id=uuid.uuid4().hex, stops=list(stops))
    return _rows(spark, outcome.report_rows(), REPORT_SCHEMA)


def delivery_sync(spark, feed_dir):
    """The base tables kept in step with monthly deliveries; what they hold after each."""
    return sync.sync_months(spark, _feeds(spark, feed_dir), new_run_folder(spark, "sync"))


def borrower_history(spark, feed_dir):
    """Every version of each borrower's attributes, from monthly deliveries of the application feed."""
    application = _feeds(spark, feed_dir).application
    stored, at = history.BorrowerHistory(spark, new_run_folder(spark, "history")), F.col("extracted_at")
    for _, start, end in sync.months_of(application):
        stored.apply(application.where((at >= start) & (at < end)))
    return stored.read()


def expire_borrowers(spark, feed_dir, cutoff: dt.datetime = retention.DEFAULT_CUTOFF):
    """Borrowers last extracted before ``cutoff`` removed from all stored tables; rows before, removed and left."""
    store, feeds = TableStore(spark, new_run_folder(spark, "retention")), _feeds(spark, feed_dir)
    deliveries.full_load(spark, feeds, store)
    warehouse.warehouse_build(store)
    return _rows(spark, retention.expire_borrowers(store, feeds.application, cutoff),
                 "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint")


def default_drivers(spark, feed_dir):
    """Borrower and credit attributes ranked by how well they tell defaults apart."""
    return drivers.default_drivers(_fact(spark, feed_dir), warehouse_for(spark, feed_dir).mart("dim_borrowers"))


def cluster_tables_by_key(spark, feed_dir):
    """Base tables and the fact rewritten clustered by their join and filter keys."""
    store = TableStore(spark, new_run_folder(spark, "clustered"))
    feeds = _feeds(spark, feed_dir)
    deliveries.full_load(spark, feeds, store)
    warehouse.warehouse_build(store)
    rows = warehouse.cluster_tables_by_key(store)
    return _rows(spark, rows, "table_name string, rows bigint")


def borrower_upsert(spark, feed_dir, cutoffs=(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
                                              dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc))):
    """The application feed merged in three deliveries split by extract time, the
    middle one delivered twice, which must not change the result."""
    store = TableStore(spark, new_run_folder(spark, "upsert"))
    app = _feeds(spark, feed_dir).application
    ts = F.col("extracted_at")
    bounds = [None, *cutoffs, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts >= F.lit(lo))
        if hi is not None:
            cond = cond & (ts < F.lit(hi))
        parts.append(app.filter(cond))
    for i, part in enumerate(parts):
        deliveries.upsert_borrowers(store, part, step=f"upsert:{i}")
        if i == 1:
            deliveries.upsert_borrowers(store, part, step=f"upsert:{i}:again")
    return store.read("borrowers_latest")


def full_refresh(spark, feed_dir):
    """Recreate, load, build and test, run twice to show nothing grows; the mart tests."""
    store = TableStore(spark, new_run_folder(spark, "refresh"))
    feeds = _feeds(spark, feed_dir)
    deliveries.full_refresh(spark, feeds, store)
    return deliveries.full_refresh(spark, feeds, store)


# ------------------------------------------------------------------ warehouse
def staging_views(spark, feed_dir):
    """The six staging views published over the base tables, with their row counts."""
    views = warehouse.staging_views(warehouse_for(spark, feed_dir).store)
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), F.lit(len(df.columns)).alias("column_count"), "rows"
        )
        for name, df in views.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dim_borrowers(spark, feed_dir):
    """The borrower dimension."""
    return warehouse_for(spark, feed_dir).mart("dim_borrowers")


def dim_employment(spark, feed_dir):
    """The employment dimension (no dedup)."""
    return warehouse_for(spark, feed_dir).mart("dim_employment")


def dim_credit_profile(spark, feed_dir):
    """Bureau credit profile per borrower."""
    return warehouse_for(spark, feed_dir).mart("dim_credit_profile")


def dim_previous_loan_summary(spark, feed_dir):
    """Previous-loan summary per borrower."""
    return warehouse_for(spark, feed_dir).mart("dim_previous_loan_summary")


def fact_loan_applications(spark, feed_dir):
    """The application fact with borrower, employment, bureau and previous-loan measures."""
    return _fact(spark, feed_dir)


def warehouse_build(spark, feed_dir):
    """Staging views, dimensions and fact rebuilt (twice, replacing); rows per mart."""
    store = TableStore(spark, new_run_folder(spark, "build"))
    deliveries.full_load(spark, _feeds(spark, feed_dir), store)
    warehouse.warehouse_build(store)
    rows = warehouse.warehouse_build(store)
    return _rows(spark, rows, "table_name string, rows bigint")


def mart_tests(spark, feed_dir):
    """The twelve data tests on the marts, with failure counts."""
    return warehouse.mart_tests(spark, warehouse.read_marts(warehouse_for(spark, feed_dir).store))


# -------------------------------------------------------------------- reports
def income_quartiles(spark, feed_dir):
    """Each application's income quartile (SQL ntile over income, ties by id)."""
    return reports.income_quartiles(_fact(spark, feed_dir))


def risk_segmentation(spark, feed_dir):
    """Default rate and mean exposure, overdue and previous loans per income quartile."""
    return reports.risk_segmentation(_fact(spark, feed_dir))


def risk_segmentation_labeled(spark, feed_dir):
    """The quartile segmentation for display: labels, percent and rounded means."""
    return reports.risk_segmentation_labeled(_fact(spark, feed_dir))


def default_rate_by_education_and_quartile(spark, feed_dir):
    """Default rate percent per education level and income quartile."""
    return reports.default_rate_by_education_and_quartile(_fact(spark, feed_dir))


def late_payment_by_income_quartile(spark, feed_dir):
    """Installments of each income quartile's borrowers and their mean payment day."""
    wh = warehouse_for(spark, feed_dir)
    return reports.late_payment_by_income_quartile(
        wh.mart("fact_loan_applications"), wh.base("installments"), wh.base("previous_loans")
    )


def default_ranking(spark, feed_dir):
    """Per outcome, applications ranked by overdue then credit total, top ten with ties."""
    return reports.default_ranking(_fact(spark, feed_dir))


def top_risky_borrowers(spark, feed_dir):
    """The default ranking with money rounded to cents for display."""
    return reports.top_risky_borrowers(_fact(spark, feed_dir))


def risky_borrowers_by_outcome(spark, feed_dir, outcome: int = 1):
    """The rows of one outcome of the top risky borrowers, without the target."""
    return reports.risky_borrowers_by_outcome(_fact(spark, feed_dir), outcome)


def payment_behavior(spark, feed_dir):
    """Each borrower's five largest payment days with the borrower's mean payment day."""
    wh = warehouse_for(spark, feed_dir)
    return reports.payment_behavior(wh.base("installments"), wh.base("previous_loans"))


def _filtered(spark, feed_dir, **filters):
    wh = warehouse_for(spark, feed_dir)
    return reports.payment_behavior_filtered(
        wh.base("installments"), wh.base("previous_loans"), wh.mart("dim_borrowers"),
        wh.mart("fact_loan_applications"), **filters,
    )


def payment_behavior_filtered(spark, feed_dir, **filters):
    """The filtered late-payment table: top three per borrower, then the 500 largest."""
    return _filtered(spark, feed_dir, **filters)


def days_late_histogram(spark, feed_dir, nbins: int = 50, **filters):
    """Payment days of the filtered late-payment table in equal-width bins."""
    return reports.days_late_histogram(_filtered(spark, feed_dir, **filters), nbins)


def payment_scatter_sample(spark, feed_dir, size: int = 300, seed: int = 42, **filters):
    """A stable sample of the filtered late-payment table for a scatter chart."""
    return reports.payment_scatter_sample(_filtered(spark, feed_dir, **filters), size, seed)


def top_late_borrowers(spark, feed_dir, k: int = 20, **filters):
    """The borrowers of the filtered table with the highest mean payment day."""
    return reports.top_late_borrowers(_filtered(spark, feed_dir, **filters), k)


def portfolio_kpis(spark, feed_dir):
    """One-row portfolio summary."""
    return reports.portfolio_kpis(_fact(spark, feed_dir))


def risk_by_education(spark, feed_dir):
    """Applications, default rate percent and mean loan per education level."""
    return reports.risk_by_education(_fact(spark, feed_dir))


def occupation_defaults(spark, feed_dir, min_applications: int = 100, top: int = 15):
    """Default rate percent of the riskiest occupations with enough applications."""
    return reports.occupation_defaults(_fact(spark, feed_dir), min_applications, top)


def education_options(spark, feed_dir):
    """Distinct education values offered as filter choices."""
    return reports.education_options(warehouse_for(spark, feed_dir).mart("dim_borrowers"))


def loan_distribution(spark, feed_dir, **filters):
    """Filtered loan-level rows for distribution charts, first by application id."""
    wh = warehouse_for(spark, feed_dir)
    return reports.loan_distribution(wh.mart("fact_loan_applications"), wh.mart("dim_borrowers"), **filters)


def loan_amount_histogram(spark, feed_dir, nbins: int = 60, cap: int | None = 5000, **filters):
    """Loan amounts of the distribution rows in equal-width bins per outcome."""
    return reports.loan_amount_histogram(loan_distribution(spark, feed_dir, cap=cap, **filters), nbins)


def equal_width_histogram(spark, feed_dir, column: str = "loan_amount", nbins: int = 60,
                          series: str = "target"):
    """A fact column in equal-width bins shared by all series, over every row."""
    from loanbook.operators.histogram import equal_width_histogram as hist
    return hist(_fact(spark, feed_dir), column, nbins, series=series)


def borrower_payment_summary(spark, feed_dir):
    """Per borrower, totals and extremes of their stored payments."""
    wh = warehouse_for(spark, feed_dir)
    return reports.borrower_payment_summary(wh.base("installments"), wh.base("previous_loans"))


def installment_shortfall_by_loan(spark, feed_dir):
    """Per previous loan, amount due against paid and short payments."""
    return reports.installment_shortfall_by_loan(warehouse_for(spark, feed_dir).base("installments"))


def overdue_by_credit_type(spark, feed_dir):
    """Bureau exposure and overdue share per credit type."""
    return reports.overdue_by_credit_type(warehouse_for(spark, feed_dir).base("bureau_records"))


def previous_loans_by_status(spark, feed_dir):
    """Previous loans per contract status and type."""
    return reports.previous_loans_by_status(warehouse_for(spark, feed_dir).base("previous_loans"))


def credit_type_default_rates(spark, feed_dir):
    """Default rate percent of applicants by the bureau credit types they hold."""
    wh = warehouse_for(spark, feed_dir)
    return reports.credit_type_default_rates(wh.mart("fact_loan_applications"), wh.base("bureau_records"))


def late_payment_trend(spark, feed_dir):
    """Payment lateness per extract month and loan type."""
    wh = warehouse_for(spark, feed_dir)
    return reports.late_payment_trend(wh.feeds.installments, wh.base("previous_loans"))


def income_band_exposure(spark, feed_dir, edges: tuple[int, ...] = reports.INCOME_EDGES):
    """Borrowers and their bureau credit and overdue totals per fixed income band."""
    wh = warehouse_for(spark, feed_dir)
    return reports.income_band_exposure(wh.base("borrowers"), wh.base("bureau_records"), edges)


def dashboard_filter_cube(spark, feed_dir, edges: tuple[int, ...] = reports.INCOME_EDGES):
    """The dashboard's figures for every choice of its filters, stored as one table."""
    wh = warehouse_for(spark, feed_dir)
    cube = reports.dashboard_filter_cube(wh.mart("fact_loan_applications"), wh.mart("dim_borrowers"),
                                         wh.base("installments"), wh.base("previous_loans"), edges)
    wh.store.replace("dashboard_filter_cube", cube, step="dashboard_filter_cube")
    return wh.store.read("dashboard_filter_cube")


def delinquency_roll_rates(spark, feed_dir):
    """Transitions between stages of lateness from one instalment to the next."""
    return reports.delinquency_roll_rates(_feeds(spark, feed_dir).installments)


def time_to_first_late_payment(spark, feed_dir):
    """Per loan type, the share of loans still free of late payments by day since the first due day."""
    feeds = _feeds(spark, feed_dir)
    return survival.time_to_first_late_payment(feeds.installments, feeds.previous)


def point_in_time_features(spark, feed_dir):
    """Applications with the credit, loan and payment facts known at their own extract time."""
    return known_facts.point_in_time_features(_feeds(spark, feed_dir))


def label_variants(spark, feed_dir):
    """Spelling variants of the feeds' labels with their standard label; the feeds are stored with
    standard labels."""
    feeds, folder = _feeds(spark, feed_dir), new_run_folder(spark, "labels")
    labels.label_variants(feeds).write.parquet(f"{folder}/label_variants")
    variants = spark.read.parquet(f"{folder}/label_variants")
    standard = labels.standardise_labels(feeds, variants)
    for name in labels.LABELS:
        standard.get(name).write.parquet(f"{folder}/{name}.parquet")
    return variants


def borrowers_in_any_period(spark, feed_dir):
    """Distinct borrowers of each feed in any range of months, from stored monthly sketches."""
    folder = new_run_folder(spark, "borrowers-by-month")
    periods.store_months(_feeds(spark, feed_dir), folder)
    return periods.borrowers_in_any_period(spark, folder)


def payment_allocation(spark, feed_dir):
    """When each instalment was really covered by its loan's payments, and what is still open."""
    return settlement.payment_allocation(_feeds(spark, feed_dir).installments)


def portfolio_loss_quantiles(spark, feed_dir):
    """Expected loss of all applications and the losses of ordinary and of bad times."""
    return losses.portfolio_loss_quantiles(_fact(spark, feed_dir))


# -------------------------------------------------------------------- quality
def feed_quality_profile(spark, feed_dir):
    """Missing, NA-like, unparseable and distinct values of every raw feed column."""
    return quality.feed_quality_profile(_feeds(spark, feed_dir))


def unique_key_violations(spark, feed_dir):
    """Repeated key values in the raw feeds, exact repeats told from conflicts."""
    return quality.unique_key_violations(_feeds(spark, feed_dir))


def null_key_violations(spark, feed_dir):
    """Missing required keys in each raw feed."""
    return quality.null_key_violations(_feeds(spark, feed_dir))


def orphan_key_violations(spark, feed_dir):
    """Raw child rows whose parent key appears nowhere in the parent feed."""
    return quality.orphan_key_violations(_feeds(spark, feed_dir))


def accepted_value_violations(spark, feed_dir):
    """Raw gender and default-flag values outside their accepted sets."""
    return quality.accepted_value_violations(_feeds(spark, feed_dir).application)


def negative_value_violations(spark, feed_dir):
    """Checked on the batches a full load would build from the application feed,
    so a batch the load would reject is still listed."""
    from loanbook.plans.loading import (
        application_winners,
        borrowers_batch,
        employment_batch,
        loan_applications_batch,
    )
    from loanbook.schemas import BASE_TABLES

    clean = _clean_application(_feeds(spark, feed_dir).application)
    winners = application_winners(clean)
    nobody = spark.createDataFrame([], BASE_TABLES["borrowers"])
    borrowers = borrowers_batch(winners, nobody)
    return quality.negative_value_violations(
        borrowers, employment_batch(winners, borrowers), loan_applications_batch(clean)
    )


def orphan_feed_rows(spark, feed_dir):
    """Dropped child rows are kept in a quarantine table of the warehouse; the
    counts are read from it."""
    wh = warehouse_for(spark, feed_dir)
    if not wh.store.exists("quarantine"):
        dropped = quality.dropped_feed_rows(wh.feeds, wh.base("borrowers"), wh.base("previous_loans"))
        wh.store.replace("quarantine", dropped, step="quarantine")
    return quality.orphan_feed_rows(wh.store.read("quarantine"))


# --------------------------------------------------------------------- approx
def risk_segmentation_approx(spark, feed_dir):
    """Income quartiles from approximate cut points, measures exact per quartile."""
    return approx.risk_segmentation_approx(_fact(spark, feed_dir))


def days_late_quantiles_approx(spark, feed_dir):
    """Approximate quantiles of stored payment days."""
    return approx.days_late_quantiles(warehouse_for(spark, feed_dir).base("installments"))


def distinct_borrowers_approx(spark, feed_dir):
    """Approximate distinct borrower ids per raw feed."""
    return approx.distinct_borrowers(_feeds(spark, feed_dir))


# ---------------------------------------------------------------------- model
def default_probability_model(spark, feed_dir):
    """Default probability of every application from a model trained on non-held-out borrowers."""
    wh = warehouse_for(spark, feed_dir)
    return model.default_probability(wh, model_path=f"{wh.store.root}/models/default_probability")

