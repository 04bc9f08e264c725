"""Portfolio reports over the star schema.

Each report is a function from DataFrames to a DataFrame; nothing is
collected. Rounded figures are rounded once from exact sums (see
``loanbook.functions.rounding``). Orders that the business question leaves
open get fixed tie-breakers so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.parsing import parse_int_truncated
from loanbook.functions.rounding import exact_mean, rounded_mean, rounded_percent
from loanbook.operators.histogram import equal_width_histogram
from loanbook.operators.numbering import ntile_from_number, number_rows
from loanbook.operators.sampling import choose_rows
from loanbook.schemas import MONEY, MONEY_SUM

ALL = "All"

# Incomes at which the next income band starts.
INCOME_EDGES = tuple(range(50_000, 500_001, 50_000))

# Display labels of the four income quartiles (with an em dash).
QUARTILE_LABELS = {
    1: "Q1 — Low Income",
    2: "Q2 — Mid-Low Income",
    3: "Q3 — Mid-High Income",
    4: "Q4 — High Income",
}


# --------------------------------------------------------------- quartiles
def income_quartiles(fact: DataFrame, buckets: int = 4, ranges: int | None = None,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Every fact row with its income bucket 1..buckets, as SQL ``ntile`` over income
    ascending (NULLs last), ties by application_id; equal incomes may straddle
    buckets. Built on the distributed row number: rows are numbered within
    ``ranges`` key ranges (the shuffle partition count by default), never in one
    whole-table task.

    ``carry`` names further fact columns to keep on each row, so that reports
    aggregate the numbered rows directly instead of joining the quartiles back to
    the fact."""
    extra = [c for c in carry if c not in ("application_id", "borrower_id", "income")]
    base = fact.select("application_id", "borrower_id", "income", *extra)
    n = base.count()
    numbered = number_rows(base, ["income", "application_id"], "__i", ranges=ranges)
    return numbered.select(
        "application_id", "borrower_id", "income", *extra,
        ntile_from_number(F.col("__i"), n, buckets).alias("income_quartile"),
    )


def _with_quartile(fact: DataFrame, quartiles: DataFrame | None, columns: tuple[str, ...]) -> DataFrame:
    """Fact rows with their quartile and ``columns``: numbered directly from the fact,
    or joined to quartiles computed elsewhere."""
    if quartiles is None:
        return income_quartiles(fact, carry=columns)
    return fact.select("application_id", *[c for c in columns if c != "application_id"]).join(
        quartiles.select("application_id", "income_quartile"), "application_id"
    )


_SEGMENT_COLUMNS = ("target", "total_credit_amount", "total_overdue_amount", "previous_loan_count")


def risk_segmentation(fact: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """Per income quartile: applications, default rate (fraction) and exact mean
    credit exposure, overdue amount and previous loan count."""
    agg = _with_quartile(fact, quartiles, _SEGMENT_COLUMNS).groupBy("income_quartile").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.sum("target").alias("_defaults"),
        F.count("target").alias("_targets"),
        F.sum("total_credit_amount").alias("_credit"),
        F.count("total_credit_amount").alias("_n_credit"),
        F.sum("total_overdue_amount").alias("_overdue"),
        F.count("total_overdue_amount").alias("_n_overdue"),
        F.sum("previous_loan_count").alias("_prev"),
        F.count("previous_loan_count").alias("_n_prev"),
    )
    return agg.select(
        F.col("income_quartile").cast("int"),
        "total_applications",
        exact_mean(F.col("_defaults"), F.col("_targets")).alias("default_rate"),
        exact_mean(F.col("_credit"), F.col("_n_credit")).alias("avg_credit_exposure"),
        exact_mean(F.col("_overdue"), F.col("_n_overdue")).alias("avg_overdue_amount"),
        exact_mean(F.col("_prev"), F.col("_n_prev")).alias("avg_previous_loans"),
    ).orderBy("income_quartile")


def risk_segmentation_labeled(fact: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """The quartile segmentation for display: labelled quartiles, default rate in
    percent and the three averages, all rounded to cents from exact values."""
    agg = _with_quartile(fact, quartiles, _SEGMENT_COLUMNS).groupBy("income_quartile").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.sum("target").alias("_defaults"),
        F.count("target").alias("_targets"),
        F.sum("total_credit_amount").alias("_credit"),
        F.count("total_credit_amount").alias("_n_credit"),
        F.sum("total_overdue_amount").alias("_overdue"),
        F.count("total_overdue_amount").alias("_n_overdue"),
        F.sum("previous_loan_count").alias("_prev"),
        F.count("previous_loan_count").alias("_n_prev"),
    )
    label = F.element_at(
        F.create_map(*[x for k, v in QUARTILE_LABELS.items() for x in (F.lit(k), F.lit(v))]),
        F.col("income_quartile"),
    )
    return agg.orderBy("income_quartile").select(
        label.alias("income_quartile"),
        "total_applications",
        rounded_percent(F.col("_defaults"), F.col("_targets")).alias("default_rate_pct"),
        rounded_mean(F.col("_credit"), F.col("_n_credit")).alias("avg_credit_exposure"),
        rounded_mean(F.col("_overdue"), F.col("_n_overdue")).alias("avg_overdue_amount"),
        rounded_mean(F.col("_prev"), F.col("_n_prev")).alias("avg_previous_loans"),
    )


def default_rate_by_education_and_quartile(fact: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """Default rate percent for every (education, income quartile) pair with rows."""
    agg = (
        _with_quartile(fact, quartiles, ("education", "target")).filter(F.col("education").isNotNull())
        .groupBy("education", "income_quartile")
        .agg(F.count(F.lit(1)).alias("applications"), F.sum("target").alias("_d"),
             F.count("target").alias("_n"))
    )
    return agg.select(
        "education", F.col("income_quartile").cast("int"), "applications",
        rounded_percent(F.col("_d"), F.col("_n")).alias("default_rate_pct"),
    ).orderBy("education", "income_quartile")


def late_payment_by_income_quartile(
    fact: DataFrame, installments: DataFrame, previous_loans: DataFrame,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Per quartile: applications, installments of its borrowers (an installment
    counts once per application of its borrower), their mean payment day and the
    quartile's default rate.

    Installments are first reduced to per-borrower sums, so the pairing with
    applications joins one row per borrower instead of every installment.
    """
    apps = _with_quartile(fact, quartiles, ("borrower_id", "target"))
    per_borrower = _payment_days_per_borrower(installments, previous_loans)
    paired = apps.join(per_borrower, "borrower_id", "left")
    agg = paired.groupBy("income_quartile").agg(
        F.count(F.lit(1)).alias("applications"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("installment_rows"),
        F.sum("_days").alias("_days"),
        F.sum("_n_days").alias("_n_days"),
        F.sum("target").alias("_d"),
        F.count("target").alias("_n"),
    )
    return agg.select(
        F.col("income_quartile").cast("int"), "applications", "installment_rows",
        exact_mean(F.col("_days"), F.col("_n_days")).alias("avg_days_late"),
        exact_mean(F.col("_d"), F.col("_n")).alias("default_rate"),
    ).orderBy("income_quartile")


# ------------------------------------------------------------- ranking
def default_ranking(fact: DataFrame, top: int = 10) -> DataFrame:
    """Per target, applications ranked (with gaps) by overdue then credit total,
    both descending; every row with rank <= top is kept, ties included.

    The rank filter sits directly on the window, so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: only two target values exist, but each
    map task forwards just its own top rows per target.
    """
    w = Window.partitionBy("target").orderBy(
        F.col("total_overdue_amount").desc_nulls_first(), F.col("total_credit_amount").desc_nulls_first()
    )
    ranked = fact.select(
        "borrower_id", "application_id", "loan_amount", "income", "target",
        "total_credit_amount", "total_overdue_amount",
    ).withColumn("risk_rank", F.rank().over(w))
    return ranked.filter(F.col("risk_rank") <= top).withColumn(
        "risk_rank", F.col("risk_rank").cast("int")
    ).orderBy(F.col("target").desc_nulls_first(), "risk_rank", "application_id")


def top_risky_borrowers(fact: DataFrame, top: int = 10) -> DataFrame:
    """The default ranking for display: same rows and ranks, money as rounded doubles."""
    money = ["loan_amount", "income", "total_credit_amount", "total_overdue_amount"]
    ranked = default_ranking(fact, top)
    return ranked.select(
        "borrower_id", "application_id",
        *[F.round(F.col(c), 2).cast("double").alias(c) if c in money else F.col(c)
          for c in ["loan_amount", "income", "target", "total_credit_amount", "total_overdue_amount"]],
        "risk_rank",
    )


def risky_borrowers_by_outcome(fact: DataFrame, outcome: int = 1, top: int = 10) -> DataFrame:
    """One outcome's rows of the top risky borrowers, without the target column."""
    rows = top_risky_borrowers(fact, top).filter(F.col("target") == outcome)
    return rows.drop("target").orderBy("risk_rank", "application_id")


# ------------------------------------------------------------ payment behaviour
def _loan_borrowers(previous_loans: DataFrame) -> DataFrame:
    """Each loan's borrower, to join with. There are too many loans to collect them and send them
    to every executor, so they are merged where the rows are."""
    return previous_loans.select("previous_loan_id", "borrower_id").hint("merge")


def _latest_first():
    """Largest payment day first (a missing day ranks first), ties by installment id."""
    return F.col("days_late").desc_nulls_first(), F.col("installment_id").asc_nulls_last()


def _top_installments_per_borrower(installments: DataFrame, previous_loans: DataFrame,
                                   n: int) -> DataFrame:
    """Each borrower's ``n`` installments with the largest payment day, numbered
    ``lateness_rank`` 1..n.

    A borrower's top ``n`` lie among the top ``n`` of each of their loans, so the
    installments are cut to ``n`` per loan before they meet the loans table: the
    join moves at most ``n`` rows per loan instead of every installment. Both cuts
    are rank filters on a window, planned as partial ``WindowGroupLimit``s before
    their shuffles, so a loan or borrower holding a tenth of all rows never lands
    whole in one task."""
    per_loan = installments.withColumn(
        "__r", F.row_number().over(Window.partitionBy("previous_loan_id").orderBy(*_latest_first()))
    ).filter(F.col("__r") <= n).drop("__r")
    rows = per_loan.join(_loan_borrowers(previous_loans), "previous_loan_id")
    return rows.withColumn(
        "lateness_rank", F.row_number().over(Window.partitionBy("borrower_id").orderBy(*_latest_first()))
    ).filter(F.col("lateness_rank") <= n)


def _payment_days_per_borrower(installments: DataFrame, previous_loans: DataFrame) -> DataFrame:
    """Per borrower: installment rows and the sum and count of non-null payment days.
    Summed per loan first (map-side combined), so only one row per loan is joined."""
    per_loan = installments.groupBy("previous_loan_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("days_late").alias("_days"),
        F.count("days_late").alias("_n_days"),
    )
    return per_loan.join(_loan_borrowers(previous_loans), "previous_loan_id") \
        .groupBy("borrower_id").agg(
            F.sum("_rows").alias("_rows"), F.sum("_days").alias("_days"), F.sum("_n_days").alias("_n_days")
        )


def payment_behavior(installments: DataFrame, previous_loans: DataFrame, top: int = 5) -> DataFrame:
    """Each borrower's ``top`` installments with the largest payment day (NULL first,
    ties by installment_id), with the borrower's mean over all installments.

    Neither part joins or shuffles the installments in full: the top rows are cut
    per loan and then per borrower, the mean is summed per loan and then per
    borrower. One borrower can hold a tenth of all rows."""
    top_rows = _top_installments_per_borrower(installments, previous_loans, top)
    means = _payment_days_per_borrower(installments, previous_loans).select(
        "borrower_id", exact_mean(F.col("_days"), F.col("_n_days")).alias("avg_days_late_per_borrower")
    )
    return top_rows.join(means, "borrower_id").select(
        "borrower_id", "previous_loan_id", "installment_amount", "payment_amount", "days_late",
        "avg_days_late_per_borrower", F.col("lateness_rank").cast("int"),
    ).orderBy("borrower_id", "lateness_rank")


def _filtered_borrowers(dim_borrowers: DataFrame, gender: str, education: str) -> DataFrame | None:
    if gender == ALL and education == ALL:
        return None
    b = dim_borrowers.select("borrower_id", "gender", "education")
    if gender != ALL:
        b = b.filter(F.col("gender") == F.lit(gender))
    if education != ALL:
        b = b.filter(F.col("education") == F.lit(education))
    return b.select("borrower_id")


def payment_behavior_filtered(
    installments: DataFrame,
    previous_loans: DataFrame,
    dim_borrowers: DataFrame,
    fact: DataFrame,
    gender: str = ALL,
    education: str = ALL,
    income_min: float = 0,
    income_max: float = 300000,
    per_borrower: int = 3,
    limit: int | None = 500,
) -> DataFrame:
    """The filtered late-payment table: installments of borrowers passing the filters,
    each repeated once per matching application; per borrower the ``per_borrower``
    largest payment days with the rounded mean, then the ``limit`` largest overall.

    Repeating every installment k times leaves the mean unchanged and puts only the
    borrower's top ``per_borrower`` distinct installments into the top rows, so the
    repetition is applied to those few candidates, not to the installments table."""
    apps = fact.filter(F.col("income").between(F.lit(income_min), F.lit(income_max))).select("borrower_id")
    keep = _filtered_borrowers(dim_borrowers, gender, education)
    if keep is not None:
        apps = apps.join(keep, "borrower_id", "left_semi")
    apps = apps.hint("merge")  # as many as there are applications: never sent whole to every executor
    # only the chosen borrowers' loans take part in the ranking and the means
    previous_loans = previous_loans.join(apps, "borrower_id", "left_semi")
    candidates = _top_installments_per_borrower(installments, previous_loans, per_borrower).drop("lateness_rank")
    repeated = candidates.join(apps, "borrower_id")
    top_rows = repeated.withColumn(
        "lateness_rank", F.row_number().over(Window.partitionBy("borrower_id").orderBy(*_latest_first()))
    ).filter(F.col("lateness_rank") <= per_borrower)
    means = _payment_days_per_borrower(installments, previous_loans).select(
        "borrower_id", rounded_mean(F.col("_days"), F.col("_n_days")).alias("avg_days_late")
    )
    out = top_rows.join(means, "borrower_id").select(
        "borrower_id", "previous_loan_id",
        F.round("installment_amount", 2).cast("double").alias("installment_amount"),
        F.round("payment_amount", 2).cast("double").alias("payment_amount"),
        "days_late", "avg_days_late", F.col("lateness_rank").cast("int"),
    )
    ordered = out.orderBy(F.col("days_late").desc_nulls_first(), "borrower_id", "lateness_rank")
    return ordered.limit(limit) if limit is not None else ordered


def days_late_histogram(filtered_rows: DataFrame, nbins: int = 50) -> DataFrame:
    """Payment days of the filtered late-payment table in ``nbins`` equal-width bins.

    The few rows are stored first: their range and their counts are read one after the other."""
    return equal_width_histogram(filtered_rows.select("days_late").checkpoint(), "days_late", nbins)


def payment_scatter_sample(filtered_rows: DataFrame, size: int = 300, seed: int = 42) -> DataFrame:
    """Up to ``size`` rows of the filtered late-payment table (itself capped), the same
    ones on every run for a given seed."""
    return choose_rows(
        filtered_rows.select("borrower_id", "lateness_rank", "installment_amount",
                             "payment_amount", "days_late"),
        size, seed,
    ).select("installment_amount", "payment_amount", "days_late")


def top_late_borrowers(filtered_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` borrowers of the filtered table with the highest mean payment day;
    the id is returned as decimal text."""
    per = filtered_rows.groupBy("borrower_id").agg(F.max("avg_days_late").alias("avg_days_late"))
    top = per.orderBy(F.col("avg_days_late").desc_nulls_last(), F.col("borrower_id").asc()).limit(k)
    return top.select(F.col("borrower_id").cast("string").alias("borrower_id"), "avg_days_late")


# ------------------------------------------------------------ dashboard figures
def portfolio_kpis(fact: DataFrame) -> DataFrame:
    """One row: applications, default rate percent, mean income and loan (rounded
    from exact sums) and the number of defaults; NULLs on an empty fact."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.sum("target").alias("_d"), F.count("target").alias("_n"),
        F.sum("income").alias("_inc"), F.count("income").alias("_n_inc"),
        F.sum("loan_amount").alias("_loan"), F.count("loan_amount").alias("_n_loan"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).alias("_defaults"),
    )
    return agg.select(
        "total_applications",
        rounded_percent(F.col("_d"), F.col("_n")).alias("default_rate_pct"),
        rounded_mean(F.col("_inc"), F.col("_n_inc")).alias("avg_income"),
        rounded_mean(F.col("_loan"), F.col("_n_loan")).alias("avg_loan_amount"),
        F.when(F.col("total_applications") > 0, F.col("_defaults")).cast("bigint").alias("total_defaults"),
    )


def risk_by_education(fact: DataFrame) -> DataFrame:
    """Per non-null education: applications, rounded default rate percent and mean
    loan; riskiest first, then by education."""
    agg = fact.filter(F.col("education").isNotNull()).groupBy("education").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.sum("target").alias("_d"), F.count("target").alias("_n"),
        F.sum("loan_amount").alias("_loan"), F.count("loan_amount").alias("_n_loan"),
    )
    return agg.select(
        "education", "total_applications",
        rounded_percent(F.col("_d"), F.col("_n")).alias("default_rate_pct"),
        rounded_mean(F.col("_loan"), F.col("_n_loan")).alias("avg_loan_amount"),
    ).orderBy(F.col("default_rate_pct").desc_nulls_last(), "education")


def occupation_defaults(fact: DataFrame, min_applications: int = 100, top: int = 15) -> DataFrame:
    """Occupations with more than ``min_applications`` applications: count and rounded
    default rate percent, the ``top`` riskiest (ties by occupation)."""
    agg = fact.filter(F.col("occupation_type").isNotNull()).groupBy("occupation_type").agg(
        F.count(F.lit(1)).alias("total"), F.sum("target").alias("_d"), F.count("target").alias("_n"),
    ).filter(F.col("total") > min_applications)
    return agg.select(
        "occupation_type", "total",
        rounded_percent(F.col("_d"), F.col("_n")).alias("default_rate_pct"),
    ).orderBy(F.col("default_rate_pct").desc_nulls_last(), "occupation_type").limit(top)


def education_options(dim_borrowers: DataFrame) -> DataFrame:
    """Distinct non-null education values, sorted by code point."""
    return dim_borrowers.select("education").filter(F.col("education").isNotNull()).distinct() \
        .orderBy("education")


def loan_distribution(
    fact: DataFrame,
    dim_borrowers: DataFrame,
    gender: str = ALL,
    education: str = ALL,
    income_min: float = 0,
    income_max: float = 300000,
    cap: int | None = 5000,
) -> DataFrame:
    """Loan-level rows passing the filters, the first ``cap`` by application_id."""
    f = fact.filter(F.col("income").between(F.lit(income_min), F.lit(income_max))
                    & F.col("loan_amount").isNotNull())
    b = dim_borrowers.select("borrower_id", "gender", "education")
    if gender != ALL:
        b = b.filter(F.col("gender") == F.lit(gender))
    if education != ALL:
        b = b.filter(F.col("education") == F.lit(education))
    how = "left" if gender == ALL and education == ALL else "inner"
    joined = f.select("application_id", "borrower_id", "loan_amount", "target", "income",
                      "occupation_type", "years_employed").join(b, "borrower_id", how)
    out = joined.select("application_id", "loan_amount", "target", "income", "occupation_type",
                        "years_employed", "gender", "education").orderBy("application_id")
    return out.limit(cap) if cap is not None else out


def loan_amount_histogram(distribution_rows: DataFrame, nbins: int = 60) -> DataFrame:
    """Loan amounts of the distribution rows in ``nbins`` equal-width bins shared by
    both outcomes, counted per target."""
    return equal_width_histogram(distribution_rows, "loan_amount", nbins, series="target")


# --------------------------------------------------------- portfolio breakdowns
def borrower_payment_summary(installments: DataFrame, previous_loans: DataFrame) -> DataFrame:
    """Per borrower with installments: distinct previous loans, installment rows,
    exact totals due and paid, and the mean, minimum and maximum payment day.

    Aggregated per loan first (map-side combined), then per borrower: only one row
    per loan is joined, and the loan count is a plain row count."""
    per_loan = installments.groupBy("previous_loan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("installment_amount").alias("due"),
        F.sum("payment_amount").alias("paid"),
        F.sum("days_late").alias("days"),
        F.count("days_late").alias("n_days"),
        F.min("days_late").alias("min_days"),
        F.max("days_late").alias("max_days"),
    )
    joined = per_loan.join(_loan_borrowers(previous_loans), "previous_loan_id")
    # one row per loan here (loan ids are the loans table's key), so counting rows
    # counts distinct loans without a distinct aggregate
    agg = joined.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("previous_loans"),
        F.sum("rows").alias("installment_rows"),
        F.sum("due").alias("total_installment_amount"),
        F.sum("paid").alias("total_payment_amount"),
        F.sum("days").alias("_days"),
        F.sum("n_days").alias("_n_days"),
        F.min("min_days").alias("min_days_late"),
        F.max("max_days").alias("max_days_late"),
    )
    return agg.select(
        "borrower_id",
        F.col("previous_loans").cast("bigint"),
        F.col("installment_rows").cast("bigint"),
        F.col("total_installment_amount").cast("decimal(25,2)"),
        F.col("total_payment_amount").cast("decimal(25,2)"),
        exact_mean(F.col("_days"), F.col("_n_days")).alias("avg_days_late"),
        F.col("min_days_late").cast("int"),
        F.col("max_days_late").cast("int"),
    )


def installment_shortfall_by_loan(installments: DataFrame) -> DataFrame:
    """Per previous loan: installment rows, exact totals due and paid, the shortfall
    (due minus paid, negative when overpaid) and rows paid short."""
    agg = installments.groupBy("previous_loan_id").agg(
        F.count(F.lit(1)).alias("installment_rows"),
        F.sum("installment_amount").cast("decimal(25,2)").alias("total_installment_amount"),
        F.sum("payment_amount").cast("decimal(25,2)").alias("total_payment_amount"),
        F.count(F.when(F.col("payment_amount") < F.col("installment_amount"), 1)).alias("underpaid_rows"),
    )
    return agg.select(
        "previous_loan_id", "installment_rows", "total_installment_amount", "total_payment_amount",
        (F.col("total_installment_amount") - F.col("total_payment_amount")).cast("decimal(25,2)")
        .alias("shortfall"),
        F.col("underpaid_rows").cast("bigint"),
    )


def overdue_by_credit_type(bureau_records: DataFrame) -> DataFrame:
    """Bureau exposure per credit type: records, distinct borrowers, exact credit and
    overdue totals, records exactly 'Active', and overdue over credit (NULL if 0)."""
    agg = bureau_records.groupBy("credit_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("borrower_id").alias("borrowers"),
        F.sum("credit_amount").cast("decimal(25,2)").alias("total_credit_amount"),
        F.sum("overdue_amount").cast("decimal(25,2)").alias("total_overdue_amount"),
        F.count(F.when(F.col("credit_active") == "Active", 1)).alias("active_records"),
    )
    return agg.select(
        "credit_type", F.col("records").cast("bigint"), F.col("borrowers").cast("bigint"),
        "total_credit_amount", "total_overdue_amount", F.col("active_records").cast("bigint"),
        F.when(F.col("total_credit_amount") != 0,
               F.col("total_overdue_amount").cast("double") / F.col("total_credit_amount").cast("double"))
        .alias("overdue_share"),
    )


def previous_loans_by_status(previous_loans: DataFrame) -> DataFrame:
    """Previous loans per (contract status, loan type): loans, distinct borrowers,
    exact total amount and mean amount."""
    agg = previous_loans.groupBy("contract_status", "loan_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.countDistinct("borrower_id").alias("borrowers"),
        F.sum("loan_amount").cast("decimal(25,2)").alias("total_amount"),
    )
    return agg.select(
        "contract_status", "loan_type", F.col("loans").cast("bigint"), F.col("borrowers").cast("bigint"),
        "total_amount", exact_mean(F.col("total_amount"), F.col("loans")).alias("avg_amount"),
    )


def late_payment_trend(installment_feed: DataFrame, previous_loans: DataFrame) -> DataFrame:
    """Payment lateness over time: per extract month and loan type of the stored
    previous loan, payments, payments made after their due day, that share, and the
    mean days paid after the due day (payments without a readable paid day are
    counted but not timed). Reads the raw payment feed, since the due day is not
    kept in the installments table."""
    from loanbook.functions.parsing import is_number_text

    def day(c: str):
        return F.when(is_number_text(F.col(c)), F.col(c).try_cast("double"))

    paid, due = day("DAYS_ENTRY_PAYMENT"), day("DAYS_INSTALMENT")
    # months of the UTC extract time, whatever the session's time zone
    session_tz = installment_feed.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_wall_clock = F.to_utc_timestamp("extracted_at", session_tz)
    # a row delivered twice is one payment
    rows = installment_feed.filter(F.col("SK_ID_PREV").isNotNull()).distinct().select(
        F.col("SK_ID_PREV").alias("previous_loan_id"),
        F.date_trunc("month", utc_wall_clock).cast("date").alias("extract_month"),
        (paid - due).alias("days_after_due"),
    )
    # one row per loan and month meets the loans, however many payments a loan has
    per_loan = rows.groupBy("previous_loan_id", "extract_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("days_after_due") > 0, 1)).alias("late_payments"),
        F.sum("days_after_due").alias("_days"),
        F.count("days_after_due").alias("_timed"),
    )
    agg = per_loan.join(previous_loans.select("previous_loan_id", "loan_type").hint("merge"), "previous_loan_id") \
        .groupBy("extract_month", "loan_type") \
        .agg(*[F.sum(c).alias(c) for c in ("payments", "late_payments", "_days", "_timed")])
    return agg.select(
        "extract_month", "loan_type", F.col("payments").cast("bigint"),
        F.col("late_payments").cast("bigint"),
        exact_mean(F.col("late_payments"), F.col("_timed")).alias("late_share"),
        exact_mean(F.col("_days"), F.col("_timed")).alias("avg_days_after_due"),
    ).orderBy("extract_month", "loan_type")


def _income_band(edges: tuple[int, ...]) -> Column:
    """1 below the first edge, one more from each edge on; NULL without income."""
    return sum((F.col("income") >= edge).cast("int") for edge in edges) + 1


def income_band_exposure(borrowers: DataFrame, bureau_records: DataFrame,
                         edges: tuple[int, ...] = INCOME_EDGES) -> DataFrame:
    """Per income band, empty ones included: its borrowers and their exact bureau
    credit and overdue totals. Equal incomes share a band, unlike in quartiles.
    Bureau records are summed per borrower before the join."""
    per_borrower = bureau_records.groupBy("borrower_id").agg(
        F.sum("credit_amount").alias("credit"), F.sum("overdue_amount").alias("overdue"))
    found = borrowers.select("borrower_id", _income_band(edges).alias("income_band")) \
        .join(per_borrower, "borrower_id", "left").groupBy("income_band").agg(
            F.count(F.lit(1)).alias("borrowers"), F.sum("credit").alias("credit"), F.sum("overdue").alias("overdue"))
    bands = borrowers.sparkSession.createDataFrame(
        [(i + 1, low, high) for i, (low, high) in enumerate(zip((None, *edges), (*edges, None)))],
        "income_band int, band_low bigint, band_high bigint")
    return bands.join(found, "income_band", "left").select(
        "income_band", F.col("band_low").cast(MONEY).alias("band_low"), F.col("band_high").cast(MONEY).alias("band_high"),
        F.coalesce("borrowers", F.lit(0)).cast("bigint").alias("borrowers"),
        F.coalesce("credit", F.lit(0)).cast(MONEY_SUM).alias("total_credit_amount"),
        F.coalesce("overdue", F.lit(0)).cast(MONEY_SUM).alias("total_overdue_amount"),
    ).orderBy("income_band")


def dashboard_filter_cube(fact: DataFrame, dim_borrowers: DataFrame, installments: DataFrame,
                          previous_loans: DataFrame, edges: tuple[int, ...] = INCOME_EDGES) -> DataFrame:
    """The dashboard's figures for every choice of gender, education and income band;
    NULL in a choice means no condition. An application without education counts
    only where education is not chosen. Each application is paired with every
    installment of its borrower.

    Applications are summed per combination of values first, so the choices are
    combined from a few hundred rows."""
    paid = _payment_days_per_borrower(installments, previous_loans)
    rows = fact.select("borrower_id", "target", "loan_amount", "education", _income_band(edges).alias("income_band")) \
        .join(dim_borrowers.select("borrower_id", "gender"), "borrower_id", "left").join(paid, "borrower_id", "left")
    choice = ["gender", "education", "income_band"]
    cells = rows.groupBy(*choice).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("target") == 1, 1)).alias("defaults"),
        F.count("target").alias("targets"), F.sum("loan_amount").alias("loan"), F.count("loan_amount").alias("loans"),
        F.sum("_rows").alias("installments"), F.sum("_days").alias("days"), F.sum("_n_days").alias("timed"))
    sums = [F.sum(c).alias(c) for c in cells.columns if c not in choice]
    free = [F.grouping(c).alias(f"any_{c}") for c in choice]
    combined = cells.cube(*choice).agg(*sums, *free)
    for c in choice:
        combined = combined.where((F.col(f"any_{c}") == 1) | F.col(c).isNotNull())
    return combined.select(
        *choice, F.col("n").alias("total_applications"), F.col("defaults").alias("total_defaults"),
        rounded_percent(F.col("defaults"), F.col("targets")).alias("default_rate_pct"),
        rounded_mean(F.col("loan"), F.col("loans")).alias("avg_loan_amount"),
        F.coalesce("installments", F.lit(0)).cast("bigint").alias("installment_rows"),
        rounded_mean(F.col("days"), F.col("timed")).alias("avg_days_late"))


def instalments_paid(installment_feed: DataFrame) -> DataFrame:
    """Instalments (``loan``, ``due`` day, ``number``) of the raw payment feed with the last day on
    which something was ``paid``; rows without loan or readable due day are left out."""
    return installment_feed.select(
        F.col("SK_ID_PREV").alias("loan"), F.col("NUM_INSTALMENT_NUMBER").alias("number"),
        parse_int_truncated("DAYS_INSTALMENT").alias("due"), parse_int_truncated("DAYS_ENTRY_PAYMENT").alias("paid"),
    ).where("loan is not null and due is not null").groupBy("loan", "due", "number").agg(F.max("paid").alias("paid"))


def delinquency_roll_rates(installment_feed: DataFrame, period_days: int = 30) -> DataFrame:
    """How loans move between stages of lateness from one instalment to the next.

    An instalment is a loan's rows with the same number and due day, late by its last
    payment day; rows without loan or readable due day are left out. Instalments follow
    each other by due day, then number. Successors are found within periods of
    ``period_days`` and then between the periods of a loan, so the instalments of one
    loan never need to be in one task."""
    instalments = instalments_paid(installment_feed)
    late = F.col("paid") - F.col("due")
    stage = F.when(late.isNull(), "unpaid").when(late <= 0, "on time").when(late <= 30, "1-30") \
        .when(late <= 60, "31-60").when(late <= 90, "61-90").otherwise("over 90")
    staged = instalments.select("loan", F.floor(F.col("due") / period_days).alias("period"), "due", "number", stage.alias("stage"))
    within = staged.select(F.col("stage").alias("from_stage"), F.lead("stage").over(
        Window.partitionBy("loan", "period").orderBy("due", "number")).alias("to_stage"))
    place = F.struct("due", "number")
    between = staged.groupBy("loan", "period").agg(F.min_by("stage", place).alias("first"), F.max_by("stage", place).alias("last")) \
        .select(F.col("last").alias("from_stage"), F.lead("first").over(Window.partitionBy("loan").orderBy("period")).alias("to_stage"))
    counted = within.unionByName(between).where("to_stage is not null").groupBy("from_stage", "to_stage") \
        .agg(F.count(F.lit(1)).alias("transitions"))
    return counted.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_stage")))


def credit_type_default_rates(fact: DataFrame, bureau_records: DataFrame) -> DataFrame:
    """Outcomes of applicants by the credit types they hold at the bureau: per
    credit type, the applications of borrowers holding at least one such credit,
    those borrowers, and the rounded default rate percent of the applications.
    A borrower counts once per type however many credits of it they hold.

    Bureau rows are reduced to distinct (borrower, type) pairs before the join, so
    each application meets at most one row per credit type."""
    holders = bureau_records.select("borrower_id", "credit_type").distinct()
    joined = fact.select("application_id", "borrower_id", "target").join(holders, "borrower_id")
    agg = joined.groupBy("credit_type").agg(
        F.count(F.lit(1)).alias("applications"),
        F.countDistinct("borrower_id").alias("borrowers"),
        F.sum("target").alias("_d"), F.count("target").alias("_n"),
    )
    return agg.select(
        "credit_type", F.col("applications").cast("bigint"), F.col("borrowers").cast("bigint"),
        rounded_percent(F.col("_d"), F.col("_n")).alias("default_rate_pct"),
    ).orderBy(F.col("default_rate_pct").desc_nulls_last(), "credit_type")
