"""Data-quality checks on the raw feeds and on the batches a load would write.

Checks return their violating rows or counts as DataFrames; an empty result
means pass. Counts for many columns are computed in one pass over each feed
(one aggregate with many measures), never one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.parsing import NUMBER_PATTERN, is_na_token
from loanbook.plans.cleaning import clean_bureau, clean_installments, clean_previous
from loanbook.schemas import APPLICATION, BUREAU, INSTALLMENTS, NUMERIC_TEXT_COLUMNS, PREVIOUS
from loanbook.sources.feeds import Feeds


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def feed_quality_profile(feeds: Feeds) -> DataFrame:
    """Per (feed, column): rows, NULLs, NA-token text, unparseable numeric text and
    exact distinct non-null values.

    One pass per feed: every row is turned into (column number, value) pairs and counted
    per pair with map-side combining, so repeated values collapse before the
    shuffle; the per-column figures are sums over those pairs, and the distinct
    count is the number of non-null pairs. No ``count(distinct)`` per column and
    no second scan. The columns of a feed without rows are listed with zeros."""
    frames = []
    for feed_name, df in feeds.by_name().items():
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).cast("tinyint").alias("column"), F.col(c).cast("string").alias("value"))
            for i, c in enumerate(df.columns)
        ])).alias("p")).select("p.*")
        columns = df.sparkSession.range(len(df.columns)).select(F.col("id").cast("tinyint").alias("column"))
        per_value = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).unionByName(
            columns.select("column", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n")))
        text_cols = [i for i, field in enumerate(df.schema) if field.dataType.simpleString() == "string"]
        numeric_text = [i for i in text_cols if df.columns[i] in NUMERIC_TEXT_COLUMNS]
        value = F.col("value")
        is_text = F.col("column").isin(text_cols) if text_cols else F.lit(False)
        na = is_text & is_na_token(value)
        bad = (F.col("column").isin(numeric_text) if numeric_text else F.lit(False)) \
            & value.isNotNull() & ~is_na_token(value) & ~value.rlike(NUMBER_PATTERN)
        frames.append(per_value.groupBy("column").agg(
            F.sum("n").alias("total_rows"),
            F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(na, F.col("n")).otherwise(0)).alias("na_token_rows"),
            F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("unparseable_rows"),
            F.count(value).alias("distinct_values"),
        ).select(
            F.lit(feed_name).alias("feed"), F.array(*map(F.lit, df.columns))[F.col("column")].alias("column_name"),
            *[F.col(c).cast("bigint").alias(c) for c in
              ("total_rows", "null_rows", "na_token_rows", "unparseable_rows", "distinct_values")],
        ))
    return _union(frames)


# Keys that must identify a row of each feed.
UNIQUE_KEYS = [(APPLICATION, "SK_ID_CURR"), (PREVIOUS, "SK_ID_PREV"), (BUREAU, "SK_ID_BUREAU")]


def unique_key_violations(feeds: Feeds) -> DataFrame:
    """Key values occurring in more than one row, with the number of rows and of
    distinct full rows (all columns, NULLs equal): more than one distinct row
    marks conflicting content rather than an exact repeat."""
    frames = []
    for feed_name, key in UNIQUE_KEYS:
        df = feeds.get(feed_name)
        per_row = df.filter(F.col(key).isNotNull()).groupBy(*df.columns).count()
        per_key = per_row.groupBy(key).agg(
            F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        ).filter(F.col("rows") > 1)
        frames.append(per_key.select(
            F.lit(feed_name).alias("feed"), F.lit(key).alias("key_column"),
            F.col(key).cast("bigint").alias("key_value"), F.col("rows").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
        ))
    return _union(frames)


# Columns each feed must carry.
REQUIRED_KEYS = [
    (APPLICATION, "SK_ID_CURR"), (BUREAU, "SK_ID_CURR"), (PREVIOUS, "SK_ID_PREV"),
    (PREVIOUS, "SK_ID_CURR"), (INSTALLMENTS, "SK_ID_PREV"),
]


def null_key_violations(feeds: Feeds) -> DataFrame:
    """Per required key column: rows where it is NULL and the feed's row count."""
    frames = []
    for feed_name in (APPLICATION, BUREAU, PREVIOUS, INSTALLMENTS):
        cols = [c for f, c in REQUIRED_KEYS if f == feed_name]
        df = feeds.get(feed_name)
        agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(feed_name).alias("feed"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_rows"),
                     F.col("total_rows").cast("bigint").alias("total_rows"))
            for c in cols
        ])).alias("r")).select("r.*"))
    return _union(frames)


# Child-to-parent links between the raw feeds.
FEED_RELATIONS = [
    (BUREAU, "SK_ID_CURR", APPLICATION, "SK_ID_CURR"),
    (PREVIOUS, "SK_ID_CURR", APPLICATION, "SK_ID_CURR"),
    (INSTALLMENTS, "SK_ID_PREV", PREVIOUS, "SK_ID_PREV"),
]


def orphan_key_violations(feeds: Feeds) -> DataFrame:
    """Per relation: child rows (and distinct keys) whose non-null key appears nowhere
    in the parent feed, and all child rows with a non-null key.

    Child rows are first reduced to (key, rows) so the anti join moves one row per
    key, and a hot key costs one partial row per map task."""
    frames = []
    for child, ccol, parent, pcol in FEED_RELATIONS:
        keyed = feeds.get(child).filter(F.col(ccol).isNotNull()).groupBy(ccol).agg(
            F.count(F.lit(1)).alias("n")
        )
        parents = (
            feeds.get(parent).select(F.col(pcol).alias(ccol)).filter(F.col(ccol).isNotNull())
            .distinct().withColumn("__known", F.lit(True))
        )
        flagged = keyed.join(parents, ccol, "left")
        orphan = F.col("__known").isNull()
        frames.append(flagged.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, 1)).cast("bigint").alias("orphan_keys"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        ).select(
            F.lit(child).alias("child"), F.lit(ccol).alias("child_column"), F.lit(parent).alias("parent"),
            "orphan_rows", "orphan_keys", "child_rows",
        ))
    return _union(frames)


# Accepted raw values of the application feed's coded columns.
ACCEPTED_VALUES = [("CODE_GENDER", ["M", "F", "XNA"]), ("TARGET", ["0", "1"])]


def accepted_value_violations(application: DataFrame) -> DataFrame:
    """Raw gender and default-flag values outside their accepted sets (NULL and NA
    tokens pass, since cleaning fills them), with row counts."""
    frames = []
    for col, allowed in ACCEPTED_VALUES:
        c = F.col(col)
        bad = application.filter(c.isNotNull() & ~is_na_token(c) & ~c.isin(allowed))
        frames.append(bad.groupBy(c.alias("value")).count().select(
            F.lit(col).alias("column_name"), "value", F.col("count").cast("bigint").alias("rows")
        ))
    return _union(frames)


def negative_value_violations(borrowers: DataFrame, employment: DataFrame,
                              loan_applications: DataFrame) -> DataFrame:
    """Rows of the three checked columns holding a negative value (NULL passes)."""
    checks = [
        ("borrowers", "income", borrowers),
        ("employment", "years_employed", employment),
        ("loan_applications", "loan_amount", loan_applications),
    ]
    return _union([
        df.filter(F.col(col) < 0).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("borrower_id").cast("bigint"), F.col(col).cast("decimal(15,2)").alias("value"),
        )
        for table, col, df in checks
    ])


QUARANTINE_REASONS = ("null_parent_key", "unknown_parent")


def dropped_feed_rows(feeds: Feeds, borrowers: DataFrame, previous_loans: DataFrame) -> DataFrame:
    """The cleaned child rows a load drops, each with its reason: 'null_parent_key'
    (no borrower or loan id) or 'unknown_parent' (the id is not stored, including
    loans that were themselves dropped). Columns: feed, reason, parent_key and the
    cleaned row as JSON, ready to be kept in a quarantine table."""
    sources = (
        (BUREAU, clean_bureau(feeds.bureau, keep_missing_borrower=True), "sk_id_curr",
         borrowers.select(F.col("borrower_id").alias("__k"))),
        (PREVIOUS, clean_previous(feeds.previous, keep_missing_borrower=True), "sk_id_curr",
         borrowers.select(F.col("borrower_id").alias("__k"))),
        (INSTALLMENTS, clean_installments(feeds.installments, keep_missing_loan=True), "sk_id_prev",
         previous_loans.select(F.col("previous_loan_id").alias("__k"))),
    )
    frames = []
    for feed_name, rows, key, parents in sources:
        as_json = F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
        missing = rows.filter(F.col(key).isNull()).select(
            F.lit(feed_name).alias("feed"), F.lit("null_parent_key").alias("reason"),
            F.col(key).cast("bigint").alias("parent_key"), as_json.alias("row_json"),
        )
        unknown = rows.filter(F.col(key).isNotNull()).join(
            parents, F.col(key) == F.col("__k"), "left_anti"
        ).select(
            F.lit(feed_name).alias("feed"), F.lit("unknown_parent").alias("reason"),
            F.col(key).cast("bigint").alias("parent_key"), as_json.alias("row_json"),
        )
        frames += [missing, unknown]
    return _union(frames)


def orphan_feed_rows(quarantine: DataFrame) -> DataFrame:
    """Dropped rows per (child feed, reason), zeros included."""
    counts = quarantine.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))
    spark = quarantine.sparkSession
    grid = spark.createDataFrame(
        [(f, r) for f in (BUREAU, PREVIOUS, INSTALLMENTS) for r in QUARANTINE_REASONS],
        "feed string, reason string",
    )
    return grid.join(counts, ["feed", "reason"], "left").select(
        "feed", "reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
