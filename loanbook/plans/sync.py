"""Base tables kept in step with deliveries that repeat rows, bring them late or correct them.

After every delivery the tables hold what one full load of all accepted deliveries would
write, but only new rows are worked on. A delivery's distinct feed rows are compared with
those accepted before by a digest; what is left may replace a borrower's winning row, adds
applications, and adds child rows whose parent is known. Child rows that came before their
parent are found again by the parents that are new.

Storage is plain Parquet: one folder per delivery with a sub-folder per table, which counts
once the delivery's report has been written. Nothing is changed in place: where a row can
change, the one of the latest delivery counts. So a delivery that fails or is refused leaves
the tables as they were, and a repeated one adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.dedup import first_per_key
from loanbook.plans.cleaning import (
    application_values,
    bureau_values,
    distinct_read_rows,
    installment_values,
    previous_values,
)
from loanbook.plans.loading import (
    WINNER_ORDER,
    application_winners,
    borrowers_batch,
    bureau_batch,
    control_totals,
    employment_batch,
    installments_batch,
    loan_applications_batch,
    previous_loans_batch,
    rule_violations,
)
from loanbook.schemas import APPLICATION, BASE_TABLE_ORDER, BASE_TABLES, BUREAU, FEEDS, INSTALLMENTS, PREVIOUS, SURROGATE_IDS
from loanbook.sources.feeds import Feeds

#: Tables of which a later delivery can replace a row, and the key that it is found by.
REPLACED = {"winners": "sk_id_curr", "borrowers": "borrower_id", "employment": "borrower_id"}
REPORT = ("delivery string, folder string, accepted boolean, table_name string, rows_stored bigint, "
          "control_total decimal(25,2), largest_id bigint")


class _Given(dict):
    """Tables for the validation rules to read."""

    read = dict.__getitem__


class SyncedTables:
    """The six base tables under ``root``; opening an existing root continues it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/reports")
        started = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
        rows = spark.read.schema(REPORT + ", number int").parquet(f"{self.root}/reports").collect() if started else []
        self.reports = sorted(rows, key=lambda r: (r["number"], BASE_TABLE_ORDER.index(r["table_name"])))
        self.schemas: dict[str, object] = {}

    @property
    def folders(self) -> list[str]:
        """The folders of the accepted deliveries in order."""
        return list(dict.fromkeys(r["folder"] for r in self.reports if r["accepted"]))

    def _write(self, folder: str, name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self.root}/{folder}/{name}")
        self.schemas[name] = rows.schema
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}/{name}")

    def _stored(self, name: str, folders: list[str], like: DataFrame | None = None) -> DataFrame:
        if not folders:
            return like.limit(0)
        reader = self.spark.read.schema(self.schemas[name]) if name in self.schemas else self.spark.read
        rows = reader.parquet(*[f"{self.root}/{folder}/{name}" for folder in folders])
        if name not in REPLACED:
            return rows
        key = REPLACED[name]
        latest = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != key]), "number").alias("row"))
        return latest.select(key, "row.*").select(rows.columns)

    def read(self, table: str) -> DataFrame:
        """A base table as it is after the accepted deliveries."""
        empty = self.spark.createDataFrame([], BASE_TABLES[table])
        return self._stored(table, self.folders, empty).select(BASE_TABLES[table].fieldNames())

    def apply(self, delivery: str, feeds: Feeds) -> bool:
        """Bring the tables in step with one more delivery; returns whether it was accepted.

        It is refused whole when its rows would break a rule of a base table."""
        number, folder, before = len(self.reports) // len(BASE_TABLE_ORDER), f"{delivery}-{uuid.uuid4().hex[:8]}", self.folders
        last = {r["table_name"]: r for r in self.reports[-len(BASE_TABLE_ORDER):]}

        def write(name: str, rows: DataFrame) -> DataFrame:
            if name in SURROGATE_IDS:  # unique and rising, with gaps between tasks
                start = (last[name]["largest_id"] if last else 0) + 1
                rows = rows.withColumn(SURROGATE_IDS[name], F.monotonically_increasing_id() + start)
            return self._write(folder, name, rows.withColumn("number", F.lit(number)) if name in REPLACED else rows)

        fresh, earlier = {}, {}
        for name in FEEDS:
            rows = distinct_read_rows(feeds.get(name), name)
            rows = rows.withColumn("digest", F.md5(F.to_json(F.struct(*rows.columns)).cast("binary")))
            earlier[name] = self._stored(name, before, rows)
            fresh[name] = write(name, rows.join(earlier[name].select("digest"), "digest", "left_anti") if before else rows)

        applications = application_values(fresh[APPLICATION])
        candidates = application_winners(applications).withColumn("later", F.lit(1))
        known = self._stored("winners", before, candidates)
        rivals = known.join(candidates.select("sk_id_curr"), "sk_id_curr", "left_semi").withColumn("later", F.lit(0))
        best = first_per_key(candidates.unionByName(rivals.select(candidates.columns)), "sk_id_curr", [*WINNER_ORDER, "later"])
        added = known.select("sk_id_curr", F.lit(False).alias("added"))
        winners = write("winners", best.where("later = 1").drop("later").join(added, "sk_id_curr", "left")
                        .withColumn("added", F.coalesce("added", F.lit(True))))

        old_borrowers = known.select(F.col("sk_id_curr").alias("borrower_id"))
        new_borrowers = winners.where("added").select(F.col("sk_id_curr").alias("borrower_id"))
        borrowers = old_borrowers.unionByName(new_borrowers)
        nothing = self.spark.range(1).select(F.col("id").alias("borrower_id"), F.col("id").alias("previous_loan_id")).where("false")
        written = {"borrowers": write("borrowers", borrowers_batch(winners, nothing))}
        written["employment"] = write("employment", employment_batch(winners, written["borrowers"]))
        written["loan_applications"] = write("loan_applications", loan_applications_batch(applications))
        written["bureau_records"] = write("bureau_records", bureau_batch(bureau_values(fresh[BUREAU]), borrowers).unionByName(
            bureau_batch(bureau_values(earlier[BUREAU]), new_borrowers)))
        written["previous_loans"] = write("previous_loans", previous_loans_batch(
            previous_values(fresh[PREVIOUS]), borrowers, nothing).unionByName(
            previous_loans_batch(previous_values(earlier[PREVIOUS]), new_borrowers, nothing)))
        old_loans, new_loans = self.read("previous_loans"), written["previous_loans"]
        loans = old_loans.select("previous_loan_id").unionByName(new_loans.select("previous_loan_id"))
        written["installments"] = write("installments", installments_batch(
            installment_values(fresh[INSTALLMENTS]), loans).unionByName(
            installments_batch(installment_values(earlier[INSTALLMENTS]), new_loans)))

        # the other tables' rules hold by the way their rows are chosen
        given = _Given(borrowers=borrowers, previous_loans=old_loans)
        accepted = not any(
            count for table, tables in (("borrowers", _Given(borrowers=nothing)), ("loan_applications", given), ("previous_loans", given))
            for _, count in rule_violations(table, written[table], tables))
        self._report(number, delivery, folder, accepted, written, last)
        return accepted

    def _report(self, number: int, delivery: str, folder: str, accepted: bool, written: dict[str, DataFrame], last: dict) -> None:
        """Write what the tables hold now, which makes the delivery count."""
        if accepted:
            tables = {t: self._stored(t, [*self.folders, folder]) if t in REPLACED else written[t] for t in BASE_TABLE_ORDER}
            found = {r["table_name"]: r for r in control_totals(tables).collect()}
        rows = []
        for table in BASE_TABLE_ORDER:
            old = (last[table]["rows_stored"], last[table]["control_total"], last[table]["largest_id"]) if last else (0, 0, 0)
            new = tuple(found[table])[1:] if accepted else old
            if accepted and table not in REPLACED:  # only the added rows were read
                new = (old[0] + new[0], old[1] + new[1], max(old[2], new[2]))
            rows.append((delivery, folder, accepted, table, new[0], new[1], new[2], number))
        report = self.spark.createDataFrame(rows, REPORT + ", number int").coalesce(1)
        report.write.parquet(f"{self.root}/reports", mode="append")
        self.reports += report.collect()


def months_of(*feeds: DataFrame) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """The calendar months (UTC) in which any feed has rows: name, first moment and end."""
    in_utc = F.to_utc_timestamp("extracted_at", F.current_timezone())
    names = sorted({m for feed in feeds for m in feed.agg(F.collect_set(F.date_format(in_utc, "yyyy-MM"))).first()[0]})
    starts = [dt.datetime(int(m[:4]), int(m[5:]), 1, tzinfo=dt.timezone.utc) for m in names]
    return [(m, s, (s + dt.timedelta(days=32)).replace(day=1)) for m, s in zip(names, starts)]


def sync_months(spark: SparkSession, feeds: Feeds, root: str) -> DataFrame:
    """Apply each calendar month (UTC) of the feeds as one delivery, in order, and report
    the tables after each: delivery, table_name, accepted, rows_stored, control_total."""
    tables = SyncedTables(spark, root)
    for month, start, end in months_of(*feeds.by_name().values()):
        tables.apply(month, feeds.map(lambda _, feed: feed.where((F.col("extracted_at") >= start) & (F.col("extracted_at") < end))))
    return spark.createDataFrame(tables.reports, REPORT + ", number int").select(
        "delivery", "table_name", "accepted", "rows_stored", "control_total")
