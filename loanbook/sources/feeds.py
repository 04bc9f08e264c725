"""Reading the four raw feeds.

Feeds are read by column name, never by position, so extra or reordered
columns in a delivery change nothing. Parquet deliveries keep their types; a
CSV delivery is read entirely as text (a partial CSV schema would bind by
position) and the id columns are cast afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loanbook.functions.parsing import parse_id
from loanbook.schemas import APPLICATION, BUREAU, FEED_SCHEMAS, FEEDS, INSTALLMENTS, PREVIOUS


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds of one delivery, each with its full column set."""

    application: DataFrame
    bureau: DataFrame
    previous: DataFrame
    installments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            APPLICATION: self.application,
            BUREAU: self.bureau,
            PREVIOUS: self.previous,
            INSTALLMENTS: self.installments,
        }

    def get(self, feed_name: str) -> DataFrame:
        return self.by_name()[feed_name]

    def map(self, fn) -> "Feeds":
        """Apply ``fn(feed_name, df)`` to every feed."""
        return replace(
            self,
            application=fn(APPLICATION, self.application),
            bureau=fn(BUREAU, self.bureau),
            previous=fn(PREVIOUS, self.previous),
            installments=fn(INSTALLMENTS, self.installments),
        )


def conform(df: DataFrame, feed_name: str) -> DataFrame:
    """Select a feed's known columns by name, cast to the feed's types.

    Missing optional columns are added as NULL so that a delivery that omits a
    column the load does not read still loads. Whole numbers that arrive as text may
    be missing or written as decimals.
    """
    schema = FEED_SCHEMAS[feed_name]
    present = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if field.name in present:
            as_text = present[field.name] == "string" and isinstance(field.dataType, IntegralType)
            value = parse_id(field.name) if as_text else F.col(field.name)
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, path: str, feed_name: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed file or folder (``parquet`` or headered ``csv``).

    Every file of a CSV folder must have the same header; another one is an error, not
    misplaced values. Quoted CSV text may hold line breaks, so a CSV file is read by one task: deliver a
    large feed as a folder of many files."""
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"',
                             enforceSchema=False)
    else:
        raw = spark.read.format(fmt).load(path)
    return conform(raw, feed_name)


def read_feeds(spark: SparkSession, folder: str, fmt: str = "parquet") -> Feeds:
    """Read the four feeds stored as ``<folder>/<feed name>.<fmt>``."""
    folder = folder.rstrip("/")
    frames = {name: read_feed(spark, f"{folder}/{name}.{fmt}", name, fmt) for name in FEEDS}
    return Feeds(
        application=frames[APPLICATION],
        bureau=frames[BUREAU],
        previous=frames[PREVIOUS],
        installments=frames[INSTALLMENTS],
    )


def feed_files(spark: SparkSession, folder: str, fmt: str = "parquet") -> frozenset[tuple[str, int, int]]:
    """Path, size and time of change of every file below the four feeds: another set of them is
    another delivery."""
    found = set()
    for name in FEEDS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.{fmt}")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return frozenset(found)
