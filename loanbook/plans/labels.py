"""One spelling for every label of the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.parsing import is_na_token
from loanbook.operators.groups import linked_groups
from loanbook.schemas import APPLICATION, BUREAU, PREVIOUS
from loanbook.sources.feeds import Feeds

LABELS: dict[str, tuple[str, ...]] = {
    APPLICATION: ("OCCUPATION_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS"),
    BUREAU: ("CREDIT_ACTIVE", "CREDIT_TYPE"),
    PREVIOUS: ("NAME_CONTRACT_STATUS", "NAME_CONTRACT_TYPE"),
}
# Shorter labels are too easily one letter apart by chance.
SHORTEST_MISSPELT = 6


def plain_form(label: Column) -> Column:
    """Lower case, white space of any kind as single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(label), r"\p{IsWhite_Space}+", " "))


def _one_letter_apart(plain: DataFrame) -> DataFrame:
    """Links between plain forms (``column_name``, ``form``) that differ by one letter.

    Every form is listed once per letter, by the hashes of the text before and after it. Forms
    that share such an entry differ in that letter only: at most one per letter of the alphabet, each
    linked to the smallest. A form that equals another without one letter is found by the hash of
    the shortened text. No two labels are compared that are not alike."""
    place = F.posexplode(F.sequence(F.lit(1), F.length("form")))
    around = plain.where(F.length("form") >= SHORTEST_MISSPELT).select("column_name", "form", place.alias("_", "at")).select(
        "column_name", "form", "at", F.expr("substring(form, 1, at - 1)").alias("before"), F.expr("substring(form, at + 1)").alias("after")
    ).where(F.expr("substring(form, at, 1)").rlike(r"\p{L}"))
    entry = ["column_name", "at", F.xxhash64("before").alias("b"), F.xxhash64("after").alias("a")]
    entries = around.select(*entry, "form")
    names = ["column_name", "at", "b", "a"]
    replaced = entries.join(entries.groupBy(names).agg(F.min("form").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1"), names) \
        .where("form != other and levenshtein(form, other) = 1")
    shorter = plain.where(F.length("form") >= SHORTEST_MISSPELT).select("column_name", F.col("form").alias("other"), F.xxhash64("form").alias("text"))
    missing = around.withColumn("text", F.xxhash64(F.concat("before", "after"))).join(shorter, ["column_name", "text"]) \
        .where("concat(before, after) = other")
    return replaced.select("column_name", "form", "other").unionByName(missing.select("column_name", "form", "other"))


def label_variants(feeds: Feeds) -> DataFrame:
    """Every label as delivered, the rows that hold it, and the standard label of its group.

    Labels of a column are variants when their plain forms are equal or, from six characters on,
    one letter apart; variants of variants belong together. The label with the most rows is the
    standard, on a tie the first by code point. Missing and NA-like texts are no labels. After one
    count per distinct label nothing depends on the number of rows."""
    counted = []
    for feed, columns in LABELS.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns]))
        counted.append(feeds.get(feed).select(pairs.alias("p")).select("p.*").where(F.col("label").isNotNull() & ~is_na_token("label")))
    labels = reduce(DataFrame.unionByName, counted).groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("form", plain_form(F.col("label"))).checkpoint()

    def node(form: str) -> Column:
        return F.struct("column_name", F.col(form).alias("form"))

    links = _one_letter_apart(labels.select("column_name", "form").distinct())
    groups = linked_groups(links.select(node("form").alias("a"), node("other").alias("b"))).select(
        "value.column_name", "value.form", F.col("first.form").alias("group"))
    grouped = labels.join(groups, ["column_name", "form"], "left").withColumn("group", F.coalesce("group", "form"))
    standard = grouped.groupBy("column_name", "group").agg(
        F.min(F.struct((-F.col("rows")).alias("order"), "label")).getField("label").alias("standard_label"))
    return grouped.join(standard, ["column_name", "group"]).select("column_name", "label", "standard_label", "rows")


def standardise_labels(feeds: Feeds, variants: DataFrame) -> Feeds:
    """The feeds with every label replaced by its standard label; all rows and other columns stay.

    Only labels that change are joined, so a common label that is already standard matches nothing."""
    changed = variants.where("label != standard_label")

    def replace(name: str, feed: DataFrame) -> DataFrame:
        columns = feed.columns
        for c in LABELS.get(name, ()):
            of_column = changed.where(F.col("column_name") == c).select(F.col("label").alias(c), F.col("standard_label").alias("__standard"))
            feed = feed.join(of_column, c, "left").withColumn(c, F.coalesce("__standard", c)).drop("__standard")
        return feed.select(columns)

    return feeds.map(replace)
