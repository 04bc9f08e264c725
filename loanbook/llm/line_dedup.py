"""Removing lines that several documents share, such as notices and menus.

Lines are exploded, normalised and hashed; documents are counted per hash by a
grouped aggregate, and only the hashes and positions of repeated lines travel to
the documents that lose them. A very common line is one partial row per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    key = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.length(key) == F.octet_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(
        F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """``docs`` with repeated lines removed, plus ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` documents stays only in the smallest document id that holds it
    (there every occurrence stays). The other lines keep their order. A null text
    stays null and counts as one empty line. Rows of one id are one document; a row
    without an id neither loses lines nor counts for others. Columns named like the
    added ones are replaced."""
    docs = docs.drop("n_lines", "n_dropped")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                       F.posexplode(F.split(text, "\n", -1)).alias("place", "line")).where("id is not null")
    key = line_key(F.col("line"))
    lines = rows.select("id", "version", "place", key.alias("key")).where(F.length("key") >= min_chars).select(
        "id", "version", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    lines = lines.checkpoint()
    repeated = lines.groupBy("h1", "h2").agg(
        F.min("id").alias("keeper"), F.countDistinct("id").alias("documents")
    ).where(F.col("documents") >= min_documents).drop("documents").checkpoint()  # lets the join split a common line
    dropped = lines.join(repeated, ["h1", "h2"]).where("id > keeper").groupBy("id", "version").agg(
        F.collect_set("place").alias("__dropped"))

    joined = docs.join(dropped, (docs[id_col] == dropped["id"])
                       & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == dropped["version"]), "left")
    all_lines = F.split(docs[text_col], "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("__dropped"))
    shorter = F.array_join(F.transform(F.sort_array(kept), lambda i: F.get(all_lines, i)), "\n")
    new_text = F.when(F.col("__dropped").isNull(), docs[text_col]).otherwise(shorter)
    n_lines = F.size(F.split(F.coalesce(docs[text_col], F.lit("")), "\n", -1)).cast("long")
    return joined.select(
        *[new_text.alias(c) if c == text_col else docs[c] for c in docs.columns],
        n_lines.alias("n_lines"),
        F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"))
