"""From raw documents to training tokens, in stages that can be run and resumed one by one.

Every stage takes the session, the documents that the stage before it left, and the folder
of the source tables; ``run`` stores the result of each stage in the shared folder before
the next one reads it, so a lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.bpe import encode_texts
from loanbook.llm.decontamination import remove_benchmark_passages
from loanbook.llm.line_dedup import drop_repeated_lines
from loanbook.llm.queries import toxicity_model
from loanbook.llm.similar_texts import group_similar_texts
from loanbook.llm.toxicity import score_toxicity
from loanbook.session import new_run_folder


def _own(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``work``, which sees them as ``own_<name>``, so that no
    column that an operator adds takes the place of one of theirs."""
    names = [f"own_{c}" for c in docs.columns]
    return work(docs.toDF(*names)).select(names).toDF(*docs.columns)


def _with_text(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The same where ``work`` changes the texts."""
    return _own(docs, work).withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    model = toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _own(docs, lambda own: score_toxicity(own, model, "own_text").where("score < 0.5"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that several documents hold only in the first of them."""
    return _with_text(docs, lambda own: drop_repeated_lines(own, "own_doc_id", "own_text"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of the
    rows that repeat an id with the same text."""
    others = group_similar_texts(docs).where("component_id != doc_id").select("doc_id").checkpoint()
    row = ["doc_id", "__text"]
    kept = docs.join(others, "doc_id", "left_anti").withColumn(
        "__text", F.coalesce(F.sha2(F.col("text").cast("binary"), 256), F.lit("")))
    # few rows are repeated, so only their texts are moved
    repeated = kept.where("doc_id is not null").groupBy(row).count().where("count > 1").select(row).checkpoint()
    return kept.join(repeated, row, "left_anti").unionByName(
        kept.join(repeated, row, "left_semi").dropDuplicates(row)).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the passages that a benchmark item has in common with a document."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _with_text(docs, lambda own: remove_benchmark_passages(own, benchmark, "own_text"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids, with the text that the ids decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, vocabulary, decode=True).drop("text", "n_chars")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("similar_texts", keep_one_of_similar),
    ("decontamination", cut_benchmark_passages),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    folder = folder.rstrip("/")
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
