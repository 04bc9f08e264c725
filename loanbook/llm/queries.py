"""The operators applied to whole tables: ``(spark, folder) -> DataFrame`` for tables
kept as ``<folder>/<name>.parquet``. Results carry ids, counts and digests, so they can
be compared between runs without moving the texts."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.bpe import encode_texts
from loanbook.llm.decontamination import remove_benchmark_passages
from loanbook.llm.html_text import extract_main_text, fit_main_text
from loanbook.llm.infilling import rearrange_texts, restore_texts
from loanbook.llm.language_id import identify_languages, train_languages
from loanbook.llm.line_dedup import drop_repeated_lines
from loanbook.llm.packing import pack_documents
from loanbook.llm.pseudonyms import replace_personal_data
from loanbook.llm.similar_texts import group_similar_texts
from loanbook.llm.similar_vectors import link_similar_vectors
from loanbook.llm.toxicity import fit_toxicity, sample_labels, score_toxicity
from loanbook.llm.warc import read_records, write_archives
from loanbook.session import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold per document, to hold some out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_model(documents: DataFrame, labels: DataFrame) -> dict:
    """The example index learned from the labelled documents that are not held out.
    The sampled labels are at most 20,000 small rows, so they are broadcast."""
    sample = sample_labels(labels.where(_fold("doc_id", 5) != 0))
    return fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, and the label predicted from it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(documents, _table(spark, folder, "labels")))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the language predicted by models of two thirds of the documents."""
    documents = _table(spark, folder, "documents")
    model = train_languages(documents.where(_fold("doc_id", 3) != 1))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def word_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its tokens, and digests of their ids and of the text they decode to.
    ``vocabulary`` defaults to the lower-case word vocabulary in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), path, decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many it lost as repeated, and the SHA-256 of the rest."""
    kept = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items found."""
    found = remove_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                                      _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and return what they hold."""
    archives = new_run_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_records(spark, archives).select(
        F.col("page").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how many characters that has."""
    pages = _table(spark, folder, "pages")
    texts = extract_main_text(pages.select("page_id", "url", "html"), fit_main_text(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and what was replaced.

    The session setting ``loanbook.pseudonyms.key`` names the key; without it each call
    draws one, and pseudonyms are linked only within its result."""
    key = spark.conf.get("loanbook.pseudonyms.key", None) or secrets.token_hex(32)
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(documents, key).select("doc_id", "text", F.size("found").alias("n_found"), "found")


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others of its label are nearly equal, and its group's smallest id."""
    return link_similar_vectors(_table(spark, folder, "embeddings"))


def text_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group when texts with 0.9 of their 3-word runs in common are linked."""
    return group_similar_texts(_table(spark, folder, "documents"), shingle=3, threshold=0.9)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how it is rearranged for infilling, and digests of the result and of the
    document restored from it."""
    restored = restore_texts(rearrange_texts(_table(spark, folder, "documents").select("doc_id", "text")))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per piece of a document: its place in the sequences of 2048 tokens that hold the corpus.
    ``vocabulary`` as for ``word_tokens``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, folder, "documents"), path)
