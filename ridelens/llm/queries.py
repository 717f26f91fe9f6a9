"""The corpus operators applied to whole tables of a data folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.decontamination import benchmark_leaks
from ridelens.llm.fingerprints import near_duplicates
from ridelens.llm.languages import fit_languages, with_language
from ridelens.llm.licences import licence_passages
from ridelens.llm.line_dedup import repeated_lines
from ridelens.llm.main_text import with_main_text
from ridelens.llm.packing import packed_documents
from ridelens.llm.phrases import phrases
from ridelens.llm.quality import THRESHOLD, fit_quality_rules, score_quality
from ridelens.llm.vectors import near_vectors
from ridelens.llm.warc import read_archives, write_archives
from ridelens.llm.whitening import whitened_vectors
from ridelens.llm.wordpieces import token_counts
from ridelens.session import fresh_dir
from ridelens.sources.tables import read_table


def held_out(parts: int = 4, part: int = 2) -> Column:
    """Whether a document belongs to the one of ``parts`` equal parts of all ids that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with one or two of 13 words substituted at most."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats an earlier line of the corpus, with the earlier line and their similarity."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from rules learned on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = fit_quality_rules(docs, read_table(spark, data_dir, "labels"), usable=~held_out())
    return score_quality(docs, score).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to WARC files in the shared folder and read back, with its digest and record type."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and longest-match tokens of every document."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, data_dir, "documents"), vocabulary)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding to others of its label, and the group they form."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that the documents' passages state."""
    return licence_passages(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four axes of greatest variance, uncorrelated and with variance 1; null where a deviation passes 64 bits."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the documents that name one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(3, 1))
    return with_language(docs, fit_languages(docs.where("not held_out"))).select("doc_id", "held_out", "lang_pred", "score")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stand together most for how often they occur."""
    return phrases(read_table(spark, data_dir, "documents"))
