"""Corpus jobs over the tables of a data folder, each returning one compact row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    byte_pairs, exact_dedup, language, main_text, mixing, near_duplicates, private_data, repeated_passages,
    token_counts, vector_search)
from salesmart.llm.byte_level import Vocabulary


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which of each group stays."""
    groups = exact_dedup.duplicate_groups(_documents(spark, sf_dir))
    return groups.withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.words_taken(mixing.mix_sources(_documents(spark, sf_dir)))


def _of_kind(kind: str) -> Column:
    return F.filter("base", lambda s: s["kind"] == kind)


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind and the places of all spans."""
    found = private_data.find_private_data(_documents(spark, sf_dir))
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(private_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        private_data.span_text(F.col("spans")).alias("spans"))


def _vocabulary(name: str, folder: str | None) -> Vocabulary:
    return Vocabulary.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over a model's context limit."""
    counted = token_counts.with_token_counts(_documents(spark, sf_dir), _vocabulary("byte_bpe_50k.json", tokenizers))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of each document, encoded and decoded again, as digests."""
    vocabulary = _vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_pairs.encode_documents(_documents(spark, sf_dir), vocabulary)
    return byte_pairs.decode_documents(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, sf_dir).select("doc_id", "text", "lang", language.held_out(F.col("doc_id")).alias("held_out"))
    profiles = language.learn_profiles(docs.filter("not held_out"))
    return language.identify(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return vector_search.top_scores(rows, rows.filter("vec_id % 100 = 0"), 10)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each web page and its length."""
    pages = main_text.with_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates_by_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_documents(spark, sf_dir), near_duplicates.Similarity(words=4, percent=85))


def new_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    left = repeated_passages.without_repeated_passages(_documents(spark, sf_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
