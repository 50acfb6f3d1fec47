"""Turn raw documents into a training corpus, stage by stage.

Each stage takes the documents that its predecessor kept.  They are written as Parquet in between, so
a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_pairs, exact_dedup, language, mixing, near_duplicates
from salesmart.llm.byte_level import Vocabulary
from salesmart.llm.workspace import Workspace, temporary_tables


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; the others have no text or no letter.

    Where no document has a usable label, all those with a letter stay.
    """
    profiles = language.learn_profiles(docs.filter(~language.held_out(F.col("doc_id"))))
    if not profiles.languages:
        return docs.filter(language.has_letter(F.col("text")))
    return language.with_known_language(docs, profiles)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the largest doc_id; a null text counts as empty."""
    return exact_dedup.without_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles.

    Texts without words are linked with nothing and stay.
    """
    return near_duplicates.one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target proportions: documents come once a pass, some in part, some not at all.

    A null source is a source of its own; texts without words are never taken.
    """
    return mixing.mixed_documents(docs, mixing.mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document as little-endian unsigned 32-bit integers, one row for every row.

    A null text has no tokens.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = Vocabulary.from_file(path)
    tokens = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, vocabulary), vocabulary)
    return tokens.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("language", known_language),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns what the last one gives."""
    work = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with temporary_tables():
            docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
