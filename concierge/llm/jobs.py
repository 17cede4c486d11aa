"""The text jobs over a folder of tables, each a function of the session and the
folder. Tokenising jobs read the vocabulary from the folder that the environment
variable TOKENIZER_DIR names, unless a path is given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concierge.llm.bpe import BpeModel, encoding_digests
from concierge.llm.near_duplicates import near_duplicates
from concierge.llm.neighbours import nearest_neighbours
from concierge.llm.packing import pack_documents
from concierge.llm.personal_data import personal_data_report
from concierge.llm.phrases import collocations
from concierge.llm.quality import held_out, score_documents, train_quality_model
from concierge.llm.quality_rules import check_quality
from concierge.llm.suffix_dedup import remove_repeated_strings
from concierge.llm.tables import documents
from concierge.llm.token_counts import count_tokens
from concierge.llm.window_dedup import remove_repeated_windows
from concierge.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def bpe_model(path: str | None = None) -> BpeModel:
    return BpeModel.read(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = documents(spark, tables_dir)
    scored = score_documents(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours for every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings seen earlier."""
    return remove_repeated_strings(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document's encoding."""
    return encoding_digests(documents(spark, tables_dir), bpe_model())


def without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without word sequences used elsewhere."""
    return remove_repeated_windows(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data_report(documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return pack_documents(documents(spark, tables_dir), bpe_model())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return check_quality(documents(spark, tables_dir))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language."""
    return collocations(documents(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2,048 tokens."""
    return count_tokens(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
