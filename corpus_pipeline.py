"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and
the folder of tables. All but the last return the columns of the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concierge.llm.jobs import bpe_model
from concierge.llm.near_duplicates import near_duplicates
from concierge.llm.packing import pack_documents
from concierge.llm.personal_data import find_personal_data, redacted
from concierge.llm.quality import score_documents, train_quality_model
from concierge.llm.suffix_dedup import remove_repeated_strings
from concierge.llm.tables import documents, written
from concierge.sources.tables import read_table

#: Percent of shared word shingles from which documents are near copies.
NEAR_COPY = 80


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` reduced to ``columns``, with a new text and its length."""
    changed = docs.select(*(c for c in columns if c not in ("text", "n_chars")), text.alias("text"))
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return changed.select(*columns)


def _number() -> Column:
    """A number for a document's id and text, in the order of ids (below 2^39).
    Documents without an id, and different ones that share an id, stay apart."""
    text = F.xxhash64("text")
    return F.coalesce(F.shiftleft(F.col("doc_id").cast("long"), 24).bitwiseOR(text.bitwiseAND((1 << 24) - 1)), text)


def _rows(docs: DataFrame) -> DataFrame:
    """The texts under their numbers."""
    return docs.select(_number().alias("doc_id"), "text")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` less those whose number (from ``_rows``) is in ``rows``."""
    gone = rows.select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, _number() == F.col("_gone"), "left_anti").select(*docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps what the quality classifier accepts. Every text is judged on its
    own, whatever its id, also null and empty ones; no documents stay no documents."""
    model = train_quality_model(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return _without(docs, score_documents(_rows(docs), model).filter("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies. Documents without words
    stay, and so do rows that repeat id and text exactly."""
    return _without(docs, near_duplicates(_rows(docs), NEAR_COPY).filter("not kept"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes long strings that an earlier document, or part of it, has. A character cut in half at the edge of such a
    string goes too. Null texts stay null."""
    cleaned = remove_repeated_strings(_rows(docs)).filter("n_removed > 0").dropDuplicates(["doc_id"])
    cleaned = cleaned.select(F.col("doc_id").alias("_row"), F.struct("kept").alias("_cut"))
    joined = docs.join(cleaned, _number() == F.col("_row"), "left")
    whole = F.replace(F.make_valid_utf8(F.col("_cut.kept").cast("string")), F.lit("�"), F.lit(""))
    return _with_text(joined, F.when(F.col("_cut").isNull(), F.col("text")).otherwise(whole), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets, in every row: documents
    travel with their spans, so ids play no part."""
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = find_personal_data(whole).select("doc_id.*", F.col("spans").alias("_spans"))
    return _with_text(found, redacted(F.col("text"), F.col("_spans")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokenised documents into sequences; a null text gives its end mark."""
    return pack_documents(docs, bpe_model())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", drop_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the
    next stage reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
