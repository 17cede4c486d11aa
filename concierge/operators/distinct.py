"""Exact distinct counts that add up over files.

A file's keys become bitmaps, one bit per key and at most 4 KB per 32,768 keys in
a row. Bitmaps of several files combine by OR, so a new file joins the count
without reading the old ones again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def key_bitmaps(rows: DataFrame, key: Column, by: list[str]) -> DataFrame:
    """The non-null whole-number keys of each group ``by``, as bitmaps:
    ``bucket``, ``bitmap`` and ``records`` (rows with a key in that bucket)."""
    keyed = rows.select(*by, key.cast("long").alias("key")).where("key is not null")
    return keyed.groupBy(*by, F.bitmap_bucket_number("key").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("bitmap"), F.count(F.lit(1)).alias("records")
    )


def key_counts(bitmaps: DataFrame) -> DataFrame:
    """One row: ``records`` with a key, ``distinct_keys``, and ``repeats``, the
    records beyond each key's first."""
    buckets = bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"), F.sum("records").alias("records"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return buckets.agg(total("records").alias("records"), total(F.bitmap_count("bitmap")).alias("distinct_keys")).withColumn(
        "repeats", F.col("records") - F.col("distinct_keys")
    )
