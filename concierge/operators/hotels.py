"""The hotel dimension: name lookups, duplicate listings and guarded inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from concierge.functions.text import name_match_key
from concierge.operators.keys import assign_keys_and_defaults
from concierge.workspace import checkpointed


def attach_hotel_name(current: DataFrame, hotels: DataFrame) -> DataFrame:
    """Each order with its hotel's name; orders of unknown hotels keep a null
    name. The hotel list has one row per key, so every order appears once."""
    names = hotels.select(F.col("hotel_seq").cast("int").alias("hotel_seq"), "hotel_name")
    return current.join(names, "hotel_seq", "left").select(
        "order_seq", "hotel_seq", "hotel_name", "status", "order_price", "reg_date"
    )


def duplicate_hotels(hotels: DataFrame) -> DataFrame:
    """Names listed under two or more keys, matched after NFC, case folding
    and white-space collapsing; the smallest key's name is canonical."""
    keyed = hotels.select("hotel_seq", "hotel_name", name_match_key(F.col("hotel_name")).alias("match_key"))
    return (
        keyed.where(F.col("match_key").isNotNull())
        .groupBy("match_key")
        .agg(
            F.array_sort(F.collect_list(F.col("hotel_seq").cast("bigint"))).alias("hotel_seqs"),
            F.count(F.lit(1)).alias("hotels"),
            F.min_by("hotel_name", "hotel_seq").alias("canonical_name"),
        )
        .where(F.col("hotels") >= 2)
    )


def collation_key(c: F.Column) -> F.Column:
    """How the source database compares names: trailing spaces and case are
    ignored (simple lower-casing); leading spaces and Unicode form count."""
    return F.lower(F.regexp_replace(c, " +$", ""))


def seed_hotels(hotels: DataFrame, additions: DataFrame) -> DataFrame:
    """The hotel table after inserting proposed names not listed yet.

    A proposal equal (by the source collation) to a listed name or to an
    earlier proposal is skipped; null or empty names are ignored. New keys
    count up from the current maximum in order of first request. Listed rows
    are kept unchanged. Running it again on its own output adds nothing.
    New keys come from ``assign_keys_and_defaults`` (range partitions and
    broadcast offsets), not from a window over all proposals."""
    listed = hotels.select(F.col("hotel_seq").cast("bigint").alias("hotel_seq"), "hotel_name")
    listed_keys = listed.select(collation_key(F.col("hotel_name")).alias("k")).distinct()
    # Empty means empty under the collation: a name of spaces equals ''.
    proposals = additions.select(
        "addition_id", "hotel_name", "requested_at", collation_key(F.col("hotel_name")).alias("k")
    ).where(F.col("k").isNotNull() & (F.col("k") != ""))
    first = proposals.groupBy("k").agg(
        F.min_by(F.struct("hotel_name", "requested_at", "addition_id"), F.struct("requested_at", "addition_id")).alias("p")
    )
    fresh = first.join(listed_keys, "k", "left_anti").select("p.*")
    inserted = assign_keys_and_defaults(
        fresh, listed, "hotel_seq", ["requested_at", "addition_id"], columns=["hotel_seq", "hotel_name"]
    ).withColumn("is_new", F.lit(True))
    return listed.withColumn("is_new", F.lit(False)).unionByName(inserted)


def insert_hotels(table: str, hotels: DataFrame, additions: DataFrame) -> DataFrame:
    """Append the proposed names that ``hotels``, the rows of the Parquet folder
    ``table``, lacks; returns the whole table with ``is_new``."""
    seeded = checkpointed(seed_hotels(hotels, additions))
    seeded.where("is_new").select("hotel_seq", "hotel_name").write.mode("append").parquet(table)
    return seeded
