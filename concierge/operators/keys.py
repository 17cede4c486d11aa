"""Surrogate keys for inserted rows, counting up from the current maximum.

Keys follow a given order without moving all rows into one task: rows are
range-partitioned by that order, each partition counts its rows, the small
table of per-partition offsets is broadcast, and each row's key is its
offset plus its position within the partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from concierge.workspace import checkpointed


def assign_keys(df: DataFrame, key: str, order_by: list[str], start: Column | int, partitions: int | None = None) -> DataFrame:
    """Adds ``key`` = start + 1, start + 2, ... following ``order_by`` (which
    should be unique per row for repeatable keys)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range boundaries are sampled anew each time the plan runs, so each row's
    # partition is fixed once, before counting and numbering use it.
    ranged = checkpointed(df.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    # One row per partition: bounded by the partition count, safe to broadcast.
    within = Window.partitionBy("_part").orderBy(*order_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(key, (start_col + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_part", "_offset")
    )


def assign_keys_and_defaults(new: DataFrame, existing: DataFrame, key: str, order_by: list[str],
                             defaults: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Rows to insert into ``existing``: keys above its current maximum, and
    columns absent from ``new`` filled with their default (or null). An
    explicit null in a present column stays null."""
    top = existing.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    keyed = assign_keys(new, key, order_by, top)
    columns = columns or existing.columns
    defaults = defaults or {}
    out = []
    for c in columns:
        if c in keyed.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(defaults.get(c)).cast(existing.schema[c].dataType).alias(c))
    return keyed.select(*out)
