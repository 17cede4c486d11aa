"""Approximate aggregates and repeatable samples: one pass, bounded memory
per group, results independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def approx_distinct_guests_by_hotel(current: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per hotel: exact order count and a HyperLogLog++ estimate of distinct
    guests (relative standard deviation ``rsd``; small counts are exact)."""
    return current.groupBy("hotel_seq").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_seq", rsd).alias("guests"),
    )


def approx_line_amount_quantiles(lines: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Per department: line count and sketched 50/90/99th percentiles of the
    line amount, each an actual value within ``relative_error`` in rank."""
    accuracy = int(round(1.0 / relative_error))
    q = F.percentile_approx("result_price", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.where(F.col("department_seq").isNotNull() & F.col("result_price").isNotNull())
        .groupBy("department_seq")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "department_seq",
            "lines",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def heavy_hitter_items(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Items making up at least ``support`` of all order lines, with their
    line counts. Counting per item with a map-side combine is exact and
    needs memory only per distinct item, so the estimate has no error."""
    counted = lines.where(F.col("item_seq").isNotNull()).groupBy("item_seq").agg(
        F.count(F.lit(1)).alias("lines_estimate")
    )
    n = lines.where(F.col("item_seq").isNotNull()).select(F.count(F.lit(1))).scalar()
    return counted.where(F.col("lines_estimate") >= n * F.lit(support))


def seeded_uniform(seed: int, key: Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key`` alone: the first 32
    bits of MD5 of '<seed>:<key>'. Independent of partitioning and order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def stratified_order_sample(current: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of current orders: each order kept with
    probability ``fraction``, decided by the seed and order_seq. Sampling
    every hotel at the same rate keeps each hotel's share."""
    return current.where(seeded_uniform(seed, F.col("order_seq")) < fraction).select(
        "order_seq", "hotel_seq", "customer_seq", "status", "order_price", "reg_date"
    )
