"""Parallel reads of the source tables from their relational database.

The key range is split into ``num_partitions`` strides that Spark reads in
parallel, one connection each; the bounds come from one MIN/MAX query that
the database answers from its key index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables and their integer keys.
SOURCE_TABLES = {"hotel_order": "order_seq", "hotel_list": "hotel_seq"}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple[int, int]:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (row["lo"] or 0, row["hi"] or 0)


def read_source_table(spark: SparkSession, url: str, table: str, key: str, num_partitions: int = 64,
                      properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """``table`` read in ``num_partitions`` parallel key ranges."""
    lo, hi = key_bounds(spark, url, table, key, properties)
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )


def snapshot_source_tables(spark: SparkSession, url: str, root: str, run_date: str, num_partitions: int = 64,
                           properties: dict | None = None) -> dict[str, str]:
    """Save every source table as Parquet under ``root/<table>/run_date=<d>``;
    returns the folders written."""
    out = {}
    for table, key in SOURCE_TABLES.items():
        path = f"{root.rstrip('/')}/{table}/run_date={run_date}"
        read_source_table(spark, url, table, key, num_partitions, properties).write.mode("errorifexists").parquet(path)
        out[table] = path
    return out
