"""Access to a folder of Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``tables_dir``. Column pruning and filters
    reach the scan through Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session setting
    ``spark.concierge.parsePartitions`` asks for, or as it is without one. For
    few, small files that feed CPU-heavy parsing."""
    wanted = df.sparkSession.conf.get("spark.concierge.parsePartitions", None)
    return df.repartition(int(wanted)) if wanted else df
