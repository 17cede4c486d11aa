"""Small helpers shared by the text operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concierge.sources.tables import read_table
from concierge.workspace import written

__all__ = ["bucket_count", "documents", "utf8_bytes", "written"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def bucket_count(total: int, per_bucket: int) -> int:
    """Buckets needed so that each holds about ``per_bucket`` of ``total``."""
    return max(1, math.ceil(total / per_bucket))


def utf8_bytes(text: str) -> F.Column:
    """Size in bytes of a text column, null as 0."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
