"""Batch-keyed Parquet tables maintained by ``foreachBatch`` writers.

Each micro-batch writes the rows it changed under ``<table>/batch=<id>``.
Readers resolve a key's current row as the one from its highest batch, or
sum the rows of additive measures. Only keys touched by a batch are written
again; finding their stored rows reads the table's history.

``merge_batches`` keeps that history short to read: it stores what the finished
batches hold in one piece, under ``<table>/.merged/upto=<id>``, which appears only
when complete. ``read_batches`` takes the newest such piece and the batches after
it. Nothing is removed or rewritten, so a merge may stop anywhere and readers and
writers may go on meanwhile."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from concierge.sources.files import exists, folder_bytes, folder_names, publish, write_unfinished

BATCH_COL = "batch"
#: Merged rows are stored in files of about this size.
FILE_BYTES = 64 * 2**20


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows under ``table/batch=<batch_id>``, in place of what
    is there: a replayed batch leaves the same result."""
    df.write.mode("overwrite").partitionBy(*partition_by or []).parquet(f"{table.rstrip('/')}/{BATCH_COL}={batch_id}")


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows for other streams to read: all at once, and never
    again. A replayed batch finds its folder complete and leaves it."""
    path = f"{table.rstrip('/')}/{BATCH_COL}={batch_id}"
    if not exists(df.sparkSession, path):
        publish(df.sparkSession, write_unfinished(df, table), path)


def _numbers(spark: SparkSession, folder: str, key: str) -> list[int]:
    """The numbers n of the folders ``<key>=<n>`` in ``folder``, ascending."""
    names = folder_names(spark, folder)
    return sorted(int(n.removeprefix(f"{key}=")) for n in names if n.startswith(f"{key}="))


def _merges(table: str) -> str:
    return f"{table.rstrip('/')}/.merged"


def read_batches(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """All batches of ``table`` (optionally only those below ``before``);
    None when nothing was written yet."""
    table = table.rstrip("/")
    merged = [n for n in _numbers(spark, _merges(table), "upto") if before is None or n < before]
    if merged:
        base = spark.read.parquet(f"{_merges(table)}/upto={merged[-1]}")
        newer = [n for n in _numbers(spark, table, BATCH_COL) if n > merged[-1] and (before is None or n < before)]
        if not newer:
            return base
        paths = [f"{table}/{BATCH_COL}={n}" for n in newer]
        return base.unionByName(spark.read.schema(base.schema).option("basePath", table).parquet(*paths))
    if not _numbers(spark, table, BATCH_COL):
        return None
    try:
        df = spark.read.parquet(table)
    except AnalysisException:
        # Batches without rows, partitioned by a column, hold no file to read a schema from.
        return None
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df


def merge_batches(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame] | None = None) -> int | None:
    """Store all batches but the newest, which a stopped writer may still
    replace, as one piece. ``merge`` may reduce their rows (which carry their
    batch) to those that count; it groups them, so they are stored as grouped. Returns the last batch merged, None if there is
    none; with nothing new to merge, it changes nothing."""
    finished = _numbers(spark, table, BATCH_COL)[:-1]
    if not finished:
        return None
    target = f"{_merges(table)}/upto={finished[-1]}"
    if not exists(spark, target):
        rows = read_batches(spark, table, before=finished[-1] + 1)
        if merge:
            rows = merge(rows)
        else:  # files of a good size, without a shuffle
            stored = sum(folder_bytes(spark, f"{table.rstrip('/')}/{BATCH_COL}={n}") for n in finished)
            rows = rows.coalesce(1 + stored // FILE_BYTES)
        publish(spark, write_unfinished(rows, _merges(table)), target)
    return finished[-1]


def latest_per_key(df: DataFrame, keys: list[str], keep_batch: bool = False) -> DataFrame:
    """Each key's row from its highest batch."""
    cols = [c for c in df.columns if keep_batch or c != BATCH_COL]
    rest = [c for c in cols if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), BATCH_COL).alias("_r"))
    return best.select(*keys, *[F.col("_r")[c].alias(c) for c in rest]).select(*cols)
