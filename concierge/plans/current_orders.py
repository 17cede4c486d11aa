"""Batch upsert of export files into the current-orders table.

The table is a folder of batch-keyed Parquet (see
``concierge.streaming.tables``): each upsert writes only the orders it
changes under a new ``batch=<n>``, plus the names of the files it merged
under ``_files``. Files merged before are skipped, so reapplying a file
changes nothing; the choice rule is a total order, so files can arrive in
any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from concierge.operators import current as C
from concierge.streaming.tables import latest_per_key, read_batches, write_batch


def files_path(table: str) -> str:
    return f"{table.rstrip('/')}/_files"


def finished_batches(spark: SparkSession, table: str) -> int:
    """How many batches are complete. The file list is written last, so a batch
    without one was interrupted; it does not count, and the next run replaces
    it."""
    files = read_batches(spark, files_path(table))
    return 0 if files is None else files.agg(F.max("batch")).first()[0] + 1


def unmerged(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Records of '.csv' files that ``table`` does not hold yet."""
    records = records.where(F.col("source_file").endswith(".csv"))
    merged_files = read_batches(spark, files_path(table))
    if merged_files is None:
        return records
    return records.join(merged_files.select("source_file").distinct(), "source_file", "left_anti")


def upsert_current_orders(spark: SparkSession, records: DataFrame, table: str) -> int:
    """Merge export records (text cells plus source_file; '.csv' files only)
    into the table. Returns the batch id written, or -1 when every file was
    merged before."""
    records = unmerged(spark, records, table)
    files = records.select("source_file").distinct()
    if files.isEmpty():
        return -1
    batch_id = finished_batches(spark, table)
    stored = read_batches(spark, table, before=batch_id) if batch_id else None
    if stored is None:
        changed = C.latest_records(C.typed_records(records))
    else:
        touched_keys = C.typed_records(records).select("order_seq").distinct()
        touched = latest_per_key(stored.join(touched_keys, "order_seq", "left_semi"), ["order_seq"])
        changed = C.merge_current_orders(touched, records)
    write_batch(changed, table, batch_id)
    write_batch(files, files_path(table), batch_id)
    return batch_id


def read_current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The current-orders table: each order's row from its latest batch."""
    rows = read_batches(spark, table, before=finished_batches(spark, table))
    return latest_per_key(rows, ["order_seq"]).select(*C.CURRENT_ORDER_COLUMNS)
