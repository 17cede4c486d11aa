"""The unique-key check of the order table, kept up to date file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concierge.functions.casts import to_int
from concierge.operators.distinct import key_bitmaps, key_counts
from concierge.plans.current_orders import files_path, finished_batches, unmerged
from concierge.plans.orders import csv_records
from concierge.streaming.tables import read_batches, write_batch
from concierge.workspace import run_dir


def add_order_keys(spark: SparkSession, records: DataFrame, table: str) -> int:
    """Store the order keys of export files that ``table`` does not hold yet.
    Returns the batch written, or -1 without a new file."""
    records = unmerged(spark, records, table)
    files = records.select("source_file").distinct()
    if files.isEmpty():
        return -1
    batch = finished_batches(spark, table)
    write_batch(key_bitmaps(records, to_int("order_seq"), ["source_file"]), table, batch)
    write_batch(files, files_path(table), batch)
    return batch


def order_key_counts(spark: SparkSession, table: str) -> DataFrame:
    """Records, orders and repeats over all files added so far; reads bitmaps only."""
    return key_counts(read_batches(spark, table, before=finished_batches(spark, table)))


def order_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check over all export files, from a table of bitmaps built anew."""
    table = run_dir(spark, "order-keys")
    add_order_keys(spark, csv_records(spark, tables_dir), table)
    return order_key_counts(spark, table)


#: The same counts in DuckDB's SQL, over the table hotel_order.
ORDER_KEY_UNIQUENESS_SQL = """
WITH keys AS (
  SELECT TRY_CAST(trunc(TRY_CAST(order_seq AS DOUBLE)) AS INTEGER) AS k FROM hotel_order WHERE ends_with(source_file, '.csv')
)
SELECT count(k) AS records, count(DISTINCT k) AS distinct_keys, count(k) - count(DISTINCT k) AS repeats FROM keys"""
