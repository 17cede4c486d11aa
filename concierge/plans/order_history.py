"""The order history table: an order's versions are written again, under a new
batch, when a file with records of it arrives. Files merged before are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from concierge.operators import history as H
from concierge.plans import sql_parts
from concierge.plans.current_orders import files_path, finished_batches, unmerged
from concierge.schemas import ORDER_COLUMNS
from concierge.sources.tables import read_table
from concierge.streaming.tables import read_batches, write_batch
from concierge.workspace import run_dir


def _stored(spark: SparkSession, table: str, batches: int) -> DataFrame:
    newest = F.max("batch").over(Window.partitionBy("order_seq"))
    return read_batches(spark, table, before=batches).withColumn("newest", newest).where("batch = newest")


def update_order_history(spark: SparkSession, records: DataFrame, table: str) -> int:
    """Merge export records ('.csv' files only) into the history table, in any
    order of files. Returns the batch written, or -1 without a new file."""
    records = unmerged(spark, records, table)
    files = records.select("source_file").distinct()
    if files.isEmpty():
        return -1
    batch = finished_batches(spark, table)
    if batch:
        touched = H.order_states(records).select("order_seq").distinct()
        versions = H.merge_versions(_stored(spark, table, batch).join(touched, "order_seq", "left_semi"), records)
    else:
        versions = H.order_versions(H.order_states(records))
    write_batch(versions, table, batch)
    write_batch(files, files_path(table), batch)
    return batch


def read_order_history(spark: SparkSession, table: str) -> DataFrame:
    return _stored(spark, table, finished_batches(spark, table)).select(*H.VERSION_COLUMNS)


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order, from a history table built anew."""
    table = run_dir(spark, "order-history")
    update_order_history(spark, read_table(spark, tables_dir, "hotel_order"), table)
    return read_order_history(spark, table)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of each hotel's weekly revenue after its first report."""
    return H.revenue_restatements(order_version_history(spark, tables_dir))


_STATE = ", ".join(c for c in ORDER_COLUMNS if c != "order_seq")
_GREATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "greatest(complete_date, refuse_date, check_date)", "contents", "status", *_STATE.split(", ")))

#: The same history in DuckDB's SQL, over the table hotel_order.
ORDER_VERSION_HISTORY_SQL = f"""WITH {sql_parts.latest_state_cte()},
states AS (
  SELECT *, row({_STATE}) AS state FROM typed WHERE order_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_seq, file_date ORDER BY {_GREATEST_FIRST}) = 1
),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY order_seq ORDER BY file_date NULLS FIRST)
  QUALIFY lag(order_seq) OVER w IS NULL OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT order_seq, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY order_seq ORDER BY file_date NULLS FIRST) AS valid_to, {_STATE}
FROM changes"""

#: Revenue as of every file date, from all versions valid then, and where it changed.
REVENUE_RESTATEMENTS_SQL = f"""WITH history AS ({ORDER_VERSION_HISTORY_SQL}),
counted AS (
  SELECT *, date_trunc('week', reg_date)::DATE AS week_start FROM history
  WHERE status = 'COMPLETE' AND reg_date IS NOT NULL AND valid_from IS NOT NULL
),
dates AS (SELECT valid_from AS d FROM history UNION SELECT valid_to FROM history),
totals AS (
  SELECT w.hotel_seq, w.week_start, d, count(c.order_seq) AS orders, coalesce(sum(c.order_price), 0)::BIGINT AS revenue
  FROM (SELECT DISTINCT hotel_seq, week_start FROM counted) w JOIN dates ON d IS NOT NULL
  LEFT JOIN counted c ON c.hotel_seq IS NOT DISTINCT FROM w.hotel_seq AND c.week_start = w.week_start
    AND c.valid_from <= d AND (c.valid_to > d OR c.valid_to IS NULL)
  GROUP BY ALL
)
SELECT hotel_seq, week_start, d AS reported_on, orders, revenue, revenue - lag(revenue, 1, 0) OVER w AS revenue_change
FROM totals WINDOW w AS (PARTITION BY hotel_seq, week_start ORDER BY d)
QUALIFY orders <> lag(orders, 1, 0) OVER w OR revenue <> lag(revenue, 1, 0) OVER w"""
