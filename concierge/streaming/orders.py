"""Streaming jobs over the order export folder.

New export files are picked up as they land; each is parsed once. The
folder is read with the same declared all-text schema as the batch job, so
streaming and batch give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from concierge.operators import current as C, orders as O
from concierge.operators.sessions import joined_parts, session_parts
from concierge.schemas import ORDER_ITEM_FEATURE_COLUMNS, RAW_ORDER_SCHEMA
from concierge.sources.files import ORDER_CSV, scanned_file
from concierge.streaming.tables import append_batch, latest_per_key, merge_batches, read_batches, write_batch

STAGING_COLUMNS = [c for c in ORDER_ITEM_FEATURE_COLUMNS if c not in ("stay_period", "avg_spending_per_visitor")] + [
    "source_file"
]


def read_export_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The export folder as a stream of records, '.csv' files only, with
    ``source_file`` relative to ``root``."""
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA).options(**ORDER_CSV)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(root).withColumn("source_file", scanned_file(root))


def staging_rows(records: DataFrame) -> DataFrame:
    """Item rows of completed records, typed, free_count filled, with the
    record's file; complete_period stays an integer with its nulls."""
    return O.completed_items(records).select(*STAGING_COLUMNS)


def ingest_order_files(spark: SparkSession, export_root: str, staging: str, checkpoint: str,
                       max_files_per_trigger: int | None = None):
    """Parse every new '.csv' export file once into the Parquet staging table
    and stop when caught up. Each batch appears in the table once and whole, so
    reruns and restarts add no row and lose none. Returns the finished query."""
    q = (
        staging_rows(read_export_stream(spark, export_root, max_files_per_trigger))
        .writeStream.foreachBatch(lambda batch, batch_id: append_batch(batch, staging, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """The staging table, in as few pieces as it is stored in."""
    return read_batches(spark, staging).select(*STAGING_COLUMNS)


def finish_order_item_features(staged: DataFrame) -> DataFrame:
    """The batch step after ingest: median fill, stay and spend, paid items."""
    items = staged.drop("source_file")
    return (
        items.transform(lambda d: O.impute_median(d, "complete_period"))
        .transform(O.derive_stay_and_spend)
        .transform(O.filter_paid_items)
        .select(*ORDER_ITEM_FEATURE_COLUMNS)
    )


# -------------------------------------------------------------- current orders

def maintain_current_orders(spark: SparkSession, export_root: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None):
    """Keep the current-orders table up to date as export files arrive: each
    micro-batch upserts the latest record of its orders, with the number of records
    it saw. It reads nothing that is stored, so its cost does not grow with the
    table; readers put the batches together by the latest-record rule."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(C.latest_records(C.typed_records(batch)), table, batch_id)

    q = (
        read_export_stream(spark, export_root, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The current-orders table maintained by ``maintain_current_orders``."""
    return C.joined_orders(read_batches(spark, table)).select(*C.CURRENT_ORDER_COLUMNS)


def compact_order_tables(spark: SparkSession, staging: str, current: str) -> DataFrame:
    """Merge what many runs stored in the staging and current-orders tables, so
    that readers open a few pieces however many weeks were ingested. Runs beside
    ingest and readers, may stop anywhere and be repeated; no row changes.

    Returns what the tables hold: table_name, source_file (of current orders, the
    file of the latest record) and rows."""
    merge_batches(spark, staging)
    merge_batches(spark, current, lambda rows: C.joined_orders(rows).withColumn("batch", F.lit(0)))  # of several batches
    held = {
        "staging": read_staging(spark, staging).select("source_file"),
        "current": read_current_orders(spark, current).select(F.col("latest_file").alias("source_file")),
    }
    staged, orders = (
        df.groupBy("source_file").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "source_file", "rows")
        for name, df in held.items()
    )
    return staged.unionByName(orders)


# --------------------------------------------------------------- hourly orders

def hourly_completed_orders(spark: SparkSession, export_root: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None):
    """Completed orders and revenue per hotel and hour of placement, kept
    current as files arrive; late records update their window.

    Each batch stores its per-(hotel, hour, order) highest price under
    ``table/orders``, then recomputes only the windows it touched into
    ``table/windows``."""
    contributions = f"{table.rstrip('/')}/orders"
    windows = f"{table.rstrip('/')}/windows"

    def update(batch: DataFrame, batch_id: int) -> None:
        typed = O.cast_order_columns(batch.where(F.col("status") == O.COMPLETE))
        rows = typed.where(F.col("reg_date").isNotNull()).select(
            "hotel_seq", F.date_trunc("hour", "reg_date").cast("timestamp_ntz").alias("window_start"),
            "order_seq", "order_price",
        )
        per_order = rows.groupBy("hotel_seq", "window_start", "order_seq").agg(F.max("order_price").alias("order_price"))
        write_batch(per_order, contributions, batch_id)
        touched = per_order.select("hotel_seq", "window_start").distinct()
        everything = read_batches(spark, contributions, before=batch_id + 1)
        affected = _of_keys(everything, touched, ["hotel_seq", "window_start"])
        write_batch(_window_totals(affected), windows, batch_id)

    q = (
        read_export_stream(spark, export_root, max_files_per_trigger)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def _of_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``; an unreadable (null) key
    matches itself."""
    wanted = keys.select(*[F.col(c).alias(f"_{c}") for c in on])
    return df.join(wanted, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on], "left_semi")


def _window_totals(contributions: DataFrame) -> DataFrame:
    per_order = contributions.groupBy("hotel_seq", "window_start", "order_seq").agg(
        F.max("order_price").alias("order_price")
    )
    return per_order.groupBy("hotel_seq", "window_start").agg(
        F.count("order_seq").alias("orders"),
        F.coalesce(F.sum(F.col("order_price").cast("bigint")), F.lit(0)).cast("bigint").alias("order_revenue"),
    )


def read_hourly_completed_orders(spark: SparkSession, table: str) -> DataFrame:
    windows = spark.read.parquet(f"{table.rstrip('/')}/windows")
    return latest_per_key(windows, ["hotel_seq", "window_start"]).select(
        "hotel_seq", "window_start", "orders", "order_revenue"
    )


# ------------------------------------------------------ sliding item demand

def item_demand_sliding(spark: SparkSession, staging: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Demand per menu item over 24-hour windows starting every hour, from
    the staging table read as a stream. Counts are additive, so each batch
    stores its own partial sums and no line is ever dropped for lateness."""

    def update(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("reg_date").isNotNull() & F.col("item_seq").isNotNull())
        windowed = lines.select(
            F.window("reg_date", "24 hours", "1 hour").start.cast("timestamp_ntz").alias("window_start"),
            "item_seq",
            "item_count",
        )
        partial = windowed.groupBy("window_start", "item_seq").agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.col("item_count").cast("bigint")), F.lit(0)).alias("quantity"),
        )
        write_batch(partial, table, batch_id)

    reader = spark.readStream.schema(spark.read.parquet(staging).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (
        reader.parquet(staging)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_item_demand_sliding(spark: SparkSession, table: str) -> DataFrame:
    partial = spark.read.parquet(table)
    return partial.groupBy("window_start", "item_seq").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity")
    )


# ------------------------------------------------------------- room sessions

SESSION_GAP_SECONDS = 3600


def room_sessions(spark: SparkSession, staging: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Sessions of room-service activity per room from the staging stream. A
    line at least an hour after the previous one starts a new session; a session
    ends an hour after its last line.

    Each batch stores the parts of sessions that its own lines form under
    ``table/sessions`` and reads nothing that is stored. Parts join however late
    a line comes, so readers put them together."""
    sessions_table = f"{table.rstrip('/')}/sessions"
    reader = spark.readStream.schema(spark.read.parquet(staging).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (
        reader.parquet(staging)
        .writeStream.foreachBatch(lambda batch, batch_id: write_batch(session_parts(batch, SESSION_GAP_SECONDS), sessions_table, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def read_room_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Sessions of each room over all batches."""
    whole = joined_parts(read_batches(spark, f"{table.rstrip('/')}/sessions"), ["room_seq"], SESSION_GAP_SECONDS)
    return whole.select(
        "room_seq", F.col("first").alias("session_start"), F.timestamp_add("SECOND", F.lit(SESSION_GAP_SECONDS), "last").alias("session_end"),
        F.size("orders").cast("bigint").alias("orders"), "lines",
    )
