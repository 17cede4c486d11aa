"""The current-orders table: each order's latest known record, and the clean
item lines of completed orders built on it.

An order is exported again whenever its state changes, and final states are
re-exported later, so the export holds several records per order. The latest
record wins by file date, then by the latest of its event times, then by
contents and status text. The rule is a total order on records, so merging
files in any order, or one file twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from concierge.functions.casts import export_date_of
from concierge.functions.contents import with_parsed_items
from concierge.operators.orders import COMPLETE, cast_all_order_columns
from concierge.schemas import ITEM_OUTPUT, ORDER_COLUMNS

CURRENT_ORDER_COLUMNS = [*ORDER_COLUMNS, "latest_file", "record_count"]

# Columns compared after the tie-break keys so that the choice is total.
_REST = [c for c in ORDER_COLUMNS if c not in ("order_seq", "contents", "status")]


def typed_records(records: DataFrame) -> DataFrame:
    """Export records cast to their types, with the null marker as null;
    records whose order_seq is then null are dropped."""
    return cast_all_order_columns(records).where(F.col("order_seq").isNotNull())


def _choice_key() -> F.Column:
    """Sort key of a record: later file, later last event, greater contents,
    greater status, then every other column; nulls lowest throughout."""
    last_event = F.greatest("complete_date", "refuse_date", "check_date")
    return F.struct(
        export_date_of("source_file").alias("file_date"),
        last_event.alias("last_event"),
        F.col("contents"),
        F.col("status"),
        *[F.col(c) for c in _REST],
        F.col("source_file"),
    )


def _latest(records: DataFrame, seen: F.Column) -> DataFrame:
    """One row per order_seq: its latest record and the file it came from, with
    ``seen`` as record_count. One shuffle on order_seq with map-side
    partial aggregation, so repeats collapse before the exchange."""
    # The sort key holds every column but order_seq, so it is the record too.
    agg = records.groupBy("order_seq").agg(F.max(_choice_key()).alias("r"), seen.cast("bigint").alias("record_count"))
    return agg.select(
        *["order_seq" if c == "order_seq" else F.col("r")[c].alias(c) for c in ORDER_COLUMNS],
        F.col("r")["source_file"].alias("latest_file"),
        "record_count",
    )


def latest_records(typed: DataFrame) -> DataFrame:
    """One row per order_seq: its latest record, the file it came from and
    the number of records seen."""
    return _latest(typed, F.count(F.lit(1)))


def joined_orders(parts: DataFrame) -> DataFrame:
    """``latest_records`` of all records together, from those of separate parts
    of them. Few orders are in several parts, so rows are brought together before
    they are sorted: sorting them in large parts first would only fill the disk."""
    together = parts.withColumnRenamed("latest_file", "source_file").repartition("order_seq")
    return _latest(together, F.sum("record_count"))


def order_latest_state(records: DataFrame) -> DataFrame:
    """Current-orders table from export records of '.csv' files."""
    return latest_records(typed_records(records.where(F.col("source_file").endswith(".csv"))))


def merge_current_orders(current: DataFrame, new_records: DataFrame) -> DataFrame:
    """Upsert typed records into a current-orders table: per order, the
    greater of the stored record and the new ones by the choice rule, and
    record_count adds the records seen. Only orders present in
    ``new_records`` change."""
    stored = current.select(
        *ORDER_COLUMNS,
        F.col("latest_file").alias("source_file"),
        F.col("record_count").alias("_n"),
    )
    incoming = typed_records(new_records).select(*ORDER_COLUMNS, "source_file", F.lit(1).cast("bigint").alias("_n"))
    both = stored.unionByName(incoming)
    record = F.struct(*[F.col(c) for c in ORDER_COLUMNS], F.col("source_file").alias("latest_file"))
    agg = both.groupBy("order_seq").agg(
        F.max_by(record, _choice_key()).alias("r"),
        F.sum("_n").alias("record_count"),
    )
    return agg.select(
        *[F.col("r")[c].alias(c) for c in ORDER_COLUMNS],
        F.col("r")["latest_file"].alias("latest_file"),
        F.col("record_count").cast("bigint").alias("record_count"),
    )


ORDER_LINE_COLUMNS = [
    "order_seq", "line_no", "hotel_seq", "room_seq", "customer_seq", "order_price", "reg_date",
    "check_date", "complete_date", "check_in", "check_out", "visitor_cnt", "visit_adult_cnt",
    "visit_child_cnt", "visit_baby_cnt", "room_building_seq", "room_floor_seq", "order_type",
    "item_seq", "item_name", "item_count", "department_seq", "price", "waiting_period",
    "delay_period", "free_count", "coupon_seq", "result_price", "complete_period",
]


def order_lines(current: DataFrame) -> DataFrame:
    """One row per item line of each completed current order, numbered from
    1 in array order. No imputation, no fill and no price filter."""
    done = with_parsed_items(current.where(F.col("status") == COMPLETE), "contents", "_items")
    # Outer explode plus a filter: an inner explode's inferred filter would
    # be pushed below the parse and repeat it.
    exploded = done.select("*", F.posexplode_outer("_items").alias("pos", "item")).where(F.col("item").isNotNull())
    return exploded.select(
        "order_seq",
        (F.col("pos") + 1).alias("line_no"),
        *[c for c in ORDER_LINE_COLUMNS if c in current.columns and c != "order_seq"],
        F.col("item")["orderType"].alias("order_type"),
        *[F.col("item")[k].alias(name) for k, name in ITEM_OUTPUT],
    ).select(*ORDER_LINE_COLUMNS)
