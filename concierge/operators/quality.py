"""Data-quality reports over the raw export records and the current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from concierge.functions.casts import export_date_of, to_int, to_timestamp
from concierge.functions.contents import with_parsed_items
from concierge.operators.orders import COMPLETE
from concierge.schemas import INTEGER_COLUMNS, ITEMS_SCHEMA, NULL_MARKER, ORDER_COLUMNS, TIMESTAMP_COLUMNS

# Lateness: a record is late when its last event lies more than this many
# days before its file's date.
LATE_AFTER_DAYS = 8


def duplicate_order_records(records: DataFrame) -> DataFrame:
    """Orders exported more than once (grouped by order_seq text): records,
    files, exact repeats and the statuses they carried. Exact repeats are
    counted by grouping on the whole record first, so no task holds an
    order's records as a set."""
    cols = [*ORDER_COLUMNS, "source_file"]
    exact = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_order = exact.groupBy("order_seq").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count_distinct("source_file").alias("files"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return per_order.where(F.col("records") >= 2)


def _last_event() -> F.Column:
    return F.greatest(*[to_timestamp(c) for c in ("reg_date", "check_date", "refuse_date", "complete_date")])


def _with_lateness(records: DataFrame) -> DataFrame:
    file_date = export_date_of("source_file")
    last = _last_event()
    cutoff = F.timestamp_add("DAY", F.lit(-LATE_AFTER_DAYS), file_date.cast("timestamp_ntz"))
    return records.select(
        "*",
        file_date.alias("file_date"),
        last.alias("last_event"),
        F.coalesce(last < cutoff, F.lit(False)).alias("is_late"),
    )


def export_file_summary(records: DataFrame) -> DataFrame:
    """Per export file: records, orders, completed and unparsable records,
    placement time range and late records."""
    rows = _with_lateness(records).select(
        "source_file",
        "file_date",
        "order_seq",
        (F.col("status") == COMPLETE).alias("is_complete"),
        "is_late",
        to_timestamp("reg_date").alias("reg_ts"),
        F.when(F.col("status") == COMPLETE, F.col("contents")).alias("contents"),
    )
    rows = with_parsed_items(rows, "contents", "items").withColumn("no_items", F.size("items") == 0)
    return rows.groupBy("source_file").agg(
        F.first("file_date").alias("file_date"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("order_seq").alias("orders"),
        F.count_if("is_complete").alias("complete"),
        F.count_if(F.col("is_complete") & F.col("no_items")).alias("unparsable"),
        F.min("reg_ts").alias("min_reg_date"),
        F.max("reg_ts").alias("max_reg_date"),
        F.count_if("is_late").alias("late"),
    )


def late_order_records(records: DataFrame) -> DataFrame:
    """Records that reached a file more than a week after their last event,
    with how many days late they were."""
    return (
        _with_lateness(records)
        .where("is_late")
        .select(
            "order_seq",
            "source_file",
            "status",
            "last_event",
            F.datediff("file_date", F.to_date("last_event")).alias("days_late"),
        )
    )


def _is_marker_or_null(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == NULL_MARKER)


def _violation_rows(table: str, counts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one row of counts into (table, column, rule, violations)."""
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(col).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.col(alias).cast("bigint").alias("violations"),
                    )
                    for col, rule, alias in rules
                ]
            )
        ).alias("r")
    ).select("r.*")


# Source-table limits: not-null columns and maximum text lengths.
ORDER_NOT_NULL = ["order_seq", "hotel_seq", "room_seq", "customer_seq", "status"]
ORDER_MAX_LENGTH = {"status": 15, "room_name": 20}
HOTEL_NOT_NULL = ["hotel_seq", "hotel_name"]
HOTEL_MAX_LENGTH = {"hotel_name": 100}


def source_table_constraints(records: DataFrame, hotels: DataFrame) -> DataFrame:
    """Violations of the source tables' rules, one row per table, column and
    rule (zero counts included): not null, unique key, maximum length and
    castable type. One aggregate pass per table."""
    rules: list[tuple[str, str, str]] = []
    aggs = []
    for c in ORDER_NOT_NULL:
        aggs.append(F.count_if(_is_marker_or_null(c)).alias(f"nn_{c}"))
        rules.append((c, "not_null", f"nn_{c}"))
    aggs.append((F.count(F.lit(1)) - F.count_distinct("order_seq")).alias("uk_order_seq"))
    rules.append(("order_seq", "unique_key", "uk_order_seq"))
    for c, n in ORDER_MAX_LENGTH.items():
        aggs.append(F.count_if((F.col(c) != NULL_MARKER) & (F.char_length(c) > n)).alias(f"len_{c}"))
        rules.append((c, "max_length", f"len_{c}"))
    for c in INTEGER_COLUMNS + TIMESTAMP_COLUMNS:
        cast = to_int(c) if c in INTEGER_COLUMNS else to_timestamp(c)
        aggs.append(F.count_if(~_is_marker_or_null(c) & cast.isNull()).alias(f"cast_{c}"))
        rules.append((c, "castable", f"cast_{c}"))
    order_rows = _violation_rows("hotel_order", records.agg(*aggs), rules)

    h_rules: list[tuple[str, str, str]] = []
    h_aggs = []
    for c in HOTEL_NOT_NULL:
        cond = F.col(c).isNull() | (F.col(c).cast("string") == NULL_MARKER)
        h_aggs.append(F.count_if(cond).alias(f"nn_{c}"))
        h_rules.append((c, "not_null", f"nn_{c}"))
    h_aggs.append((F.count(F.lit(1)) - F.count_distinct("hotel_seq")).alias("uk_hotel_seq"))
    h_rules.append(("hotel_seq", "unique_key", "uk_hotel_seq"))
    for c, n in HOTEL_MAX_LENGTH.items():
        h_aggs.append(F.count_if((F.col(c) != NULL_MARKER) & (F.char_length(c) > n)).alias(f"len_{c}"))
        h_rules.append((c, "max_length", f"len_{c}"))
    hotel_rows = _violation_rows("hotel_list", hotels.agg(*h_aggs), h_rules)
    return order_rows.unionByName(hotel_rows)


def order_consistency_checks(current: DataFrame) -> DataFrame:
    """Current orders whose fields contradict each other, one row per order
    and broken rule. Row-local: no shuffle."""
    parsed = with_parsed_items(current.where(F.col("status") == COMPLETE), "contents", "_items")
    rest = current.where(~F.coalesce(F.col("status") == COMPLETE, F.lit(False))).withColumn(
        "_items", F.array().cast(ITEMS_SCHEMA)
    )
    current = parsed.unionByName(rest)
    items = F.col("_items")
    charged = F.aggregate(
        F.filter(items, lambda i: (i["count"] > 0) & i["resultPrice"].isNotNull()),
        F.lit(0).cast("bigint"),
        lambda acc, i: acc + i["resultPrice"].cast("bigint"),
    )
    price_mismatch = (
        (F.col("status") == COMPLETE)
        & F.col("order_price").isNotNull()
        & (F.size(items) > 0)
        & (F.col("order_price").cast("bigint") != charged)
    )
    parts = F.col("visit_adult_cnt") + F.col("visit_child_cnt") + F.col("visit_baby_cnt")
    rules = {
        "price_mismatch": price_mismatch,
        "party_mismatch": F.col("visitor_cnt") != parts,
        "no_visitors": F.col("visitor_cnt") == 0,
        "checkout_before_checkin": F.col("check_out") < F.col("check_in"),
        "completed_before_placed": F.col("complete_date") < F.col("reg_date"),
    }
    flags = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    )
    # Outer explode plus a filter: an inner explode's inferred filter would be
    # pushed below the contents parse and repeat it.
    return current.select("order_seq", F.explode_outer(flags).alias("rule")).where(F.col("rule").isNotNull())


def snapshot_profile(snapshots: DataFrame, by: str = "run_date") -> DataFrame:
    """Per snapshot and column: rows, nulls, exact number of different values,
    and the mean of number columns. Values are counted per column and value first,
    so that neither a long column nor a frequent value fills one task."""
    columns = [f for f in snapshots.schema.fields if f.name != by]
    number = lambda f: F.col(f.name).cast("double") if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")
    cells = F.array(*(
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"), number(f).alias("number"))
        for f in columns
    ))
    values = (
        snapshots.select(by, F.explode(cells).alias("c")).select(by, "c.*").groupBy(by, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("number").alias("total"))
    )
    return values.groupBy(by, "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.try_divide(F.sum("total"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean"),
    )
