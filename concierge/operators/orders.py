"""The weekly order job, stage by stage: export records in, one typed row per
paid item of each completed order out.

Each stage is a plain ``DataFrame -> DataFrame`` function so that callers can
chain them with ``DataFrame.transform`` and test each one alone. The order of
the stages matters: the median that fills ``complete_period`` is taken over
item rows after the status filter and before the paid filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from concierge.functions.casts import null_marker_to_null, to_int, to_timestamp
from concierge.functions.contents import avg_spending_per_visitor, stay_period, with_parsed_items
from concierge.operators.rows import where_computed
from concierge.schemas import (
    INTEGER_COLUMNS,
    ITEM_OUTPUT,
    ORDER_ITEM_FEATURE_COLUMNS,
    TIMESTAMP_COLUMNS,
    UNUSED_COLUMNS,
)

COMPLETE = "COMPLETE"


def from_csv_files(records: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Records whose export file name ends in '.csv' (case-sensitive)."""
    return records.where(F.col(file_col).endswith(".csv"))


def filter_status(df: DataFrame, status: str = COMPLETE) -> DataFrame:
    """Exact, case-sensitive status match; null status is dropped."""
    return df.where(F.col("status") == F.lit(status))


def drop_unused_columns(df: DataFrame, cols: list[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop columns the job does not use; absent ones are ignored."""
    return df.drop(*cols)


def cast_order_columns(df: DataFrame) -> DataFrame:
    """Integer and timestamp columns from export text to typed values (null
    marker, invalid text and out-of-range numbers become null). Other text
    columns pass through unchanged; columns not present are skipped."""
    out = []
    for c in df.columns:
        if c in INTEGER_COLUMNS:
            out.append(to_int(c).alias(c))
        elif c in TIMESTAMP_COLUMNS:
            out.append(to_timestamp(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def cast_integers(df: DataFrame, cols: list[str] = ("order_seq", "order_price")) -> DataFrame:
    """Number text to int for ``cols`` (fractions truncate; bad text null)."""
    return df.withColumns({c: to_int(c) for c in cols if c in df.columns})


def cast_timestamps(df: DataFrame, cols: list[str] = tuple(TIMESTAMP_COLUMNS)) -> DataFrame:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz for ``cols``; the null
    marker and bad text become null."""
    return df.withColumns({c: to_timestamp(c) for c in cols if c in df.columns})


def union_order_files(frames: list[DataFrame]) -> DataFrame:
    """All records of several exports, duplicates kept, matched by column
    name. (One scan over a folder, as ``read_orders_csv`` does, is cheaper.)"""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cast_all_order_columns(df: DataFrame) -> DataFrame:
    """Like ``cast_order_columns``, and text columns also map the null marker
    to null."""
    out = []
    for c in df.columns:
        if c in INTEGER_COLUMNS:
            out.append(to_int(c).alias(c))
        elif c in TIMESTAMP_COLUMNS:
            out.append(to_timestamp(c).alias(c))
        elif c == "source_file":
            out.append(F.col(c))
        else:
            out.append(null_marker_to_null(c).alias(c))
    return df.select(*out)


def with_items(df: DataFrame, lenient: bool = False, col: str = "contents") -> DataFrame:
    """Replace the contents cell with its parsed item array (empty when
    nothing parses). ``lenient`` parses the raw text first and repairs it only
    when that fails."""
    return with_parsed_items(df, col, col, lenient)


def explode_items(df: DataFrame, col: str = "contents") -> DataFrame:
    """One row per item; orders with no item vanish.

    Written as an outer explode plus a null filter: the filter Spark infers
    for an inner explode would be pushed below the parse and repeat it."""
    return df.withColumn(col, F.explode_outer(col)).where(F.col(col).isNotNull())


def flatten_items(df: DataFrame, col: str = "contents") -> DataFrame:
    """Lift the item fields to snake-case columns and drop the struct (and
    with it orderType)."""
    keep = [F.col(c) for c in df.columns if c != col]
    items = [F.col(col)[k].alias(name) for k, name in ITEM_OUTPUT]
    return df.select(*keep, *items)


def fill_constants(df: DataFrame, values: dict | None = None) -> DataFrame:
    """Null free_count becomes 0; other nulls stay."""
    return df.fillna(values or {"free_count": 0})


def lower_median(df: DataFrame, col: str) -> Column:
    """Exact lower median of the non-null values of ``col`` (the smallest value
    with at least half of the values at or below it), as a scalar subquery
    column: no join, and it stays in the plan so the job remains lazy."""
    agg = df.select(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)"))
    return agg.scalar()


def approx_median(df: DataFrame, col: str, relative_error: float = 0.01) -> Column:
    """Median from Spark's quantile sketch, within ``relative_error`` in rank."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.select(F.percentile_approx(col, 0.5, accuracy)).scalar()


def impute_median(df: DataFrame, col: str = "complete_period", relative_error: float = 0.0,
                  median: Column | None = None) -> DataFrame:
    """Replace nulls of ``col`` with its median (exact lower median by
    default, or a known one); the column becomes double. With no non-null value,
    nulls stay."""
    if median is None:
        median = lower_median(df, col) if relative_error == 0 else approx_median(df, col, relative_error)
    return df.withColumn(col, F.coalesce(F.col(col).cast("double"), median.cast("double")))


def derive_stay_and_spend(df: DataFrame) -> DataFrame:
    """Add stay_period (calendar days) and avg_spending_per_visitor (float)."""
    return df.select(
        "*",
        stay_period(F.col("check_out"), F.col("check_in")).alias("stay_period"),
        avg_spending_per_visitor(F.col("order_price"), F.col("visitor_cnt")).alias(
            "avg_spending_per_visitor"
        ),
    )


def filter_paid_items(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null item_count whose order price is above zero
    (free items of a paid order stay, as do zero counts)."""
    return df.where(F.col("item_count").isNotNull() & (F.col("order_price") > 0))


def completed_items(records: DataFrame, lenient: bool = False) -> DataFrame:
    """Item rows of completed records, typed, with free_count filled: the
    stages before the median."""
    return (
        records.transform(filter_status)
        .transform(drop_unused_columns)
        .transform(cast_order_columns)
        .transform(lambda d: with_items(d, lenient))
        .transform(explode_items)
        .transform(flatten_items)
        .transform(fill_constants)
    )


def order_item_features(records: DataFrame, lenient: bool = False, relative_error: float = 0.0) -> DataFrame:
    """The weekly job: completed records -> typed item rows with the median
    filled in, stay length and spend per visitor, paid items only.

    ``records`` holds the export's text cells. Repeated records all count."""
    items = completed_items(records.drop("source_file"), lenient)
    return (
        items.transform(lambda d: impute_median(d, "complete_period", relative_error))
        .transform(derive_stay_and_spend)
        .transform(filter_paid_items)
        .select(*ORDER_ITEM_FEATURE_COLUMNS)
    )


def stage_counts(records: DataFrame) -> DataFrame:
    """Row counts of one weekly run, in one pass: loaded, complete,
    unparsable (complete records with no item), exploded item rows, output
    rows and distinct output orders."""
    base = records.select(
        (F.col("status") == COMPLETE).alias("is_complete"),
        to_int("order_seq").alias("order_seq"),
        to_int("order_price").alias("order_price"),
        F.when(F.col("status") == COMPLETE, F.col("contents")).alias("contents"),
    )
    typed = with_parsed_items(base, "contents", "items")
    paid_lines = F.size(F.filter("items", lambda i: i["count"].isNotNull()))
    counted = typed.select(
        "is_complete",
        "order_seq",
        F.when(F.col("is_complete"), F.size("items")).otherwise(0).alias("n_items"),
        F.when(F.col("is_complete") & (F.col("order_price") > 0), paid_lines).otherwise(0).alias("n_out"),
    )
    return counted.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if("is_complete").alias("complete"),
        F.count_if(F.col("is_complete") & (F.col("n_items") == 0)).alias("unparsable"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("exploded"),
        F.coalesce(F.sum("n_out"), F.lit(0)).cast("bigint").alias("output"),
        F.count_distinct(F.when(F.col("n_out") > 0, F.col("order_seq"))).alias("output_orders"),
    )


def preview_contents(records: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` parsed item arrays of completed records, by order_seq
    (a top-n report; Spark plans it as a per-partition top-n, no full sort)."""
    done = records.transform(filter_status).select(to_int("order_seq").alias("order_seq"), "contents")
    first = done.where(F.col("order_seq").isNotNull()).orderBy("order_seq").limit(n)
    # Parse only the n rows shown.
    return with_parsed_items(first, "contents", "items").select("order_seq", "items")


def malformed_contents(records: DataFrame) -> DataFrame:
    """Completed records whose contents yields no item, with the reason."""
    done = records.transform(filter_status).select(to_int("order_seq").alias("order_seq"), "source_file", "contents")
    checked = with_parsed_items(done, "contents", "_items", problem="reason").select(
        "order_seq", "source_file", "reason", "contents"
    )
    return where_computed(checked, F.col("reason").isNotNull())


def complete_period_median(records: DataFrame) -> DataFrame:
    """Exact lower median of complete_period over completed item rows, with
    the counts of rows with and without a value."""
    items = completed_items(records.drop("source_file"))
    return items.agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY complete_period)")
        .cast("double")
        .alias("median_complete_period"),
        F.count("complete_period").alias("non_null"),
        F.count_if(F.col("complete_period").isNull()).alias("nulls"),
    )


def approx_complete_period_median(records: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Median of complete_period from Spark's quantile sketch (one pass,
    bounded memory), within ``relative_error`` in rank; exact count."""
    items = completed_items(records.drop("source_file"))
    accuracy = max(1, int(round(1.0 / relative_error)))
    return items.agg(
        F.percentile_approx("complete_period", 0.5, accuracy).cast("double").alias("median_complete_period"),
        F.count("complete_period").alias("non_null"),
    )
