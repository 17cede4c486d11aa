"""Gap-based sessions per key, without sorting a key's whole history in one
task.

Rows are first split into sessions within (key, day) buckets; one window
over the resulting partial sessions (a few rows per key and day) then joins
partial sessions across bucket edges when the gap between them is small. The
final session number is joined back to the rows, so any aggregate of a
session, distinct counts included, is exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _gap_seconds(prev: Column, cur: Column) -> Column:
    return F.timestamp_diff("SECOND", prev, cur)


def assign_sessions(df: DataFrame, key: str, ts: str, order_cols: list[str], gap_seconds: int,
                    new_if_equal: bool = False, out: str = "session_no") -> DataFrame:
    """Adds ``out``, the session number of each row within its key: a row
    starts a new session when it comes more than ``gap_seconds`` after the
    previous row (at least ``gap_seconds`` if ``new_if_equal``). Rows are
    ordered by ``ts`` then ``order_cols``; rows with a null ``ts`` are
    dropped. A null key forms its own group."""

    def breaks(gap: Column) -> Column:
        return gap >= gap_seconds if new_if_equal else gap > gap_seconds

    rows = df.where(F.col(ts).isNotNull()).withColumn("_day", F.to_date(ts))
    w = Window.partitionBy(key, "_day").orderBy(ts, *order_cols)
    prev = F.lag(ts).over(w)
    rows = rows.withColumn(
        "_starts", F.when(prev.isNull() | breaks(_gap_seconds(prev, F.col(ts))), 1).otherwise(0)
    ).withColumn("_part", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy(key, "_day", "_part").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w2 = Window.partitionBy(key).orderBy("_first", "_day", "_part")
    prev_last = F.lag("_last").over(w2)
    parts = parts.withColumn(
        "_starts2", F.when(prev_last.isNull() | breaks(_gap_seconds(prev_last, F.col("_first"))), 1).otherwise(0)
    ).withColumn(out, F.sum("_starts2").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    ids = parts.select(F.col(key).alias("_key"), F.col("_day").alias("_d"), F.col("_part").alias("_p"), out)
    cond = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_d")) & (F.col("_part") == F.col("_p"))
    return rows.join(ids, cond).drop("_day", "_part", "_starts", "_key", "_d", "_p")


def room_sessions(lines: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Sessions per room: a line at least ``gap_seconds`` after the previous
    one starts a new session; a session ends ``gap_seconds`` after its last
    line. The batch counterpart of the session stream."""
    numbered = assign_sessions(lines, "room_seq", "reg_date", [], gap_seconds, new_if_equal=True)
    return numbered.groupBy("room_seq", "session_no").agg(
        F.min("reg_date").alias("session_start"),
        F.timestamp_add("SECOND", F.lit(gap_seconds), F.max("reg_date")).alias("session_end"),
        F.count_distinct("order_seq").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    ).drop("session_no")


def session_parts(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """What ``lines`` alone show of each room's sessions, day by day: room_seq,
    the first and last reg_date, the orders (as an array) and lines."""
    times = lines.where(F.col("reg_date").isNotNull()).groupBy("room_seq", "reg_date").agg(
        F.collect_set("order_seq").alias("orders"), F.count(F.lit(1)).alias("lines")
    )
    parts = times.select("room_seq", F.to_date("reg_date").alias("day"), F.col("reg_date").alias("first"), F.col("reg_date").alias("last"), "orders", "lines")
    return joined_parts(parts, ["room_seq", "day"], gap_seconds).drop("day")


def joined_parts(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Parts of sessions with the same ``keys``, joined where less than
    ``gap_seconds`` lie between them. Parts may overlap."""
    by_time = Window.partitionBy(*keys).orderBy("first", "last")
    until = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(_gap_seconds(until, F.col("first")) < gap_seconds, 0).otherwise(1)
    numbered = parts.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.array_distinct(F.flatten(F.collect_list("orders"))).alias("orders"), F.sum("lines").alias("lines"),
    ).drop("_session")
