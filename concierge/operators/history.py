"""Every known version of each order, with the dates it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from concierge.functions.casts import export_date_of
from concierge.operators.current import typed_records
from concierge.operators.orders import COMPLETE
from concierge.schemas import ORDER_COLUMNS

_STATE = [c for c in ORDER_COLUMNS if c != "order_seq"]
VERSION_COLUMNS = ["order_seq", "valid_from", "valid_to", *_STATE]


def order_states(records: DataFrame) -> DataFrame:
    """What each export date says of an order: typed columns and ``file_date``."""
    return _one_per_date(typed_records(records).withColumn("file_date", export_date_of("source_file")))


def _one_per_date(states: DataFrame) -> DataFrame:
    """The state with the latest event wins a date, then the greatest contents,
    status and other columns, as in the current-orders table."""
    last_event = F.greatest("complete_date", "refuse_date", "check_date").alias("last_event")
    best = F.max(F.struct(last_event, "contents", "status", *[c for c in _STATE if c not in ("contents", "status")]))
    rows = states.groupBy("order_seq", "file_date").agg(best.alias("r"))
    return rows.select("order_seq", "file_date", *[F.col("r")[c].alias(c) for c in _STATE])


def order_versions(states: DataFrame) -> DataFrame:
    """States that follow each other unchanged, as one version each. ``seen``
    keeps the dates that showed it: a late file may still split a version."""
    by_date = Window.partitionBy("order_seq").orderBy("file_date")
    state = F.struct(*_STATE)
    starts = (~F.lag(state).over(by_date).eqNullSafe(state)).cast("int")
    numbered = states.withColumn("starts", starts).withColumn("version", F.sum("starts").over(by_date))
    versions = numbered.groupBy("order_seq", "version").agg(
        F.min(F.struct("file_date")).alias("first"), F.collect_list(F.struct("file_date")).alias("seen"), F.any_value(state).alias("r")
    )
    following = F.lead("first.file_date").over(Window.partitionBy("order_seq").orderBy("version"))
    return versions.select(
        "order_seq", F.col("first.file_date").alias("valid_from"), following.alias("valid_to"),
        *[F.col("r")[c].alias(c) for c in _STATE], "seen",
    )


def merge_versions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Versions of the stored orders once ``records`` are known too."""
    known = stored.select("order_seq", F.inline("seen"), *_STATE)
    return order_versions(_one_per_date(known.unionByName(order_states(records))))


def revenue_restatements(versions: DataFrame) -> DataFrame:
    """How each hotel's weekly revenue changed after it was first reported: one
    row per hotel, week and file date that changed its completed orders or their
    summed price. Each version adds its order on the date it begins and takes it
    back on the date it ends, so a date's change needs no earlier rows; totals run
    over one row per hotel, week and date."""
    counted = versions.where((F.col("status") == COMPLETE) & F.col("reg_date").isNotNull() & F.col("valid_from").isNotNull())
    price = F.coalesce(F.col("order_price").cast("long"), F.lit(0))
    moves = F.array(*(
        F.struct(F.col(day).alias("reported_on"), F.lit(sign).alias("orders_change"), (price * sign).alias("revenue_change"))
        for day, sign in (("valid_from", 1), ("valid_to", -1))
    ))
    week = F.to_date(F.date_trunc("week", "reg_date")).alias("week_start")
    place = ["hotel_seq", "week_start"]
    changes = (
        counted.select("hotel_seq", week, F.explode(moves).alias("m")).select(*place, "m.*").where("reported_on is not null")
        .groupBy(*place, "reported_on").agg(F.sum("orders_change").alias("orders_change"), F.sum("revenue_change").alias("revenue_change"))
        .where("orders_change != 0 or revenue_change != 0")
    )
    so_far = Window.partitionBy(*place).orderBy("reported_on").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        *place, "reported_on", F.sum("orders_change").over(so_far).alias("orders"),
        F.sum("revenue_change").over(so_far).alias("revenue"), "revenue_change",
    )
