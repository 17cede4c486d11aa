"""Room-service analytics over the current-orders table (``current``) and its
item lines (``lines``).

Every aggregate is written so that Spark can combine partially before the
shuffle. Where a measure is per order but the input is per line (an order's
price repeats on each of its lines), lines are first reduced to one row per
order, keyed by order, so a hot hotel is spread over many orders instead of
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from concierge.functions.text import normalised_name
from concierge.operators.orders import COMPLETE
from concierge.operators.sessions import assign_sessions


def _sum0(c: Column | str) -> Column:
    """Sum where nulls add nothing and a sum over only nulls is 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("bigint")), F.lit(0)).cast("bigint")


def lower_percentile(col: str, p: float) -> Column:
    """Smallest value with at least share ``p`` of the non-null values at or
    below it (exact; memory grows with the number of distinct values)."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")


def _minutes_between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(SECOND, `{start}`, `{end}`)") / F.lit(60.0)


def item_name_variants(lines: DataFrame) -> DataFrame:
    """Per menu item: lines, the distinct spellings sold under it, and the
    most frequent normalised name (NFC, white space collapsed, case kept)."""
    by_name = (
        lines.where(F.col("item_seq").isNotNull())
        .groupBy("item_seq", "item_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    normalised = by_name.withColumn("norm", normalised_name(F.col("item_name")))
    best = (
        normalised.where(F.col("norm").isNotNull())
        .groupBy("item_seq", "norm")
        .agg(F.sum("n").alias("n"))
        .groupBy("item_seq")
        .agg(F.min_by("norm", F.struct((-F.col("n")).alias("k"), F.col("norm"))).alias("canonical_name"))
    )
    per_item = by_name.groupBy("item_seq").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.array_sort(F.collect_set("item_name")).alias("names"),
    )
    return per_item.join(best, "item_seq", "left").select(
        "item_seq", "lines", F.size("names").cast("bigint").alias("variants"), "names", "canonical_name"
    )


def item_price_history(lines: DataFrame) -> DataFrame:
    """Validity periods of each item's unit price: a new period at the first
    line and wherever the price differs from the previous line's.

    Lines are ordered within (item, day) buckets first, where runs of equal
    price are collapsed; a second window then stitches runs across days.
    That window sees one row per run, not per line, so a best-selling item
    never lands in one task with all of its lines."""
    valid = lines.where(
        F.col("item_seq").isNotNull() & F.col("price").isNotNull() & F.col("reg_date").isNotNull()
    ).select("item_seq", "price", "reg_date", "order_seq", "line_no", F.to_date("reg_date").alias("day"))
    w = Window.partitionBy("item_seq", "day").orderBy("reg_date", "order_seq", "line_no")
    flagged = valid.withColumn(
        "starts", F.coalesce(F.lag("price").over(w) != F.col("price"), F.lit(True)).cast("int")
    ).withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = flagged.groupBy("item_seq", "day", "run").agg(
        F.min("reg_date").alias("valid_from"),
        F.first("price").alias("price"),
        F.count(F.lit(1)).alias("lines"),
    )
    wr = Window.partitionBy("item_seq").orderBy("day", "run")
    stitched = runs.withColumn(
        "starts", F.coalesce(F.lag("price").over(wr) != F.col("price"), F.lit(True)).cast("int")
    ).withColumn("period_no", F.sum("starts").over(wr.rowsBetween(Window.unboundedPreceding, 0)))
    periods = stitched.groupBy("item_seq", "period_no").agg(
        F.min("valid_from").alias("valid_from"),
        F.first("price").alias("price"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    wp = Window.partitionBy("item_seq").orderBy("period_no")
    return periods.select(
        "item_seq",
        F.col("period_no").cast("int").alias("period_no"),
        "valid_from",
        "price",
        F.lead("valid_from").over(wp).alias("valid_to"),
        "lines",
    )


def _per_order(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Lines reduced to one row per order (with its grouping keys)."""
    return lines.groupBy(*keys, "order_seq").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("item_count").alias("items"),
        _sum0("result_price").alias("line_revenue"),
        F.max("order_price").alias("order_price"),
    )


def hotel_weekly_revenue(lines: DataFrame) -> DataFrame:
    """Per hotel and ISO week (Monday start): orders, lines, items, line
    revenue, and order revenue counting each order's price once."""
    dated = lines.where(F.col("reg_date").isNotNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "reg_date"))
    )
    per_order = _per_order(dated, ["hotel_seq", "week_start"])
    return per_order.groupBy("hotel_seq", "week_start").agg(
        F.count(F.lit(1)).alias("orders"),
        _sum0("lines").alias("lines"),
        _sum0("items").alias("items"),
        _sum0("line_revenue").alias("line_revenue"),
        _sum0("order_price").alias("order_revenue"),
    )


def item_sales_by_hotel(lines: DataFrame) -> DataFrame:
    """Per hotel and menu item: orders, quantity, free quantity, revenue and
    first and last sale."""
    return (
        lines.where(F.col("item_seq").isNotNull())
        .groupBy("hotel_seq", "item_seq")
        .agg(
            F.count_distinct("order_seq").alias("orders"),
            _sum0("item_count").alias("quantity"),
            _sum0("free_count").alias("free_quantity"),
            _sum0("result_price").alias("revenue"),
            F.min("reg_date").alias("first_sold"),
            F.max("reg_date").alias("last_sold"),
        )
    )


def top_items_per_hotel(item_sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling items of each hotel by quantity (ties: higher
    revenue, then smaller item_seq). A top-n report over one row per hotel
    and item."""
    w = Window.partitionBy("hotel_seq").orderBy(
        F.desc("quantity"), F.desc("revenue"), F.asc("item_seq")
    )
    return (
        item_sales.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("hotel_seq", "rank", "item_seq", "quantity", "revenue")
    )


def department_service_times(lines: DataFrame) -> DataFrame:
    """Per department: lines, mean waiting, delay and completion minutes,
    completion percentiles and the share of delayed lines."""
    return (
        lines.where(F.col("department_seq").isNotNull())
        .groupBy("department_seq")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("waiting_period").alias("avg_waiting"),
            F.avg("delay_period").alias("avg_delay"),
            F.avg("complete_period").alias("avg_complete"),
            lower_percentile("complete_period", 0.5).cast("int").alias("p50_complete"),
            lower_percentile("complete_period", 0.9).cast("int").alias("p90_complete"),
            F.try_divide(
                F.count_if(F.col("delay_period") > 0).cast("double"),
                F.when(F.count("delay_period") > 0, F.count("delay_period")),
            ).alias("delayed_share"),
        )
    )


def order_status_funnel(current: DataFrame) -> DataFrame:
    """Per hotel: how current orders end, and the completion rate."""
    status = F.col("status")
    known = ["COMPLETE", "REFUSE", "CANCEL", "WAIT", "CHECK"]
    return current.groupBy("hotel_seq").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == "COMPLETE").alias("complete"),
        F.count_if(status == "REFUSE").alias("refused"),
        F.count_if(status == "CANCEL").alias("cancelled"),
        F.count_if(status == "WAIT").alias("waiting"),
        F.count_if(status == "CHECK").alias("checked"),
        F.count_if(~F.coalesce(status.isin(known), F.lit(False))).alias("other"),
    ).withColumn("completion_rate", F.col("complete") / F.col("orders"))


def completion_latency_percentiles(current: DataFrame) -> DataFrame:
    """Per hotel: minutes from placement to delivery of completed orders,
    lower percentiles 50/90/99 and maximum."""
    done = current.where(
        (F.col("status") == COMPLETE)
        & F.col("reg_date").isNotNull()
        & F.col("complete_date").isNotNull()
        & (F.col("complete_date") >= F.col("reg_date"))
    ).select("hotel_seq", _minutes_between("reg_date", "complete_date").alias("minutes"))
    return done.groupBy("hotel_seq").agg(
        F.count(F.lit(1)).alias("orders"),
        lower_percentile("minutes", 0.5).alias("p50"),
        lower_percentile("minutes", 0.9).alias("p90"),
        lower_percentile("minutes", 0.99).alias("p99"),
        F.max("minutes").alias("max_minutes"),
    )


def coupon_usage(lines: DataFrame) -> DataFrame:
    """Per coupon: orders, lines, hotels, and gross, charged and discounted
    amounts over lines with both price and count."""
    priced = F.col("price").isNotNull() & F.col("item_count").isNotNull()
    gross = F.when(priced, F.col("price").cast("bigint") * F.col("item_count").cast("bigint"))
    charged = F.when(priced, F.col("result_price"))
    return (
        lines.where(F.col("coupon_seq").isNotNull())
        .groupBy("coupon_seq")
        .agg(
            F.count_distinct("order_seq").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("hotel_seq").alias("hotels"),
            _sum0(gross).alias("gross"),
            _sum0(charged).alias("charged"),
        )
        .withColumn("discount", F.col("gross") - F.col("charged"))
    )


def stay_length_distribution(current: DataFrame) -> DataFrame:
    """Per hotel and number of nights: stays with completed orders, and
    their orders. A stay's latest check_out counts."""
    done = current.where(
        (F.col("status") == COMPLETE) & F.col("check_in").isNotNull() & F.col("check_out").isNotNull()
    )
    stays = done.groupBy("customer_seq", "room_seq", "check_in").agg(
        F.max("hotel_seq").alias("hotel_seq"),
        F.max("check_out").alias("check_out"),
        F.count(F.lit(1)).alias("orders"),
    )
    nights = F.datediff(F.to_date("check_out"), F.to_date("check_in")).alias("nights")
    return stays.groupBy("hotel_seq", nights).agg(
        F.count(F.lit(1)).alias("stays"), _sum0("orders").alias("orders")
    )


def spend_per_visitor_by_party(current: DataFrame) -> DataFrame:
    """Per party make-up (adults, children, babies) of completed, paid
    orders: orders, total price and mean spend per visitor."""
    ok = current.where(
        (F.col("status") == COMPLETE)
        & (F.col("order_price") > 0)
        & (F.col("visitor_cnt") > 0)
        & F.col("visit_adult_cnt").isNotNull()
        & F.col("visit_child_cnt").isNotNull()
        & F.col("visit_baby_cnt").isNotNull()
    )
    return ok.groupBy(
        F.col("visit_adult_cnt").alias("adults"),
        F.col("visit_child_cnt").alias("children"),
        F.col("visit_baby_cnt").alias("babies"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        _sum0("order_price").alias("total_price"),
        F.avg(F.col("order_price") / F.col("visitor_cnt")).alias("avg_spend_per_visitor"),
    )


def hourly_order_profile(current: DataFrame) -> DataFrame:
    """Orders by hotel, ISO weekday (1 Monday) and hour of placement."""
    placed = current.where(F.col("reg_date").isNotNull())
    return placed.groupBy(
        "hotel_seq",
        (F.weekday("reg_date") + 1).alias("day_of_week"),
        F.hour("reg_date").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == COMPLETE).alias("completed"),
    )


def room_floor_demand(lines: DataFrame) -> DataFrame:
    """Per hotel, building and floor: orders, rooms ordering and revenue."""
    return lines.groupBy("hotel_seq", "room_building_seq", "room_floor_seq").agg(
        F.count_distinct("order_seq").alias("orders"),
        F.count_distinct("room_seq").alias("rooms"),
        _sum0("result_price").alias("revenue"),
    )


def customer_order_summary(lines: DataFrame) -> DataFrame:
    """Per guest: orders, hotels, stays, spend, first and last order and the
    favourite item by summed quantity (ties: smaller item_seq)."""
    stay = F.when(F.col("check_in").isNotNull(), F.struct("hotel_seq", "room_seq", "check_in"))
    per_guest = lines.groupBy("customer_seq").agg(
        F.count_distinct("order_seq").alias("orders"),
        F.count_distinct("hotel_seq").alias("hotels"),
        F.count_distinct(stay).alias("stays"),
        _sum0("result_price").alias("spend"),
        F.min("reg_date").alias("first_order"),
        F.max("reg_date").alias("last_order"),
    )
    favourite = (
        lines.where(F.col("item_seq").isNotNull())
        .groupBy("customer_seq", "item_seq")
        .agg(_sum0("item_count").alias("qty"))
        .groupBy("customer_seq")
        .agg(F.min_by("item_seq", F.struct((-F.col("qty")).alias("k"), F.col("item_seq"))).alias("favourite_item"))
    )
    # Unreadable guest keys form a group of their own, with its favourite.
    favourite = favourite.withColumnRenamed("customer_seq", "_guest")
    return per_guest.join(favourite, F.col("customer_seq").eqNullSafe(F.col("_guest")), "left").drop("_guest")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def repeat_guest_cohorts(current: DataFrame) -> DataFrame:
    """Monthly cohorts of guests by the month of their first completed
    order, and how many order again in each later month."""
    months = (
        current.where((F.col("status") == COMPLETE) & F.col("reg_date").isNotNull())
        .select("customer_seq", F.trunc(F.to_date("reg_date"), "month").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("customer_seq")
    active = months.withColumn("cohort_month", F.min("month").over(w)).select(
        "cohort_month", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).alias("month_offset")
    )
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("guests"))
    sizes = counts.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("guests").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        "guests",
        "cohort_size",
        (F.col("guests") / F.col("cohort_size")).alias("retention"),
    )


def item_pairs_together(lines: DataFrame) -> DataFrame:
    """Pairs of items bought in the same order: orders holding both, the
    baskets holding each, confidence and lift.

    Each basket (an order's distinct items, bounded by the order's size) is
    built once; its pairs are generated inside the row, counted with a
    map-side combine, and joined to per-item counts. No self-join."""
    baskets = (
        lines.where(F.col("item_seq").isNotNull())
        .groupBy("order_seq")
        .agg(F.array_sort(F.collect_set("item_seq")).alias("items"))
    )
    n_orders = baskets.select(F.count(F.lit(1))).scalar()
    singles = baskets.select(F.explode("items").alias("item_seq")).groupBy("item_seq").agg(
        F.count(F.lit(1)).alias("n")
    )
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "items",
                    lambda a, i: F.transform(
                        F.slice("items", i + 2, F.greatest(F.size("items") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("item_a"), b.alias("item_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.item_a", "p.item_b")
    both = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both"))
    sa = singles.select(F.col("item_seq").alias("item_a"), F.col("n").alias("orders_a"))
    sb = singles.select(F.col("item_seq").alias("item_b"), F.col("n").alias("orders_b"))
    return (
        both.join(sa, "item_a")
        .join(sb, "item_b")
        .select(
            "item_a", "item_b", "orders_both", "orders_a", "orders_b",
            (F.col("orders_both") / F.col("orders_a")).alias("confidence"),
            (F.col("orders_both").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Per hotel and number of lines: completed orders and mean item count."""
    per_order = _per_order(lines, ["hotel_seq"])
    return per_order.groupBy("hotel_seq", "lines").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("items").alias("avg_items")
    ).select("hotel_seq", F.col("lines").cast("bigint").alias("lines"), "orders", "avg_items")


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue by hotel and department, with hotel subtotals and a grand
    total; ``level`` (2, 1, 0) tells subtotals from null keys in the data."""
    agg = lines.rollup("hotel_seq", "department_seq").agg(
        _sum0("result_price").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_seq").alias("orders"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "hotel_seq", "department_seq", "revenue", "lines", "orders")


def running_hotel_revenue(lines: DataFrame) -> DataFrame:
    """Daily revenue per hotel with its running total and trailing seven-day
    sum (the day and the six before it). The window runs over one row per
    hotel and day."""
    daily = (
        lines.where(F.col("reg_date").isNotNull())
        .groupBy("hotel_seq", F.to_date("reg_date").alias("day"))
        .agg(_sum0("result_price").alias("day_revenue"))
        .withColumn("day_no", F.datediff("day", F.lit("1970-01-01").cast("date")))
    )
    w = Window.partitionBy("hotel_seq").orderBy("day_no")
    return daily.select(
        "hotel_seq",
        "day",
        "day_revenue",
        F.sum("day_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_revenue"),
        F.sum("day_revenue").over(w.rangeBetween(-6, 0)).cast("bigint").alias("rolling_7d"),
    )


def stay_order_sessions(current: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Per room, orders grouped into bursts: a new session starts after more
    than ``gap_minutes`` without orders (sessions are found per room and day,
    then joined across midnight; see ``operators.sessions``)."""
    placed = current.where(F.col("reg_date").isNotNull())
    sessions = assign_sessions(placed, "room_seq", "reg_date", ["order_seq"], gap_minutes * 60)
    return sessions.groupBy("room_seq", "session_no").agg(
        F.min("reg_date").alias("session_start"),
        F.max("reg_date").alias("session_end"),
        F.count(F.lit(1)).alias("orders"),
        F.min_by("order_seq", F.struct("reg_date", "order_seq")).alias("first_order_seq"),
        F.count_if(F.col("status") == COMPLETE).alias("completed"),
    ).drop("session_no")


def menu_catalogue(lines: DataFrame) -> DataFrame:
    """Per hotel and menu item: lines sold, the most frequent normalised
    name (ties: smallest by code point), the unit price of the latest priced
    line and the last sale."""
    sold = lines.where(F.col("item_seq").isNotNull())
    names = (
        sold.where(F.col("item_name").isNotNull())
        .groupBy("hotel_seq", "item_seq", "item_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", normalised_name(F.col("item_name")))
        .groupBy("hotel_seq", "item_seq", "norm")
        .agg(F.sum("n").alias("n"))
        .groupBy("hotel_seq", "item_seq")
        .agg(F.min_by("norm", F.struct((-F.col("n")).alias("k"), F.col("norm"))).alias("canonical_name"))
    )
    latest = F.when(F.col("price").isNotNull(), F.struct("reg_date", "order_seq", "line_no"))
    stats = sold.groupBy("hotel_seq", "item_seq").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max_by("price", latest).alias("last_price"),
        F.max("reg_date").alias("last_sold"),
    )
    names = names.withColumnsRenamed({"hotel_seq": "_hotel", "item_seq": "_item"})
    same = F.col("hotel_seq").eqNullSafe(F.col("_hotel")) & F.col("item_seq").eqNullSafe(F.col("_item"))
    return stats.join(names, same, "left").select(
        "hotel_seq", "item_seq", "lines", "canonical_name", "last_price", "last_sold"
    )


def feature_lookup_coverage(answers: DataFrame) -> DataFrame:
    """Per day of lookup: lookups, those answered with features, the
    answered share, and the lower median and maximum age in minutes of the
    features served (lookup time minus feature time)."""
    per_lookup = answers.groupBy("lookup_id").agg(
        F.first("event_timestamp").alias("event_timestamp"), F.max("feature_time").alias("feature_time")
    )
    aged = per_lookup.select(
        F.to_date("event_timestamp").alias("day"),
        F.col("feature_time").isNotNull().alias("answered"),
        _minutes_between("feature_time", "event_timestamp").alias("age_minutes"),
    )
    return aged.groupBy("day").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_if("answered").alias("answered"),
        (F.count_if("answered") / F.count(F.lit(1))).alias("answered_share"),
        lower_percentile("age_minutes", 0.5).alias("median_age_minutes"),
        F.max("age_minutes").alias("max_age_minutes"),
    )
