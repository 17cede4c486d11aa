"""Room-service suggestions from past orders: implicit-feedback matrix
factorisation (MLlib ALS) over how much of each item each guest ordered."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window, functions as F

from concierge.functions.casts import epoch_micros, micros_of_day
from concierge.operators.quantiles import exact_quantile
from concierge.workspace import checkpointed

GUEST = ["hotel_seq", "customer_seq"]
#: Orders of a hotel whose menus one task lays out at a time.
BLOCK = 1000
#: Guests of a hotel whose menus one task scores at a time.
GUESTS = 2000
TRAINING_COLUMNS = {
    "order_seq": "int", "item_seq": "int", "hotel_seq": "int", "customer_seq": "int", "reg_date": "timestamp_ntz", "ordered": "boolean",
    "hotel_orders": "long", "item_orders": "long", "guest_item_orders": "long", "guest_orders": "long",
}


def guest_item_strength(lines: DataFrame) -> DataFrame:
    """Per guest and item, the quantity ordered (a line without a count
    counts once): the implicit preference signal."""
    return (
        lines.where(F.col("customer_seq").isNotNull() & F.col("item_seq").isNotNull())
        .groupBy("customer_seq", "item_seq")
        .agg(F.sum(F.coalesce(F.col("item_count"), F.lit(1))).cast("float").alias("strength"))
        .where(F.col("strength") > 0)
    )


def _factors(lines: DataFrame, rank: int, reg: float, alpha: float, iterations: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Taste vectors of guests and items, learned from what each guest ordered."""
    strength = checkpointed(guest_item_strength(lines))
    if strength.isEmpty():  # nothing to learn from: no vectors
        guests, items = (strength.sparkSession.createDataFrame([], "id int, features array<float>") for _ in range(2))
        return guests, items
    als = ALS(
        userCol="customer_seq", itemCol="item_seq", ratingCol="strength", implicitPrefs=True, rank=rank,
        regParam=reg, alpha=alpha, maxIter=iterations, seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(strength)
    return model.userFactors, model.itemFactors


def best_of_menus(lines: DataFrame, guests: DataFrame, k: int = 10, rank: int = 16, reg: float = 0.05, alpha: float = 10.0,
                  iterations: int = 10, seed: int = 42) -> DataFrame:
    """For each row of ``guests`` (hotel_seq, customer_seq), the ``k`` items of
    that hotel that a model trained on ``lines`` scores highest, as item_seq, score
    and rank. The menu is what ``lines`` hold for the hotel; only its items are
    scored. Guests and items without a taste vector score 0; ties go to the
    smaller item_seq."""
    users, items = _factors(lines, rank, reg, alpha, iterations, seed)
    menu = lines.where("hotel_seq is not null and item_seq is not null").select("hotel_seq", "item_seq").distinct()
    menu = menu.join(items.select(F.col("id").alias("item_seq"), "features"), "item_seq", "left")
    guests = guests.where("hotel_seq is not null").select(*GUEST)
    # A busy hotel's guests are dealt over many blocks, each with the whole menu.
    blocks = guests.groupBy("hotel_seq").agg(F.ceil(F.count("*") / GUESTS).cast("int").alias("blocks"))
    tastes = guests.join(users.select(F.col("id").alias("customer_seq"), "features"), "customer_seq", "left").join(blocks, "hotel_seq")
    tastes = tastes.select(*GUEST, "features", F.pmod(F.xxhash64("customer_seq"), "blocks").cast("int").alias("block"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part")
    menus = menu.join(blocks, "hotel_seq").select(F.col("hotel_seq").alias("hotel"), "item_seq", "features", every)
    schema = ", ".join(f"{c} {guests.schema[c].dataType.simpleString()}" for c in GUEST)
    schema += f", item_seq {menu.schema['item_seq'].dataType.simpleString()}, score double, rank int"

    def best(there: pa.Table, offered: pa.Table) -> pa.Table:
        return _best_of_block(there, offered, k)

    return tastes.groupBy("hotel_seq", "block").cogroup(menus.groupBy("hotel", "part")).applyInArrow(best, schema)


def _vectors(rows: pa.Table, rank: int) -> np.ndarray:
    """The taste vector of each row; one without any has zeros."""
    vectors = np.zeros((len(rows), rank), np.float32)
    lists = rows["features"].combine_chunks()
    vectors[lists.is_valid().to_numpy(zero_copy_only=False)] = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, rank)
    return vectors


def _best_of_block(guests: pa.Table, menu: pa.Table, k: int) -> pa.Table:
    """The ``k`` best items of the menu for each guest, best first."""
    menu = menu.sort_by("item_seq")  # the first of equal scores is then the smaller item
    rank = max((pc.max(pc.list_value_length(t["features"])).as_py() or 0 for t in (guests, menu)), default=0) or 1
    tastes, items = _vectors(guests, rank), _vectors(menu, rank)
    scores = np.zeros((len(guests), len(menu)))
    for d in range(rank):
        scores += tastes[:, d, None] * items[None, :, d]
    every, best = np.arange(len(guests)), np.empty((len(guests), min(k, len(menu))), np.int64)
    values = np.empty(best.shape)
    for place in range(best.shape[1]):
        best[:, place] = scores.argmax(axis=1)
        values[:, place] = scores[every, best[:, place]]
        scores[every, best[:, place]] = -np.inf
    row = np.repeat(every, best.shape[1])
    found = {"item_seq": menu["item_seq"].take(pa.array(best.ravel())), "score": pa.array(values.ravel()),
             "rank": pa.array(np.tile(np.arange(1, best.shape[1] + 1, dtype=np.int32), len(guests)))}
    return pa.table({c: guests[c].take(pa.array(row)) for c in GUEST} | found)


def recommend_items(lines: DataFrame, k: int = 10, **model) -> DataFrame:
    """The ``k`` items each guest is most likely to want (a top-k report) from
    the menus of the hotels they ordered at, with the model score and whether the
    guest ordered the item before. ``model`` sets options of ``best_of_menus``."""
    # Kept in the shared folder: the model, the menus and the guests' own items all need them.
    lines = checkpointed(lines.where("customer_seq is not null and item_seq is not null").select(*GUEST, "item_seq", "item_count"))
    visited = lines.select("hotel_seq", "customer_seq").distinct()
    # An item that several hotels offer counts once.
    offers = best_of_menus(lines, visited, k, **model).groupBy("customer_seq", "item_seq").agg(F.max("score").alias("score"))
    best = Window.partitionBy("customer_seq").orderBy(F.desc("score"), "item_seq")
    ranked = offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    seen = guest_item_strength(lines).select("customer_seq", "item_seq", F.lit(True).alias("ordered_before"))
    return ranked.join(seen, ["customer_seq", "item_seq"], "left").select(
        "customer_seq", "rank", "item_seq", "score", F.coalesce("ordered_before", F.lit(False)).alias("ordered_before")
    )


def backtest(lines: DataFrame, k: int = 10, share: float = 0.8, **model) -> DataFrame:
    """The recommender on orders that it has not seen, beside a bestseller list.

    The first ``share`` of the orders by time are the past, the rest the future.
    A case is a guest with future lines at a hotel and past lines anywhere. Both
    lists of ``k`` items come from the hotel's past lines alone, and hit when
    they hold an item that the guest orders there in the future. One row per hotel
    with cases; no paid orders give no rows."""
    at = epoch_micros("reg_date").alias("at")
    paid = checkpointed(paid_lines(lines).select("order_seq", *GUEST, "item_seq", "item_count", at))
    end = exact_quantile(paid.select("order_seq", "at").distinct(), "at", share)
    past, future = (paid.where(f"at {than} {end or 0}") for than in ("<=", ">"))
    wanted = (
        future.select(*GUEST, "item_seq").distinct()
        .join(past.select("customer_seq").distinct(), "customer_seq", "left_semi")
    )
    cases = wanted.select(*GUEST).distinct()
    buyers = past.select(*GUEST, "item_seq").distinct().groupBy("hotel_seq", "item_seq").count()
    most = Window.partitionBy("hotel_seq").orderBy(F.desc("count"), "item_seq")
    bestsellers = buyers.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
    offers = best_of_menus(past, cases, k, **model)

    def hits(found: DataFrame, name: str) -> DataFrame:
        return found.select(*GUEST).distinct().withColumn(name, F.lit(1))

    by_list = hits(wanted.join(bestsellers, ["hotel_seq", "item_seq"], "left_semi"), "bestseller")
    by_model = hits(wanted.join(offers, [*GUEST, "item_seq"], "left_semi"), "model")
    return (
        cases.join(by_list, GUEST, "left").join(by_model, GUEST, "left").groupBy("hotel_seq")
        .agg(F.count("*").alias("cases"), F.count("bestseller").alias("bestseller_hits"), F.count("model").alias("model_hits"))
    )


def paid_lines(lines: DataFrame) -> DataFrame:
    """Lines of paid orders that name hotel, guest, item, count and time."""
    needed = ["item_count", "hotel_seq", "customer_seq", "item_seq", "reg_date"]
    return lines.where("order_price > 0").dropna(subset=needed)


def _with_earlier(rows: DataFrame, keys: list[str], counted: str, name: str) -> DataFrame:
    """Adds how many rows of the same ``keys`` are ``counted`` (0 or 1) and have
    a smaller reg_date. Days are summed first, so a busy hotel is sorted day by
    day and not in one task."""
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "day").agg(F.sum(counted).alias("n")).select(*keys, "day", F.sum("n").over(before).alias("_before"))
    today = F.sum(counted).over(Window.partitionBy(*keys, "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("_today", today).join(days, [*keys, "day"])
        .withColumn(name, F.coalesce("_today", F.lit(0)) + F.coalesce("_before", F.lit(0))).drop("_today", "_before")
    )


def _known_before(orders: DataFrame, who: list[str]) -> DataFrame:
    """Per block of orders after a hotel's first, how many orders of earlier blocks
    hold each item: of all guests, or of each one in the block if ``who`` names the guest."""
    place = ["hotel_seq", *who]
    sums = orders.select(*place, "block", F.explode("items").alias("item_seq")).groupBy(*place, "block", "item_seq").count()
    blocks = orders.where("block > 0").select(*place, F.col("block").alias("_later")).distinct()
    before = sums.join(blocks, place).where("block < _later").groupBy(*place, "_later", "item_seq").agg(F.sum("count").alias("n"))
    guest = F.col("customer_seq") if who else F.lit(None).cast("int").alias("customer_seq")
    return before.select(F.col("hotel_seq").alias("hotel"), F.col("_later").alias("later"), guest, "item_seq", "n")


def _earlier_in_block(held: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Per order (row) and item, how many orders hold the item that agree in all
    ``keys`` but the last, the time, and are earlier."""
    order = np.lexsort(keys[::-1])
    sums = np.vstack([np.zeros((1, held.shape[1]), np.int64), np.cumsum(held[order], axis=0)])

    def first(columns: tuple[np.ndarray, ...]) -> np.ndarray:
        """Where the run of equals that each sorted row belongs to begins."""
        begins = np.arange(len(order)) == 0
        for c in columns:
            begins[1:] |= c[order][1:] != c[order][:-1]
        return np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))

    counts = np.empty_like(held)
    counts[order] = sums[first(keys)] - sums[first(keys[:-1])]
    return counts


def _menus_of_block(orders: pa.Table, known: pa.Table) -> pa.Table:
    """Every order of a block against its menu; ``known`` is what earlier blocks sold."""
    at, guests = orders["reg_date"].cast(pa.int64()).to_numpy(), orders["customer_seq"].to_numpy()
    lists = orders["items"].combine_chunks()
    sold, sold_before = lists.flatten().to_numpy(), known["item_seq"].to_numpy()
    items = np.union1d(sold, sold_before)
    held = np.zeros((len(at), len(items)), np.int64)
    held[np.repeat(np.arange(len(at)), lists.value_lengths().to_numpy()), np.searchsorted(items, sold)] = 1
    item_orders, guest_item_orders = _earlier_in_block(held, at), _earlier_in_block(held, guests, at)
    n, column = known["n"].to_numpy(), np.searchsorted(items, sold_before)
    everyone = known["customer_seq"].is_null().to_numpy()
    item_orders[:, column[everyone]] += n[everyone]
    if not everyone.all():
        names = np.unique(guests)
        before = np.zeros((len(names), len(items)), np.int64)
        before[np.searchsorted(names, known["customer_seq"].filter(known["customer_seq"].is_valid()).to_numpy()), column[~everyone]] = n[~everyone]
        guest_item_orders += before[np.searchsorted(names, guests)]
    row, item = np.nonzero(item_orders)
    orders = orders.select(["order_seq", "hotel_seq", "customer_seq", "reg_date", "hotel_orders", "guest_orders"]).take(pa.array(row))
    found = {"item_seq": items[item].astype(np.int32), "ordered": held[row, item] == 1,
             "item_orders": item_orders[row, item], "guest_item_orders": guest_item_orders[row, item]}
    return pa.table({name: found[name] if name in found else orders[name] for name in TRAINING_COLUMNS})


def training_rows(lines: DataFrame) -> DataFrame:
    """One row per paid order and item of its menu (what earlier orders at the
    hotel held), with ``ordered`` as the label and counts of earlier orders:
    at the hotel, with the item, with the item by this guest, by this guest.

    A hotel's orders are counted in blocks of ``BLOCK``, in order of time. Only
    orders and what earlier blocks sold are shuffled; menus, which are many times
    as large, are laid out where the rows are returned."""
    held = paid_lines(lines).groupBy("order_seq", "hotel_seq", "customer_seq", "reg_date").agg(F.collect_set("item_seq").alias("items"))
    orders = checkpointed(held).withColumns({"day": F.to_date("reg_date"), "time": micros_of_day("reg_date"), "one": F.lit(1)})
    orders = _with_earlier(orders, ["hotel_seq"], "one", "hotel_orders")
    orders = _with_earlier(orders, ["customer_seq"], "one", "guest_orders").drop("day", "time", "one")
    orders = checkpointed(orders.withColumn("block", F.expr(f"hotel_orders div {BLOCK}")))
    known = _known_before(orders, []).unionByName(_known_before(orders, ["customer_seq"]))
    schema = ", ".join(f"{name} {kind}" for name, kind in TRAINING_COLUMNS.items())
    return orders.groupBy("hotel_seq", "block").cogroup(known.groupBy("hotel", "later")).applyInArrow(_menus_of_block, schema)
