"""The recommender's backtest and the exact quantiles that divide its orders."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from concierge.operators import recommend
from concierge.operators.ml import ModelStore
from concierge.operators.ranking import train_ranking

LINES = "order_seq int, hotel_seq int, customer_seq int, item_seq int, item_count int, order_price int, reg_date timestamp_ntz"
START = dt.datetime(2024, 1, 1)


def lines_of(spark, orders):
    """Made-up orders (hotel, guest, items), one per hour."""
    rows = [
        (n, hotel, guest, item, 1, 5000, START + dt.timedelta(hours=n))
        for n, (hotel, guest, items) in enumerate(orders) for item in items
    ]
    return spark.createDataFrame(rows, LINES)


def found(df):
    return {r["hotel_seq"]: (r["cases"], r["bestseller_hits"], r["model_hits"]) for r in df.collect()}


def plain_cases(orders, k):
    """Cases and bestseller hits by loops over the orders."""
    end = math.ceil(0.8 * len(orders))
    past, future = orders[:end], orders[end:]
    result = {}
    for hotel, guest in {(h, g) for h, g, _ in future}:
        if guest not in {g for _, g, _ in past}:
            continue
        buyers = {}
        for h, g, items in past:
            for i in items if h == hotel else ():
                buyers.setdefault(i, set()).add(g)
        best = sorted(buyers, key=lambda i: (-len(buyers[i]), i))[:k]
        wanted = {i for h, g, items in future if (h, g) == (hotel, guest) for i in items}
        cases, hits = result.get(hotel, (0, 0))
        result[hotel] = (cases + 1, hits + bool(wanted & set(best)))
    return result


def test_backtest_equals_loops(spark):
    draw = np.random.default_rng(4)
    orders = [
        (int(draw.integers(1, 5)), int(draw.integers(1, 25)), {int(i) for i in draw.zipf(1.4, 2) if i < 30})
        for _ in range(300)
    ]
    orders = [(h, g, {100 * h + i for i in items} or {100 * h}) for h, g, items in orders]
    result = found(recommend.backtest(lines_of(spark, orders), k=4, rank=4, iterations=3))
    assert {h: v[:2] for h, v in result.items()} == plain_cases(orders, 4)
    assert all(0 <= hits <= cases for cases, *both in result.values() for hits in both)
    # With room for the whole menu, both lists hold the same items.
    result = found(recommend.backtest(lines_of(spark, orders), k=40, rank=4, iterations=3))
    assert all(v[1] == v[2] for v in result.values())


def test_the_future_does_not_leak(spark):
    """Guests keep to their own taste until the end, when all take what nobody
    did before. A list that knew of that would hit every time."""
    past = [(1, g, {10 * (g % 4) + i}) for i in range(5) for g in range(40)]
    news = [(1, g, {99}) for g in range(40)]
    assert found(recommend.backtest(lines_of(spark, past + news), k=3, rank=4))[1] == (40, 0, 0)
    # The same guests, true to their taste: the model knows it, one list for all does not.
    same = [(1, g, {10 * (g % 4) + 4}) for g in range(40)]
    cases, bestseller_hits, model_hits = found(recommend.backtest(lines_of(spark, past + same), k=5, rank=8, iterations=15))[1]
    assert cases == 40 and model_hits > bestseller_hits + 10


def test_ranking_of_menus(spark, tmp_path):
    """Made-up guests who mostly repeat themselves, on menus with bestsellers."""
    draw = np.random.default_rng(9)
    orders = []
    for _ in range(700):
        guest = int(draw.integers(0, 30))
        item = guest % 12 if draw.random() < 0.6 else int(draw.zipf(1.6)) % 12
        orders.append((1 + guest % 2, guest, {item}))
    store = ModelStore(spark, str(tmp_path / "store"))
    rows = recommend.training_rows(lines_of(spark, orders)).checkpoint()
    ranked = [r.asDict() for r in train_ranking(rows, store).collect()]
    counts = {(r["order_seq"], r["item_seq"]): r["item_orders"] for r in rows.collect()}
    by_order = {}
    for r in ranked:
        by_order.setdefault(r["order_seq"], []).append(r)
    assert len(by_order) == 700 - 2 - math.ceil(0.8 * 698)

    def right(score):  # share of pairs with the ordered item first
        pairs = [(score(a), score(b)) for menu in by_order.values() for a in menu if a["ordered"] for b in menu if not b["ordered"]]
        return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)

    assert right(lambda r: r["score"]) > right(lambda r: counts[r["order_seq"], r["item_seq"]]) + 0.05
    for menu in by_order.values():
        menu.sort(key=lambda r: (-r["score"], r["item_seq"]))
        assert [r["position"] for r in menu] == list(range(1, len(menu) + 1))
    assert {r["version"] for r in ranked} == {"room-service-menu_ranking@1"} and all(0 <= r["score"] <= 1 for r in ranked)
    again = {r["version"] for r in train_ranking(rows, store).select("version").distinct().collect()}
    assert again == {"room-service-menu_ranking@2"} and store.serving_version("room-service-menu_ranking") == (2, "production")
    assert train_ranking(rows.where("false"), store).count() == 0


def test_recommending_computes_the_lines_once(spark):
    """Made-up lines; what is left to do for the result does not start from them."""
    lines = spark.range(600).selectExpr("int(id % 3) hotel_seq", "int(id % 40) customer_seq", "int(id % 7) item_seq", "1 item_count")
    result = recommend.recommend_items(lines, k=4, rank=4, iterations=2)
    assert "Range (" not in result._jdf.queryExecution().executedPlan().toString()
    ranks = {}
    for r in result.collect():
        ranks.setdefault(r["customer_seq"], []).append(r["rank"])
    assert len(ranks) == 40 and all(sorted(found) == [1, 2, 3, 4] for found in ranks.values())


def test_best_of_a_menu_equals_loops():
    """Made-up tastes in small whole numbers, so that many scores are equal."""
    draw = np.random.default_rng(5)
    taste = lambda: None if draw.random() < 0.2 else draw.integers(0, 3, 4).astype(float).tolist()
    kind = pa.list_(pa.float32())
    guests = pa.table({"hotel_seq": [1] * 30, "customer_seq": range(30), "features": pa.array([taste() for _ in range(30)], kind)})
    items = [int(i) for i in draw.permutation(12)]
    menu = pa.table({"item_seq": items, "features": pa.array([taste() for _ in items], kind)})
    wanted = []
    for g in guests.to_pylist():
        scores = [(sum(a * b for a, b in zip(g["features"] or [0] * 4, i["features"] or [0] * 4, strict=True)), i["item_seq"]) for i in menu.to_pylist()]
        best = sorted(scores, key=lambda s: (-s[0], s[1]))[:5]
        wanted += [(1, g["customer_seq"], item, score, n) for n, (score, item) in enumerate(best, 1)]
    assert [tuple(r.values()) for r in recommend._best_of_block(guests, menu, 5).to_pylist()] == wanted


def test_backtest_without_orders(spark):
    assert found(recommend.backtest(lines_of(spark, []))) == {}
    unpaid = lines_of(spark, [(1, 1, {1})]).withColumn("order_price", F.lit(0))
    assert found(recommend.backtest(unpaid)) == {}


def test_orders_within_a_second_are_in_order(spark):
    rows = [(n, 1, 1, 5, 1, 5000, START + dt.timedelta(microseconds=1000 * n)) for n in range(3)]
    counts = recommend.training_rows(spark.createDataFrame(rows, LINES)).orderBy("order_seq").collect()
    assert [(r["order_seq"], r["hotel_orders"], r["guest_item_orders"]) for r in counts] == [(1, 1, 1), (2, 2, 2)]


@pytest.mark.parametrize("block", [recommend.BLOCK, 7])
def test_training_rows_equal_loops(spark, monkeypatch, block):
    """Made-up orders, some at the same time, in one block and in many."""
    monkeypatch.setattr(recommend, "BLOCK", block)
    draw = np.random.default_rng(2)
    orders = [(int(draw.integers(1, 4)), int(draw.integers(1, 9)), {int(i) for i in draw.integers(1, 12, 3)}) for _ in range(150)]
    at = [START + dt.timedelta(hours=int(h)) for h in draw.integers(0, 60, 150)]
    lines = [(n, h, g, i, 1, 5000, at[n]) for n, (h, g, items) in enumerate(orders) for i in items]
    wanted = []
    for n, (hotel, guest, items) in enumerate(orders):
        before = [o for k, o in enumerate(orders) if at[k] < at[n]]
        there = [o for o in before if o[0] == hotel]
        for i in {i for o in there for i in o[2]}:
            holding = [o for o in there if i in o[2]]
            wanted.append((n, i, hotel, guest, at[n], i in items, len(there), len(holding), sum(o[1] == guest for o in holding),
                           sum(o[1] == guest for o in before)))
    result = recommend.training_rows(spark.createDataFrame(lines + lines[:20], LINES))
    assert sorted(map(tuple, result.collect())) == sorted(wanted)
    # Rows of menus are never sent on: no exchange lies above their making.
    plan = result._jdf.queryExecution().sparkPlan().toString()
    assert plan.startswith("FlatMapCoGroupsInArrow")
