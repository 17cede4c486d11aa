"""Approximate aggregates within their stated bounds, against exact counts."""

import math

from pyspark.sql import functions as F

from concierge.operators import recommend, sketches as S
from concierge.plans import orders as P


def test_distinct_guests_within_bounds(spark, sf01):
    current = P.order_latest_state(spark, sf01)
    est = S.approx_distinct_guests_by_hotel(current)
    exact = current.groupBy("hotel_seq").agg(F.count_distinct("customer_seq").alias("exact"), F.count("*").alias("n"))
    for r in est.join(exact, "hotel_seq").collect():
        assert r.orders == r.n
        bound = 0.06 if r.exact >= 1000 else 0.10
        assert abs(r.guests - r.exact) <= bound * r.exact + 1e-9


def test_line_amount_quantiles_rank_bound(spark, sf01):
    lines = P.order_lines(spark, sf01)
    got = {r.department_seq: r for r in S.approx_line_amount_quantiles(lines).collect()}
    vals = lines.where("department_seq is not null and result_price is not null").groupBy("department_seq").agg(
        F.sort_array(F.collect_list("result_price")).alias("v")).collect()
    for r in vals:
        v, n = r.v, len(r.v)
        g = got[r.department_seq]
        assert g.lines == n
        for p, q in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            lo = sum(1 for x in v if x < q) + 1
            hi = sum(1 for x in v if x <= q)
            assert q in v and min(abs(rank - p * n) for rank in range(lo, hi + 1)) <= 0.01 * n


def test_heavy_hitters_bounds(spark, sf01):
    lines = P.order_lines(spark, sf01).where("item_seq is not null")
    n = lines.count()
    exact = {r.item_seq: r["count"] for r in lines.groupBy("item_seq").count().collect()}
    got = {r.item_seq: r.lines_estimate for r in S.heavy_hitter_items(lines).collect()}
    for item, c in exact.items():
        if c >= 0.001 * n:
            assert item in got
        if c < 0.0005 * n:
            assert item not in got
    for item, e in got.items():
        assert abs(e - exact[item]) <= 0.0005 * n


def test_sample_is_stratified_and_repeatable(spark, sf01):
    current = P.order_latest_state(spark, sf01)
    a = S.stratified_order_sample(current)
    b = S.stratified_order_sample(current.repartition(5))
    assert sorted(r.order_seq for r in a.collect()) == sorted(r.order_seq for r in b.collect())
    kept = {r.hotel_seq: r["count"] for r in a.groupBy("hotel_seq").count().collect()}
    for r in current.groupBy("hotel_seq").count().collect():
        k = kept.get(r.hotel_seq, 0)
        assert abs(k - 0.1 * r["count"]) <= 3 * math.sqrt(0.09 * r["count"]) + 1


def test_recommendations_beat_popularity_on_held_out_orders(spark):
    # Made-up guests in two taste groups: group A orders items 1-5, group B items 11-15.
    rows = []
    for g in range(60):
        items = range(1, 6) if g % 2 == 0 else range(11, 16)
        for i, item in enumerate(items):
            if (g + i) % 5 != 0:  # one item per guest is held out
                rows.append((9, g, item, 1 + (g % 3)))
    lines = spark.createDataFrame(rows, "hotel_seq int, customer_seq int, item_seq int, item_count int")
    recs = recommend.recommend_items(lines, k=5, rank=4, iterations=10)
    top = recs.where("not ordered_before").groupBy("customer_seq").agg(F.min_by("item_seq", "rank").alias("item"))
    hits = 0
    for r in top.collect():
        group = range(1, 6) if r.customer_seq % 2 == 0 else range(11, 16)
        hits += r.item in group
    assert hits >= 0.8 * top.count() and top.count() >= 50


def test_approx_median_rank_bound(spark, sf01):
    from concierge.operators import orders as O

    records = P.csv_records(spark, sf01)
    got = O.approx_complete_period_median(records).first()
    values = sorted(r.complete_period for r in O.completed_items(records).where("complete_period is not null")
                    .select("complete_period").collect())
    n = len(values)
    assert got.non_null == n
    m = got.median_complete_period
    lo = sum(1 for v in values if v < m) + 1
    hi = sum(1 for v in values if v <= m)
    assert m in values and min(abs(r - n / 2) for r in range(lo, hi + 1)) <= 0.01 * n
