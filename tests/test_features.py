"""Feature view de-duplication and the point-in-time join."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from concierge.operators.features import FeatureView, dedupe_feature_versions, point_in_time_join

VIEW = FeatureView("v", ("order_seq",), "reg_date", "check_date", 24 * 3600, (("value", "bigint"),))


def ts(day, h, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


def feature_rows(spark):
    rows = [
        (1, ts(1, 10), ts(1, 10, 5), 1),
        (1, ts(1, 10), ts(1, 10, 9), 2),
        (1, ts(3, 10), ts(3, 10, 5), 3),
        (1, ts(3, 11), ts(3, 11, 5), None),
    ]
    return spark.createDataFrame(rows, "order_seq bigint, reg_date timestamp_ntz, check_date timestamp_ntz, value bigint")


def test_ttl_and_ties(spark):
    features = dedupe_feature_versions(feature_rows(spark), VIEW)
    lookups = spark.createDataFrame(
        [(1, 1, ts(1, 9, 59, 59)), (2, 1, ts(1, 10)), (3, 1, ts(2, 10)), (4, 1, ts(2, 10, 0, 1)),
         (5, 1, ts(3, 12)), (6, 2, ts(3, 12)), (7, 1, ts(2, 10))],
        "lookup_id bigint, order_seq bigint, event_timestamp timestamp_ntz",
    )
    out = {r.lookup_id: r for r in point_in_time_join(lookups, features, "order_seq", "event_timestamp", VIEW).collect()}
    assert len(out) == 7
    assert out[1].value is None and out[1].feature_time is None
    assert out[2].value == 2 and out[3].value == 2 and out[7].value == 2
    assert out[4].value is None and out[4].feature_time is None
    assert out[5].value is None and out[5].feature_time == ts(3, 11)
    assert out[6].feature_time is None


def test_never_reads_the_future(spark):
    features = dedupe_feature_versions(feature_rows(spark), VIEW)
    lookups = spark.range(0, 200).select(
        F.col("id").alias("lookup_id"), F.lit(1).cast("bigint").alias("order_seq"),
        F.timestamp_add("MINUTE", F.col("id") * 30, F.lit(ts(1, 0))).alias("event_timestamp"),
    )
    out = point_in_time_join(lookups, features, "order_seq", "event_timestamp", VIEW)
    bad = out.where(
        (F.col("feature_time") > F.col("event_timestamp"))
        | (F.col("feature_time") < F.timestamp_add("DAY", F.lit(-1), F.col("event_timestamp")))
    )
    assert bad.count() == 0 and out.count() == 200


def test_snapshot_repeats_collapse(spark):
    rows = feature_rows(spark)
    once = dedupe_feature_versions(rows, VIEW)
    twice = dedupe_feature_versions(rows.unionByName(rows), VIEW)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 3


def test_busy_key_spreads_over_time(spark):
    """Nine tenths of the lookups name one key; the answers equal a plain search."""
    draw = random.Random(6)
    minute = lambda: draw.randrange(60 * 24 * 40)
    at = lambda m: ts(1, 0) + dt.timedelta(minutes=m)
    events = sorted({(1 if draw.random() < 0.8 else draw.randrange(2, 6), minute()) for _ in range(60)})
    asks = [(i, 1 if i % 10 else draw.randrange(2, 8), minute()) for i in range(1500)]
    asks += [(1500 + i, k, m + shift) for i, (k, m) in enumerate(events) for shift in [draw.choice([-1, 0, 1440, 1441])]]
    features = spark.createDataFrame([(k, at(m), None, m) for k, m in events], feature_rows(spark).schema)
    lookups = spark.createDataFrame([(i, k, at(m)) for i, k, m in asks], "lookup_id bigint, order_seq bigint, event_timestamp timestamp_ntz")
    out = point_in_time_join(lookups, features, "order_seq", "event_timestamp", VIEW)
    want = {i: max((e for key, e in events if key == k and m - 1440 <= e <= m), default=None) for i, k, m in asks}
    assert {r.lookup_id: r.value for r in out.collect()} == want
    # Rows are dealt to the window by key and time range, not by key alone.
    assert "hashpartitioning(_k" in (plan := out._jdf.queryExecution().toString())
    assert re.search(r"hashpartitioning\(_k#\w+, _range#\w+", plan)
