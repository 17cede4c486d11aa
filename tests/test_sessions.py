"""Gap sessions across day boundaries."""

import datetime as dt

from pyspark.sql import functions as F

from concierge.operators.sessions import assign_sessions


def ts(d, h, m):
    return dt.datetime(2024, 1, d, h, m)


def test_sessions_cross_midnight_and_gap_edges(spark):
    rows = [(1, ts(1, 23, 30), 1), (1, ts(2, 0, 20), 2), (1, ts(2, 1, 30), 3), (1, ts(2, 2, 30), 4),
            (2, ts(1, 10, 0), 5), (None, ts(1, 10, 0), 6), (None, ts(1, 10, 30), 7), (1, None, 8)]
    df = spark.createDataFrame(rows, "room_seq int, reg_date timestamp_ntz, order_seq int")
    strict = {r.order_seq: r.session_no for r in assign_sessions(df, "room_seq", "reg_date", ["order_seq"], 3600).collect()}
    assert strict[1] == strict[2] != strict[3]
    assert strict[3] == strict[4]          # exactly 60 minutes: same session when only longer gaps split
    assert strict[6] == strict[7]          # a null room is its own group
    assert 8 not in strict
    inclusive = {r.order_seq: r.session_no
                 for r in assign_sessions(df, "room_seq", "reg_date", [], 3600, new_if_equal=True).collect()}
    assert inclusive[3] != inclusive[4]
    counts = assign_sessions(df, "room_seq", "reg_date", [], 3600).groupBy("room_seq", "session_no").count()
    assert counts.where(F.col("room_seq") == 1).count() == 2
