"""Guest segments and snapshot profiles."""

import datetime as dt

import numpy as np

from concierge.operators.quality import snapshot_profile
from concierge.operators.segments import MEASURES, guest_measures, guest_segments

SUMMARY = "customer_seq int, orders bigint, spend bigint, last_order timestamp_ntz"
DAY = dt.datetime(2024, 6, 1, 12)


def guests(spark, rows):
    """Made-up guests: orders, spend, days since the last order."""
    return spark.createDataFrame([(i, n, s, DAY - dt.timedelta(days=d)) for i, (n, s, d) in enumerate(rows)], SUMMARY)


def test_segments_are_tight_and_ranked_by_spend(spark):
    draw = np.random.default_rng(3)
    groups = [(1, 9_000, 300), (3, 50_000, 30), (12, 900_000, 3), (1, 5_000, 5), (40, 30_000, 100)]
    rows = [tuple(int(v * draw.uniform(0.9, 1.1)) + 0 for v in groups[i % 5]) for i in range(500)]
    rows = [(max(n, 1), s, d) for n, s, d in rows]
    df = guests(spark, rows)
    out = {r["customer_seq"]: r for r in guest_segments(df).collect()}
    assert len(out) == 500 and {r["segment"] for r in out.values()} == {1, 2, 3, 4, 5}
    for g in range(5):  # well separated groups come back whole
        assert len({out[i]["segment"] for i in range(g, 500, 5)}) == 1
    assert [out[i]["segment"] for i in (2, 1, 4, 0, 3)] == [1, 2, 3, 4, 5]
    latest = max(-d for _, _, d in rows)
    assert all(out[i]["recency_days"] == latest + d for i, (_, _, d) in enumerate(rows))
    scaled = np.array([[r[f"scaled_{m}"] for m in MEASURES] for r in guest_measures(df).collect()])
    assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9) and np.allclose(scaled.std(axis=0), 1)


def test_fewer_kinds_of_guests_than_segments(spark):
    out = guest_segments(guests(spark, [(1, 100, 0), (1, 100, 0), (2, 900, 0), (2, -5, 0)])).collect()
    assert sorted((r["customer_seq"], r["segment"]) for r in out) == [(0, 2), (1, 2), (2, 1), (3, 3)]
    assert guest_segments(guests(spark, [])).count() == 0


def test_profile_of_snapshots(spark):
    rows = [("2024-01-02", 1, "a", 1.5), ("2024-01-02", 1, "a ", None), ("2024-01-02", None, None, None), ("2024-01-09", 3, "A", None)]
    df = spark.createDataFrame(rows, "run_date string, n int, t string, f float")
    found = {(r["run_date"][-2:], r["column_name"]): tuple(r)[2:] for r in snapshot_profile(df).collect()}
    assert found == {
        ("02", "n"): (3, 1, 1, 1.0), ("02", "t"): (3, 1, 2, None), ("02", "f"): (3, 2, 1, 1.5),
        ("09", "n"): (1, 0, 1, 3.0), ("09", "t"): (1, 0, 1, None), ("09", "f"): (1, 1, 0, None),
    }
