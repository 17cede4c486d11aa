"""Batch-keyed tables, their merging, and room sessions put together from batches."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from concierge.operators.sessions import joined_parts, room_sessions, session_parts
from concierge.streaming import orders as SO, tables as T

ROWS = "k int, v int"


def rows(df):
    return sorted(tuple(r) for r in df.select("k", "v", "batch").collect())


def fill(spark, table, batches):
    for i, batch in batches.items():
        T.write_batch(spark.createDataFrame(batch, ROWS).coalesce(1), table, i)


def test_merging_changes_no_row(spark, tmp_path):
    table = str(tmp_path / "t")
    assert T.read_batches(spark, table) is None and T.merge_batches(spark, table) is None
    fill(spark, table, {i: [(i, i), (1, 10 * i)] for i in range(12)})
    before = rows(T.read_batches(spark, table))
    assert T.merge_batches(spark, table) == 10  # the newest may still be replayed
    assert rows(T.read_batches(spark, table)) == before
    assert len(T.read_batches(spark, table).inputFiles()) <= 3
    assert T.merge_batches(spark, table) == 10
    # A replayed newest batch, later ones, and reads as of an earlier batch.
    fill(spark, table, {11: [(11, 0)], 12: [(5, 5)]})
    assert rows(T.read_batches(spark, table)) == sorted([r for r in before if r[2] < 11] + [(11, 0, 11), (5, 5, 12)])
    assert rows(T.read_batches(spark, table, before=7)) == [r for r in before if r[2] < 7]
    assert T.merge_batches(spark, table) == 11
    assert rows(T.read_batches(spark, table, before=12)) == sorted([r for r in before if r[2] < 11] + [(11, 0, 11)])


def test_merging_stores_rows_without_a_further_shuffle(spark, tmp_path, monkeypatch):
    table, write, plans = str(tmp_path / "t"), T.write_unfinished, []
    monkeypatch.setattr(T, "write_unfinished", lambda df, root: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, root))
    fill(spark, table, {i: [(i, i)] for i in range(3)})
    T.merge_batches(spark, table)
    fill(spark, table, {3: [(1, 5)]})
    T.merge_batches(spark, table, lambda df: T.latest_per_key(df, ["k"], keep_batch=True))
    assert [plan.count("Exchange") for plan in plans] == [0, 1]


def test_merging_to_the_latest_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    fill(spark, table, {0: [(1, 1), (2, 2), (None, 0)], 1: [(1, 5)], 2: [(2, 6), (None, 7)], 3: [(3, 3)]})
    latest = {tuple(r) for r in T.latest_per_key(T.read_batches(spark, table), ["k"]).collect()}
    T.merge_batches(spark, table, lambda df: T.latest_per_key(df, ["k"], keep_batch=True))
    merged = T.read_batches(spark, table)
    assert merged.count() == 4
    assert {tuple(r) for r in T.latest_per_key(merged, ["k"]).collect()} == latest == {(1, 5), (2, 6), (None, 7), (3, 3)}


def test_stopped_merge_can_be_repeated(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    fill(spark, table, {i: [(i, i)] for i in range(4)})
    before = rows(T.read_batches(spark, table))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(T, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            T.merge_batches(spark, table)
    assert rows(T.read_batches(spark, table)) == before
    assert T.merge_batches(spark, table) == 2 and rows(T.read_batches(spark, table)) == before


def test_appended_batches_are_written_once(spark, tmp_path):
    table = str(tmp_path / "t")
    for v in (1, 2):  # the second time, as in a replay
        T.append_batch(spark.createDataFrame([(v, v)], ROWS), table, 0)
    assert rows(spark.read.parquet(table)) == [(1, 1, 0)]


def test_room_sessions_merge_whatever_comes_late(spark, tmp_path):
    """Made-up lines of three rooms, in batches out of order and over two runs.
    One late line closes the gap between two sessions; one comes exactly an hour
    after another and begins its own."""
    day = dt.datetime(2024, 3, 1, 23, 30)
    lines = [(1, 0, 10), (1, 100, 12), (2, 0, 20), (2, 60, 21), (None, 5, 30), (1, 50, 11), (2, 59, 20), (1, 100, 12), (1, 5000, None), (None, 7, 31),
             (3, 0, 40), (3, 60, 41)]
    staging, table, checkpoint = (str(tmp_path / n) for n in ("staging", "sessions", "checkpoint"))
    schema = "room_seq int, reg_date timestamp_ntz, order_seq int"
    made = [(room, day + dt.timedelta(minutes=m), order) for room, m, order in lines]
    for i, part in enumerate([made[:3], made[3:5], made[5:8], made[8:]]):
        T.append_batch(spark.createDataFrame([*part, (9, None, 1)], schema).coalesce(1), staging, i)
        if i in (1, 3):
            SO.room_sessions(spark, staging, table, checkpoint, max_files_per_trigger=1)
    found = {tuple(r) for r in SO.read_room_sessions(spark, table).collect()}
    assert found == {tuple(r) for r in room_sessions(spark.createDataFrame(made, schema)).collect()}
    assert len(found) == 6


def test_session_parts_of_any_batches_join(spark):
    """Made-up lines of many rooms, dealt over batches at random. No room takes a
    call of Python of its own."""
    draw = np.random.default_rng(3)
    day = dt.datetime(2024, 1, 1)
    made = [(int(draw.integers(20)), day + dt.timedelta(minutes=int(m)), int(m) % 50) for m in draw.integers(0, 4 * 1440, 900)]
    lines = spark.createDataFrame(made, "room_seq int, reg_date timestamp_ntz, order_seq int")
    batches = [session_parts(lines.where(F.pmod(F.hash("*"), F.lit(3)) == n), 3600) for n in range(3)]
    joined = joined_parts(batches[0].union(batches[1]).union(batches[2]), ["room_seq"], 3600)
    assert "Python" not in joined._jdf.queryExecution().executedPlan().toString()
    found = {(r["room_seq"], r["first"], r["last"] + dt.timedelta(hours=1), len(r["orders"]), r["lines"]) for r in joined.collect()}
    assert found == {tuple(r) for r in room_sessions(lines).collect()}
