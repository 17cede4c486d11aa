"""Distinct counts that add up over files."""

from pyspark.sql import functions as F

from concierge.operators.distinct import key_bitmaps, key_counts
from concierge.plans.order_keys import add_order_keys, order_key_counts
from tests.helpers import record, records_df


def test_equals_a_distinct_count(spark):
    rows = spark.range(50_000).select(
        F.when(F.col("id") % 7 > 0, F.col("id") * F.col("id") % 90_001 - 40_000).alias("k"), (F.col("id") % 5).alias("part"))
    want = rows.agg(F.count("k"), F.count_distinct("k")).first()
    found = key_counts(key_bitmaps(rows, F.col("k"), ["part"])).first()
    assert (found["records"], found["distinct_keys"], found["repeats"]) == (*want, want[0] - want[1])
    assert tuple(key_counts(key_bitmaps(rows.where("false"), F.col("k"), ["part"])).first()) == (0, 0, 0)


def test_new_files_join_without_the_old_ones(spark, tmp_path):
    table = str(tmp_path / "keys")
    weeks = [[record(n, source_file=f"v1/x_2024010{w}.csv") for n in (w, w + 1, 10, "bad")] for w in (1, 2, 3)]
    assert [add_order_keys(spark, records_df(spark, week), table) for week in weeks] == [0, 1, 2]
    assert add_order_keys(spark, records_df(spark, weeks[0]), table) == -1  # known already
    assert tuple(order_key_counts(spark, table).first()) == (9, 5, 4)
