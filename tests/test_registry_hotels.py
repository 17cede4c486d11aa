"""Registry reports and the hotel dimension."""

import datetime as dt

from concierge.operators import hotels as H, registry as R

T0 = dt.datetime(2024, 1, 1)


def versions(spark, rows):
    schema = ("model_name string, version string, run_id string, run_name string, experiment string, f1 double, "
              "created_at timestamp_ntz, current_stage string, aliases array<string>, promoted_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def test_serving_version_latest_is_numeric(spark):
    df = versions(spark, [
        ("e-a", "9", "r9", "a_9", "e", 0.5, T0, "None", [], None),
        ("e-a", "10", "r10", "a_10", "e", 0.4, T0, "None", [], None),
        ("e-b", "9", "s9", "b_9", "e", 0.5, T0, "Production", ["production"], T0),
        ("e-b", "10", "s10", "b_10", "e", 0.6, T0, "None", [], None),
    ])
    out = {r.model_name: r for r in R.serving_version(df).collect()}
    assert (out["e-a"].version, out["e-a"].chosen_by, out["e-a"].version_label) == (10, "latest", "e-a@10")
    assert (out["e-b"].version, out["e-b"].chosen_by) == (9, "production")


def test_best_run_ties_and_zero(spark):
    df = versions(spark, [
        ("e-a", "1", "r1", "a_1", "e", 0.6, T0, "None", [], None),
        ("e-a", "2", "r2", "a_2", "e", 0.8, T0 + dt.timedelta(hours=1), "None", [], None),
        ("e-b", "1", "r3", "b_1", "e", 0.8, T0 + dt.timedelta(hours=2), "None", [], None),
        ("f-a", "1", "r4", "a_1", "f", 0.0, T0, "None", [], None),
        ("f-a", "2", "r5", "a_2", "f", None, T0, "None", [], None),
    ])
    out = {r.experiment: r for r in R.best_run(df).collect()}
    assert set(out) == {"e"} and out["e"].run_name == "a_2" and out["e"].version == 2
    top = R.top_runs(df, 3).where("experiment = 'e'").orderBy("rank").collect()
    assert [r.run_name for r in top] == ["a_2", "b_1", "a_1"]


def test_stage_conflicts(spark):
    df = versions(spark, [
        ("e-a", "1", "r1", "a", "e", 0.5, T0, "Production", [], None),
        ("e-a", "2", "r2", "a", "e", 0.5, T0, "None", ["production"], T0),
        ("e-a", "3", "r3", "a", "e", 0.5, T0, "Archived", [], None),
        ("e-a", "4", "r4", "a", "e", 0.5, T0, "Production", ["production"], T0),
    ])
    got = sorted((r.version, r.conflict) for r in R.registry_stage_conflicts(df).collect())
    assert got == [(1, "stage_without_alias"), (2, "alias_without_stage"), (3, "archived_mismatch")]


def test_seed_hotels_is_idempotent(spark):
    hotels = spark.createDataFrame([(1, "Sea Hotel"), (3, "Mountain Inn  "), (4, "Sea Hotel")],
                                   "hotel_seq bigint, hotel_name string")
    adds = spark.createDataFrame(
        [(1, "sea hotel ", T0), (2, "River Stay", T0 + dt.timedelta(days=2)), (3, "river stay", T0 + dt.timedelta(days=3)),
         (4, None, T0), (5, "", T0), (8, "   ", T0), (6, " Mountain Inn", T0 + dt.timedelta(days=1)), (7, "Lake", T0 + dt.timedelta(days=2))],
        "addition_id bigint, hotel_name string, requested_at timestamp_ntz",
    )
    out = H.seed_hotels(hotels, adds)
    new = sorted((r.hotel_seq, r.hotel_name) for r in out.where("is_new").collect())
    assert new == [(5, " Mountain Inn"), (6, "River Stay"), (7, "Lake")]
    assert out.where("not is_new").count() == 3
    again = H.seed_hotels(out.drop("is_new"), adds)
    assert again.where("is_new").count() == 0


def test_duplicate_hotels(spark):
    decomposed = "\u1112\u1161\u11ab"  # made-up name: one syllable in decomposed Hangul jamo
    hotels = spark.createDataFrame(
        [(1, "한 Hotel"), (2, decomposed + "  HOTEL "), (3, "Other"), (4, "other")],
        "hotel_seq bigint, hotel_name string",
    )
    out = {r.match_key: r for r in H.duplicate_hotels(hotels).collect()}
    assert out["한 hotel"].hotel_seqs == [1, 2] and out["한 hotel"].canonical_name == "한 Hotel"
    assert out["other"].hotels == 2


def test_many_new_hotels_get_consecutive_keys(spark):
    from pyspark.sql import functions as F

    from concierge.operators.hotels import seed_hotels

    hotels = spark.createDataFrame([(7, "Old")], "hotel_seq bigint, hotel_name string")
    additions = spark.range(300_000).selectExpr(
        "id as addition_id", "concat('Hotel ', id) as hotel_name", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id) as requested_at")
    new = seed_hotels(hotels, additions).where("is_new")
    row = new.agg(F.count("*"), F.count_distinct("hotel_seq"), F.min("hotel_seq"), F.max("hotel_seq")).first()
    assert tuple(row) == (300_000, 300_000, 8, 300_007)
