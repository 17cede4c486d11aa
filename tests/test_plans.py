"""Physical plans: no Python per row and no pairwise joins where none are needed."""

import datetime as dt

from concierge.operators import features as FV
from concierge.plans import analytics, features, orders


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_join_has_no_pairwise_join(spark, sf001):
    plan = _plan(features.point_in_time_features(spark, sf001))
    for op in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert op not in plan


def test_order_jobs_run_without_python(spark, sf001):
    for job in (orders.order_item_features, orders.order_lines, orders.malformed_contents_report,
                analytics.hotel_weekly_revenue, analytics.item_pairs_together):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = orders.complete_period_median(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    _plan(df)
    assert "PushedFilters: [IsNotNull(source_file), IsNotNull(status), StringEndsWith(source_file,.csv)" in plan
    assert "ReadSchema: struct<status:string,contents:string,source_file:string>" in plan


def test_bucketed_features_join_without_a_shuffle(spark, sf001, tmp_path):
    root, table = str(tmp_path / "snapshots"), features.FeatureTable("features_for_plan_test", str(tmp_path / "features"), buckets=8)
    features.publish_snapshot(spark, sf001, root, dt.date(2025, 1, 7))
    features.publish_feature_table(spark, root, table)
    spark.sql(f"DROP TABLE {table.name}")  # as in a new session; the files stay
    stored = features.feature_table(spark, table)
    assert stored.count() == features.order_feature_view(spark, sf001).count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lookups = spark.read.parquet(f"{sf001}/feature_lookups.parquet")
        joined = lookups.join(stored, "order_seq")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan  # the lookups' own
        per_key = stored.groupBy("order_seq").count()
        assert "Exchange" not in per_key._jdf.queryExecution().executedPlan().toString()
        answers = FV.point_in_time_join(lookups, stored, "order_seq", "event_timestamp")
        assert answers.exceptAll(features.point_in_time_features(spark, sf001)).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql(f"DROP TABLE {table.name}")
