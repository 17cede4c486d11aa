"""Each job against its DuckDB reference SQL on the small and the odd tables."""

import os

import pytest

from concierge.plans import analytics, features, models, order_history, order_keys, orders, recommendations
from tests.reference import assert_same, duck

CASES = [
    (orders, "order_item_features"), (orders, "order_item_features_lenient"), (orders, "complete_period_median"),
    (orders, "order_latest_state"), (orders, "order_lines"), (orders, "malformed_contents_report"),
    (orders, "order_stage_counts"), (features, "order_feature_view"), (features, "point_in_time_features"),
    (features, "feature_lookup_coverage"), (analytics, "menu_catalogue"),
    (analytics, "source_table_constraints"), (analytics, "export_file_summary"), (analytics, "item_name_variants"),
    (analytics, "item_price_history"), (analytics, "heavy_hitter_items"), (analytics, "order_consistency_checks"),
    (analytics, "hotel_weekly_revenue"), (analytics, "item_sales_by_hotel"), (analytics, "top_items_per_hotel"),
    (analytics, "department_service_times"), (analytics, "order_status_funnel"),
    (analytics, "completion_latency_percentiles"), (analytics, "coupon_usage"),
    (analytics, "stay_length_distribution"), (analytics, "spend_per_visitor_by_party"),
    (analytics, "hourly_order_profile"), (analytics, "room_floor_demand"), (analytics, "customer_order_summary"),
    (analytics, "repeat_guest_cohorts"), (analytics, "item_pairs_together"), (analytics, "basket_size_distribution"),
    (analytics, "revenue_rollup"), (analytics, "running_hotel_revenue"), (analytics, "stay_order_sessions"),
    (analytics, "orders_with_hotel_name"), (analytics, "duplicate_order_records"), (analytics, "late_order_records"),
    (analytics, "stratified_order_sample"), (analytics, "duplicate_hotels"), (analytics, "seed_hotels"),
    (models, "conform_requests"), (models, "training_set"), (models, "holdout_split"), (models, "baseline_metrics"),
    (models, "survival_rate_by_class_sex"), (models, "serving_version"), (models, "best_run"), (models, "top_runs"),
    (models, "model_family_summary"), (models, "promotion_history"), (models, "registry_stage_conflicts"),
    (models, "training_serving_skew"), (order_history, "order_version_history"),
    (order_history, "revenue_restatements"), (order_keys, "order_key_uniqueness"),
    (recommendations, "recommendation_training_set"),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference(spark, tables, module, name):
    path, con = tables
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, path), con, sql)


@pytest.mark.parametrize("module,name", [(analytics, "hotel_weekly_revenue"), (analytics, "hourly_order_profile"),
                                         (analytics, "stay_order_sessions"), (features, "point_in_time_features")])
def test_session_time_zone_does_not_matter(spark, sf001, module, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(getattr(module, name)(spark, sf001), duck(sf001), getattr(module, f"{name.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
