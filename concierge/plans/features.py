"""Feature-view jobs: publish the order feature view from the weekly
snapshots and answer point-in-time lookups."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from concierge.operators import analytics as A, features as FV, orders
from concierge.plans.orders import csv_records
from concierge.sources.files import read_feature_source, write_snapshot
from concierge.sources.tables import read_table
from concierge.workspace import run_dir
from concierge.plans.orders import ORDER_ITEM_FEATURES_SQL
from concierge.schemas import FEATURE_VIEW_FEATURES


def publish_snapshot(spark: SparkSession, tables_dir: str, root: str, run_date: dt.date) -> str:
    """Run the weekly job and write its snapshot under ``root``."""
    return write_snapshot(orders.order_item_features(csv_records(spark, tables_dir)), root, run_date)


def order_feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order feature view over every snapshot under one root."""
    root = run_dir(spark, "feature-source")
    publish_snapshot(spark, tables_dir, root, dt.date.today())
    return FV.feature_view(read_feature_source(spark, root))


@dataclass(frozen=True)
class FeatureTable:
    """A feature table stored in buckets of its key: its name in the session's
    catalog and its folder."""

    name: str
    path: str
    key: str = FV.ORDER_FEATURE_VIEW.key[0]
    buckets: int = 64


def publish_feature_table(spark: SparkSession, snapshots_root: str, table: FeatureTable) -> None:
    """Publish the order feature view from every snapshot under a root, in
    buckets: later joins and as-of lookups on the key need no shuffle of it."""
    view = FV.feature_view(read_feature_source(spark, snapshots_root))
    by_key = view.repartition(table.buckets, table.key)  # one file per bucket
    by_key.write.bucketBy(table.buckets, table.key).sortBy(table.key).option("path", table.path).saveAsTable(table.name)


def feature_table(spark: SparkSession, table: FeatureTable) -> DataFrame:
    """A published feature table, also in a session whose catalog lacks it."""
    if not spark.catalog.tableExists(table.name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(table.path).schema)
        spark.sql(
            f"CREATE TABLE {table.name} ({columns}) USING parquet CLUSTERED BY (`{table.key}`) SORTED BY (`{table.key}`) "
            f"INTO {table.buckets} BUCKETS LOCATION '{table.path}'"
        )
    return spark.table(table.name)


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup row with its order's newest features within one day."""
    view = order_feature_view(spark, tables_dir)
    lookups = read_table(spark, tables_dir, "feature_lookups")
    return FV.point_in_time_join(lookups, view, "order_seq", "event_timestamp")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements restating each job, run by the tests on the same tables.

_DUCK_TYPES = {"bigint": "BIGINT", "float": "FLOAT", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}
_VIEW_FEATURES = ", ".join(f"{n}::{_DUCK_TYPES[t]} AS {n}" for n, t in FEATURE_VIEW_FEATURES)
_VIEW_ORDER = ", ".join(["check_date DESC NULLS LAST"] + [f"{n} DESC NULLS LAST" for n, _ in FEATURE_VIEW_FEATURES])
_VIEW_COLUMNS = ", ".join(["order_seq", "item_seq", "reg_date", "check_date"] + [n for n, _ in FEATURE_VIEW_FEATURES])

_VIEW_CTE = f"""x1 AS ({ORDER_ITEM_FEATURES_SQL}),
projected AS (
  SELECT order_seq::BIGINT AS order_seq, item_seq::BIGINT AS item_seq, reg_date, check_date, {_VIEW_FEATURES}
  FROM x1 WHERE order_seq IS NOT NULL AND item_seq IS NOT NULL AND reg_date IS NOT NULL
),
view AS (
  SELECT {_VIEW_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_seq, item_seq, reg_date ORDER BY {_VIEW_ORDER}) AS rn
    FROM projected
  ) WHERE rn = 1
)"""

ORDER_FEATURE_VIEW_SQL = f"WITH {_VIEW_CTE} SELECT * FROM view"

POINT_IN_TIME_FEATURES_SQL = f"""WITH {_VIEW_CTE},
times AS (SELECT DISTINCT order_seq, reg_date FROM view),
asked AS (
  SELECT l.lookup_id, l.order_seq, l.event_timestamp,
         CASE WHEN t.reg_date >= l.event_timestamp - INTERVAL 1 DAY THEN t.reg_date END AS feature_time
  FROM feature_lookups l ASOF LEFT JOIN times t
    ON l.order_seq = t.order_seq AND l.event_timestamp >= t.reg_date
)
SELECT a.lookup_id, a.order_seq, a.event_timestamp, v.item_seq, a.feature_time,
       {", ".join(f"v.{n}" for n, _ in FEATURE_VIEW_FEATURES)}
FROM asked a LEFT JOIN view v ON a.order_seq = v.order_seq AND a.feature_time = v.reg_date"""


def feature_lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lookup day: lookups answered and the age of the features served."""
    return A.feature_lookup_coverage(point_in_time_features(spark, tables_dir))


FEATURE_LOOKUP_COVERAGE_SQL = f"""WITH pit AS ({POINT_IN_TIME_FEATURES_SQL}),
per AS (SELECT lookup_id, any_value(event_timestamp) AS t, max(feature_time) AS ft FROM pit GROUP BY lookup_id)
SELECT t::DATE AS day, count(*) AS lookups, count(ft) AS answered, count(ft) / count(*) AS answered_share,
       quantile_disc(date_diff('second', ft, t) / 60.0, 0.5) AS median_age_minutes,
       max(date_diff('second', ft, t) / 60.0) AS max_age_minutes
FROM per GROUP BY ALL"""
