"""The order feature view and point-in-time retrieval.

A feature view is a keyed time series: rows carry an entity key, an event
time (when the facts held) and a created time (when they were recorded), and
a lookup at time T may only see rows with event time in [T - ttl, T].
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from concierge.functions.casts import epoch_micros
from concierge.schemas import (
    FEATURE_VIEW_CREATED_TIME,
    FEATURE_VIEW_EVENT_TIME,
    FEATURE_VIEW_FEATURES,
    FEATURE_VIEW_KEY,
    FEATURE_VIEW_TTL_SECONDS,
)


@dataclass(frozen=True)
class FeatureView:
    """Declaration of a feature view: name, key columns, event and created
    time columns, time to live, and typed features in order."""

    name: str
    key: tuple[str, ...]
    event_time: str
    created_time: str
    ttl_seconds: int
    features: tuple[tuple[str, str], ...]

    @property
    def feature_names(self) -> list[str]:
        return [n for n, _ in self.features]


# The order feature view: keyed by order and item, one-day time to live.
ORDER_FEATURE_VIEW = FeatureView(
    name="hotel_order",
    key=tuple(FEATURE_VIEW_KEY),
    event_time=FEATURE_VIEW_EVENT_TIME,
    created_time=FEATURE_VIEW_CREATED_TIME,
    ttl_seconds=FEATURE_VIEW_TTL_SECONDS,
    features=tuple(FEATURE_VIEW_FEATURES),
)


def project_feature_view(rows: DataFrame, view: FeatureView = ORDER_FEATURE_VIEW) -> DataFrame:
    """Key, event time, created time and features at their declared types;
    rows with a null key part or null event time are dropped."""
    keys = [F.col(k).cast("bigint").alias(k) for k in view.key]
    typed = rows.select(
        *keys,
        F.col(view.event_time),
        F.col(view.created_time),
        *[F.col(n).cast(t).alias(n) for n, t in view.features],
    )
    cond = F.col(view.event_time).isNotNull()
    for k in view.key:
        cond = cond & F.col(k).isNotNull()
    return typed.where(cond)


def dedupe_feature_versions(projected: DataFrame, view: FeatureView = ORDER_FEATURE_VIEW) -> DataFrame:
    """One row per key and event time: the latest created time wins (null
    lowest), then the greatest feature values in column order, so exact
    repeats (such as the same data read from several snapshots) collapse.
    One aggregation with map-side combine."""
    version = F.struct(F.col(view.created_time), *[F.col(n) for n in view.feature_names])
    best = projected.groupBy(*view.key, view.event_time).agg(F.max(version).alias("v"))
    return best.select(
        *view.key, view.event_time, F.col("v")[view.created_time].alias(view.created_time),
        *[F.col("v")[n].alias(n) for n in view.feature_names],
    )


def feature_view(rows: DataFrame, view: FeatureView = ORDER_FEATURE_VIEW) -> DataFrame:
    """Published feature rows of ``view`` from its source rows."""
    return dedupe_feature_versions(project_feature_view(rows, view), view)


def point_in_time_join(entities: DataFrame, features: DataFrame, entity_key: str, ts: str,
                       view: FeatureView = ORDER_FEATURE_VIEW, lookup_id: str = "lookup_id") -> DataFrame:
    """As-of join: each entity row gets the feature rows of its key at the
    newest event time t with ts - ttl <= t <= ts (all rows at that t, one
    output row each); none gives one row of null features.

    The newest t is found without pairing rows: distinct event times and
    distinct lookups (key, ts) are unioned and a window carries the last event
    time forward. Time is cut into ranges as long as the ttl, so that a busy key
    spreads over many tasks: an answer lies in the lookup's range or in the one
    before, whose last event time is carried over. Lookups repeating a key and
    time share one answer, so copies collapse before the window; they are joined
    back, and then to the feature rows at the chosen time."""
    fkey = view.key[0]
    time_range = F.floor(epoch_micros("_t") / (view.ttl_seconds * 1_000_000))
    times = features.select(F.col(fkey).alias("_k"), F.col(view.event_time).alias("_t")).distinct().withColumn("_range", time_range)
    asks = entities.select(F.col(entity_key).cast("bigint").alias("_k"), F.col(ts).alias("_t")).distinct().withColumn("_range", time_range)
    carried_over = times.groupBy("_k", (F.col("_range") + 1).alias("_range")).agg(F.max("_t").alias("_t"))
    marks = times.unionByName(carried_over).withColumn("_kind", F.lit(0))
    w = Window.partitionBy("_k", "_range").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = marks.unionByName(asks.withColumn("_kind", F.lit(1))).withColumn(
        "_seen", F.last(F.when(F.col("_kind") == 0, F.col("_t")), ignorenulls=True).over(w)
    )
    in_ttl = F.col("_seen") >= F.timestamp_add("SECOND", F.lit(-view.ttl_seconds), F.col("_t"))
    chosen = carried.where(F.col("_kind") == 1).select(
        "_k", "_t", F.when(in_ttl, F.col("_seen")).alias("feature_time")
    )
    answered = entities.select(
        F.col(lookup_id), F.col(entity_key).cast("bigint").alias(entity_key), F.col(ts)
    ).join(chosen, (F.col(entity_key) == F.col("_k")) & (F.col(ts) == F.col("_t")), "left")
    rows = features.select(
        F.col(fkey).alias("_fk"), F.col(view.event_time).alias("_ft"),
        *[c for c in view.key[1:]], *view.feature_names,
    )
    joined = answered.join(
        rows, (F.col(entity_key) == F.col("_fk")) & (F.col("feature_time") == F.col("_ft")), "left"
    )
    return joined.select(lookup_id, entity_key, ts, *view.key[1:], "feature_time", *view.feature_names)
