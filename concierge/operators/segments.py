"""Guest segments by how recently, how often and for how much guests order."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window, functions as F

from concierge.workspace import checkpointed

MEASURES = ["recency_days", "orders", "spend"]


def guest_measures(summary: DataFrame) -> DataFrame:
    """``summary`` rows (customer_seq, orders, spend, last_order) with the days
    from the last order to the latest of all, and the scaled logarithm of each
    measure as ``scaled_<measure>``: mean 0 and deviation 1, or 0 if constant."""
    guests = summary.where("customer_seq is not null and last_order is not null")
    latest = guests.agg(F.max(F.to_date("last_order"))).scalar()
    guests = guests.select("customer_seq", F.date_diff(latest, F.to_date("last_order")).alias("recency_days"), "orders", "spend")
    logs = guests.withColumns({f"log_{m}": F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")) for m in MEASURES})
    stats = logs.agg(*(f(f"log_{m}").alias(f"{n}_{m}") for m in MEASURES for n, f in (("mean", F.avg), ("dev", F.stddev_pop)))).first()

    def scaled(m: str) -> F.Column:
        mean, deviation = stats[f"mean_{m}"], stats[f"dev_{m}"]
        return (F.col(f"log_{m}") - mean) / deviation if deviation and deviation > 1e-12 else F.lit(0.0)

    return logs.select("customer_seq", *MEASURES, *(scaled(m).alias(f"scaled_{m}") for m in MEASURES))


def guest_segments(summary: DataFrame, segments: int = 5, starts: int = 5, seed: int = 42) -> DataFrame:
    """K-means segments of guests, numbered by descending mean spend. The best of
    several starts counts. With no more different guests than ``segments``, each
    kind is a segment of its own."""
    guests = checkpointed(guest_measures(summary))
    scaled = [f"scaled_{m}" for m in MEASURES]
    kinds = guests.select(*scaled).distinct().limit(segments + 1).collect()
    if len(kinds) <= segments:
        own = {tuple(k): i for i, k in enumerate(kinds)}
        cluster = F.lit(-1)
        for values, i in own.items():
            same = [F.col(c) == F.lit(v) for c, v in zip(scaled, values, strict=True)]
            cluster = F.when(same[0] & same[1] & same[2], i).otherwise(cluster)
        placed = guests.withColumn("cluster", cluster)
    else:
        vector = VectorAssembler(inputCols=scaled, outputCol="features")
        fits = [
            Pipeline(stages=[vector, KMeans(k=segments, maxIter=100, tol=1e-6, seed=seed + i, predictionCol="cluster")]).fit(guests)
            for i in range(starts)
        ]
        full = [f for f in fits if len(f.stages[1].clusterCenters()) == segments] or fits
        placed = min(full, key=lambda f: f.stages[1].summary.trainingCost).transform(guests)
    # One row per segment is left to rank.
    by_spend = Window.orderBy(F.desc("mean_spend"), "first_guest")
    ranks = placed.groupBy("cluster").agg(F.avg("spend").alias("mean_spend"), F.min("customer_seq").alias("first_guest"))
    ranks = ranks.select("cluster", F.row_number().over(by_spend).alias("segment"))
    return placed.join(F.broadcast(ranks), "cluster").select("customer_seq", *MEASURES, "segment")
