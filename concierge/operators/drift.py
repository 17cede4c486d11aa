"""Whether scoring requests still look like the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from concierge.schemas import TRAINING_FEATURES

#: Features cut into tenths of the training rows; the others have one bin per value.
CONTINUOUS = ("Age", "Fare")


def _value_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows per feature and value, and ``keys``."""
    values = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in TRAINING_FEATURES]
    return rows.select(*keys, F.inline(F.array(*values))).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def _edges(counts: DataFrame) -> DataFrame:
    """Per continuous feature, its distinct values at each tenth of the rows."""
    upto = F.sum("n").over(Window.partitionBy("feature").orderBy("value"))
    total = F.sum("n").over(Window.partitionBy("feature"))
    ranked = counts.where(F.col("feature").isin(*CONTINUOUS)).withColumns({"upto": upto, "total": total})
    rank = "(k * total + 9) div 10"
    is_edge = F.expr(f"exists(sequence(1, 9), k -> {rank} > upto - n and {rank} <= upto)")
    return ranked.where(is_edge).groupBy("feature").agg(F.collect_list("value").alias("edges"))


def _binned(counts: DataFrame, edges: DataFrame, *keys: str) -> DataFrame:
    below = F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("value"))), F.lit(0)).cast("double")
    bin_of = F.when(F.col("feature").isin(*CONTINUOUS), below).otherwise(F.col("value"))
    return counts.join(edges, "feature", "left").groupBy(*keys, "feature", bin_of.alias("bin")).agg(F.sum("n").alias("n"))


def training_serving_skew(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Per calendar month of accepted requests and feature: both means and the
    population stability index. Retries of a request count once. Every bin
    counts one row more than it has, so that empty ones have a share too."""
    accepted = requests.where(F.col("error").isNull()).distinct()
    asked = _value_counts(accepted.withColumn("month", F.trunc("received_at", "month")), "month")
    trained = _value_counts(training)
    edges = _edges(trained)
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    months = asked.groupBy("month", "feature").agg(F.sum("n").alias("requests"), mean.alias("serving_mean"))

    places = F.sequence(F.lit(0), F.size("edges")).cast("array<double>")
    every_bin = edges.select("feature", F.explode(places).alias("bin"), F.lit(0).alias("n"))
    known = _binned(trained, edges).unionByName(every_bin).groupBy("feature", "bin").agg(F.sum("n").alias("t"))
    bins = months.select("month", "feature").join(known, "feature").join(
        _binned(asked, edges, "month").withColumnRenamed("n", "s"), ["month", "feature", "bin"], "full"
    )
    s, t = (F.coalesce(c, F.lit(0)) + 1 for c in ("s", "t"))
    # Both sides' shares add up to 1, so their totals drop out of the logarithm.
    ratio = F.ln(s / t)
    psi = F.sum(s * ratio) / F.sum(s) - F.sum(t * ratio) / F.sum(t)
    return (
        months.join(bins.groupBy("month", "feature").agg(F.greatest(psi, F.lit(0.0)).alias("psi")), ["month", "feature"])
        .join(trained.groupBy("feature").agg(mean.alias("training_mean")), "feature", "left")
        .select("month", "feature", "requests", "training_mean", "serving_mean", "psi")
    )
