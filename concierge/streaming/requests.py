"""Streaming jobs over scoring requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from concierge.operators import ml
from concierge.operators.rows import where_computed
from concierge.streaming.tables import read_batches, write_batch

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"


def read_request_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)


def dedupe_requests(spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Keep each request once, however late it or a retry arrives.

    Retries repeat a row exactly, so they share its day. The output is stored
    by day, and each batch is compared with the days that it holds rows of;
    there is no streaming state that grows. A replayed batch overwrites its own
    folder."""

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["request_id"]).withColumn("day", F.to_date("received_at"))
        known = read_batches(spark, out, before=batch_id)
        if known is not None:
            days = [r["day"] for r in rows.select("day").distinct().collect()]
            same_days = known.where(F.col("day").isin([d for d in days if d is not None]) | F.col("day").isNull())
            rows = rows.join(same_days.select("request_id"), "request_id", "left_anti")
        write_batch(rows, out, batch_id, partition_by=["day"])

    q = (
        read_request_stream(spark, root, max_files_per_trigger)
        .writeStream.foreachBatch(keep_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def score_request_stream(spark: SparkSession, root: str, store: ml.ModelStore, model_name: str, out: str,
                         quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Score requests continuously with the version chosen once, before the
    stream starts. Accepted requests go to ``out``, rejects with their error
    to ``quarantine``; each batch overwrites only its own folders, so a
    replayed batch neither drops nor repeats rows."""
    version, _ = store.serving_version(model_name)
    model = store.load(model_name, version)
    label = f"{model_name}@{version}"

    def score(batch: DataFrame, batch_id: int) -> None:
        conformed = ml.conform_requests(batch).persist()
        scored = ml.predict(model, where_computed(conformed, F.col("error").isNull())).select(
            "request_id", "received_at", "survival_probability", "prediction", F.lit(label).alias("version")
        )
        write_batch(scored, out, batch_id)
        write_batch(conformed.where(F.col("error").isNotNull()).select("request_id", "received_at", "error"),
                    quarantine, batch_id)
        conformed.unpersist()

    q = (
        read_request_stream(spark, root, max_files_per_trigger)
        .writeStream.foreachBatch(score)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
