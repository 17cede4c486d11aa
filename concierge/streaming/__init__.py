"""Incremental versions of the jobs with Structured Streaming.

Every query checkpoints, so a stop at any point and a restart neither loses
nor repeats input. Sinks are either Spark's exactly-once Parquet file sink
or ``foreachBatch`` writers that overwrite the folder of their own batch id,
which makes a replayed batch idempotent.
"""
