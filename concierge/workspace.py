"""Where jobs keep intermediate tables, models and streaming checkpoints.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
each job run takes a fresh subfolder of it, so concurrent runs never share
state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for job state."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Only a local-mode session (one machine, as in tests) that names none
    gets a fresh temporary folder; a cluster session must name one."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        d = sc.getCheckpointDir()
    if not d:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/concierge/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder
    and read back, so that steps that use it twice neither recompute it nor
    depend on any one executor."""
    path = f"{run_dir(df.sparkSession, job)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder for state that later runs reuse (such as a model store)."""
    return f"{shared_dir(spark)}/concierge/{job}-{uuid.uuid5(uuid.NAMESPACE_URL, key).hex[:12]}"
