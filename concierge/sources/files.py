"""Order CSV exports on any Hadoop file system, and the Parquet snapshots the
weekly job writes.

An export folder holds one CSV file per week (plus backfill folders). Files
are found by name: only names ending in '.csv' (case-sensitive) count, so
'.CSV' and '.csv.bak' files are left alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from concierge.schemas import RAW_ORDER_SCHEMA

CSV_GLOB = "*.csv"

# An empty cell is null, while a quoted empty string ("") stays an empty
# string: Spark maps the null token to null, so it is set to a character that
# never forms a whole cell.
CSV_NULL_TOKEN = "\u0000"

# How order exports are read, by batch jobs and streams alike.
ORDER_CSV = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "nullValue": CSV_NULL_TOKEN,
    "enforceSchema": "false", "mode": "FAILFAST", "recursiveFileLookup": "true", "pathGlobFilter": CSV_GLOB,
}


class NoInputFiles(FileNotFoundError):
    """The export folder holds no file to process."""


def relative_path(path_col: F.Column, root: str) -> F.Column:
    """Path relative to ``root``, whatever URI scheme the listing adds."""
    root_path = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_replace(path_col, r"^.*?\Q" + root_path + r"\E/", "")


def scanned_file(root: str) -> F.Column:
    """The file of each scanned row, relative to ``root``. Scans report it
    percent-encoded, with '+' standing for itself."""
    return relative_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), root)


def list_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root``, searched recursively, whose name ends in '.csv'.

    Lists through Spark's file index (distributed for large folders) and
    reads no file content. Raises ``NoInputFiles`` when nothing matches."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", CSV_GLOB)
        .load(root)
        .select(F.col("path"))
    )
    out = listing.select(relative_path(F.col("path"), root).alias("path"))
    if out.isEmpty():
        raise NoInputFiles(f"no .csv file under {root}")
    return out


def read_orders_csv(spark: SparkSession, root: str, schema=RAW_ORDER_SCHEMA) -> DataFrame:
    """Every '.csv' file under ``root`` (recursively) with one declared
    all-text schema: header row, cells spanning lines, '""' as the quote
    escape. Adds ``source_file``, the path relative to ``root``.

    A header whose columns differ from the schema fails the scan instead of
    mixing columns silently. Fails when the folder holds no '.csv' file."""
    list_csv_files(spark, root)
    return (
        spark.read.schema(schema).options(**ORDER_CSV).csv(root)
        .withColumn("source_file", scanned_file(root))
    )


def snapshot_path(root: str, run_date: dt.date | str) -> str:
    d = run_date if isinstance(run_date, str) else run_date.strftime("%Y-%m-%d")
    return f"{root.rstrip('/')}/run_date={d}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's view of ``path``: its file system and path object."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark._jsc.hadoopConfiguration()), there


def exists(spark: SparkSession, path: str) -> bool:
    fs, there = _file_system(spark, path)
    return fs.exists(there)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if it is absent."""
    fs, there = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(there)] if fs.exists(there) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files in the folder ``path``."""
    fs, there = _file_system(spark, path)
    return fs.getContentSummary(there).getLength()


def write_unfinished(df: DataFrame, root: str) -> str:
    """Write ``df`` under ``root`` in a new folder that readers of ``root``
    ignore. Returns the folder, for ``publish``."""
    path = f"{root.rstrip('/')}/.unfinished-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def publish(spark: SparkSession, unfinished: str, path: str) -> None:
    """Give a finished folder its name; fails when the name is taken."""
    fs, source = _file_system(spark, unfinished)
    _, target = _file_system(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def write_snapshot(df: DataFrame, root: str, run_date: dt.date | str) -> str:
    """Write ``df`` as Parquet under ``root/run_date=<yyyy-MM-dd>``, all at
    once; fails when that folder exists. Returns the folder."""
    path = snapshot_path(root, run_date)
    if exists(df.sparkSession, path):
        raise FileExistsError(path)
    publish(df.sparkSession, write_unfinished(df, root), path)
    return path


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot under ``root``, with ``run_date`` from the folder names
    (partition discovery, so a filter on run_date prunes folders)."""
    return spark.read.parquet(root)


def read_feature_source(spark: SparkSession, root: str) -> DataFrame:
    """The feature view's source: every weekly snapshot under ``root``."""
    return read_snapshots(spark, root)


def read_training_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """Labelled training rows from CSV files with a header.

    With ``types`` (column name to Spark type), exactly those columns are
    returned, found by name; a cell that does not fit its type is null, and one
    scan does. Without, all columns are, with inferred types, which takes a scan
    of its own. Text keeps its blanks either way; an empty cell is null."""
    reader = spark.read.option("header", "true").option("escape", '"')
    if types is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.csv(path).select(*(F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()))
