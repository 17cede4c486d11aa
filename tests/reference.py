"""Run DuckDB reference SQL over a folder of Parquet tables and compare with
Spark results as multisets of rows."""

import decimal
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir):
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def _near(a, b):
    """Equal but for floats that were rounded to either side of a tie."""
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5e-6) for x, y in zip(a, b, strict=True))


def assert_same(spark_df, con, sql):
    rel = con.sql(sql)
    assert spark_df.columns == rel.columns
    got, want = Counter(rows_of(spark_df.collect())), Counter(rows_of(rel.fetchall()))
    only_spark, only_duck = (sorted((a - b).elements(), key=repr) for a, b in ((got, want), (want, got)))
    if len(only_spark) != len(only_duck) or not all(map(_near, only_spark, only_duck)):
        raise AssertionError(
            f"{got.total()} vs {want.total()} rows; spark only {only_spark[:3]}; reference only {only_duck[:3]}"
        )
