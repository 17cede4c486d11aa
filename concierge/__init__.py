"""Room-service order analytics on Spark.

Turns hotel order exports (CSV with embedded JSON item lists) into typed,
item-level tables; keeps a current-orders table; serves point-in-time
features; trains, compares and serves survival classifiers with MLlib; and
runs the same work incrementally with Structured Streaming.

Subpackages:

- ``functions``: column expressions (casts, contents repair and parsing,
  name normalisation).
- ``sources``: file listing, CSV / Parquet / JDBC readers and writers.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: whole jobs over a folder of tables, each returning a DataFrame.
- ``streaming``: incremental versions of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
