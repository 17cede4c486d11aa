"""Whole jobs over a folder of tables. Each takes ``(spark, tables_dir)``
and returns a DataFrame, leaving the action to the caller."""
