"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder holds one Parquet table per input, named as in ``panelcast.sources.schemas``. A query that
runs a job creates a new scratch folder for it and returns the output written there.

Each module has a companion ``<module>_sql`` with reference implementations in DuckDB SQL. These are
written for clarity, not speed, and the tests compare the query results against them.
"""
