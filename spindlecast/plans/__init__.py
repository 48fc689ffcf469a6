"""Named queries over a folder of Parquet tables.

Every query is a function of ``(spark, sf_dir)``, where ``sf_dir`` is the folder that holds the
tables listed in :mod:`spindlecast.sources.tables`. Queries that run a job write its outputs to a
new folder under ``spark.checkpoint.dir`` and read their results back from there.

Each constant ending in ``_SQL`` is a reference implementation of the adjacent query in plain DuckDB
SQL, not optimised for scale. The tests compare each query's result with its reference SQL.
"""
