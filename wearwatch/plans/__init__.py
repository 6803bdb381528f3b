"""Named queries over a folder of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a write job give it a new output location under the shared ``spark.checkpoint.dir``.
Each query module has a matching ``*_sql`` module with DuckDB reference SQL that the tests compare against.
"""
