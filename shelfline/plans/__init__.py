"""Predefined queries. Each takes `(spark, data_dir)`, reads Parquet tables from `data_dir` and returns a DataFrame.

The data directory is never written to. A query that modifies tables uses its own scratch database under
`spark.checkpoint.dir`. Where a result can be expressed in SQL, `<module>_sql.py` provides a DuckDB reference
query, and the tests compare the two.
"""
