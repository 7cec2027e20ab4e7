"""Built-in analyses over a directory of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Where an analysis can be
expressed in SQL, the matching ``*_sql`` module provides a DuckDB query and tests compare the two.
"""
