"""Data warehouse jobs for a metered service, built on the library's operators.

Each job takes a SparkSession and a directory of raw inputs named ``<name>.parquet``, and returns
a DataFrame. Jobs that write tables create a new schema in the cluster's shared directory.
Each module has a companion ``*_sql`` module that defines the expected results in DuckDB SQL.
"""
