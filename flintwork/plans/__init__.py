"""Predefined jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Jobs that write data accept an optional ``output`` path, defaulting to shared scratch space that lasts for
the lifetime of the application. Each module's ``*_sql`` companion contains the equivalent DuckDB SQL.
"""
