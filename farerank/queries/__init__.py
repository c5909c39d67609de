"""Predefined jobs over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each job module has a matching ``*_sql`` module with equivalent DuckDB SQL queries; the tests compare their results.
"""
