"""Predefined queries over a directory of weather tables, each a function of ``(spark, data_dir)``.

Each module has a matching ``*_sql`` module with reference implementations in DuckDB SQL. The tests
compare their results.
"""
