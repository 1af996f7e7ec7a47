"""Predefined queries over a directory of tables. Each is a function taking ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a test reference.
"""
