"""Predefined queries over a directory of Parquet exports, each taking ``(spark, data_dir)``.

Each module has a ``_sql`` counterpart with equivalent DuckDB SQL, written for readability rather
than scale. The tests compare the two.
"""
