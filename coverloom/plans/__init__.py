"""Predefined queries over a directory of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Functions that run
a job give it a new directory under ``spark.checkpoint.dir`` and return its output. The ``*_sql``
modules define equivalent DuckDB SQL queries, which the tests use as reference results.
"""
