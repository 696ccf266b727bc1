"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, which defaults to a new directory on shared storage. The ``sql`` directory contains
equivalent DuckDB SQL queries, one file per job, and the tests compare the results of the two.
"""
