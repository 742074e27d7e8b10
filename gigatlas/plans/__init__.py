"""Runnable jobs: each reads tables from a data directory, applies operators and returns a DataFrame.

Every job is called as ``job(spark, data_dir, settings)``. Jobs that write output also accept
``out_dir``, which defaults to a new scratch directory. The ``sql`` directory holds reference
implementations in plain DuckDB SQL, and the tests compare the results of the two.
"""
