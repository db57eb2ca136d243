"""Named queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also take a ``work_dir``, which defaults to a new scratch directory. Pass
a persistent path to keep the results or resume a run. Each group's ``*_sql`` module holds DuckDB
reference SQL for its exact (non-approximate) queries, which the tests use for expected results.
"""
