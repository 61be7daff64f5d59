"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
folder under ``spark.checkpoint.dir``; call the jobs in ``motortally.plans`` to choose the output
path. The ``*_sql`` modules are independent reference implementations in DuckDB SQL (using
self-joins instead of window functions, for example), and the tests compare the queries with them.
"""
