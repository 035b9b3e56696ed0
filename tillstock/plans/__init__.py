"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of Parquet ERP tables.

A plan binds a report or job to its input tables and default parameters. Plans that write output
take a ``dest`` directory, which defaults to a new scratch directory. ``sql/`` reimplements each
exact query in DuckDB SQL, as an independent reference that the tests compare against.
"""
