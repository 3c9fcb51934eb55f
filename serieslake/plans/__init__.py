"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables described in ``sources.inputs``. Queries that persist layers write
them to a new lake under ``spark.checkpoint.dir`` and return the data read back from it.

Most queries have a matching ``*_SQL`` constant: a reference implementation in DuckDB SQL, kept as
simple as possible. The tests compare the results of the two.
"""
