"""Predefined queries over a directory of sensor tables. See the README for table descriptions.

Each query takes a Spark session and the data directory, and returns a DataFrame. Queries that write results also take
an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. Where a result can be
expressed in SQL, a constant next to the query holds the DuckDB equivalent, and the tests check that the two match.
"""
