"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

The data directory stores each input as ``<table>.parquet``. Queries that run a job write to a new
directory under ``spark.checkpoint.dir`` and return the stored output. Queries that can be expressed
in plain SQL have a ``.sql`` file of the same name alongside them, and the tests compare the results.
"""
