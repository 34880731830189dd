"""Batch jobs.

Each job takes a SparkSession and the ``source`` location of its input tables and returns a
DataFrame. Jobs that write tables also take a ``warehouse`` location, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``sql`` directory holds equivalent queries for tests.
"""
