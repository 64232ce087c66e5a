"""Predefined batch jobs.

Every job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write
data accept an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
Any job also accepts a :class:`kinrisk.Catalog` instead of the input directory to specify a store.
"""
