"""Batch jobs.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write output also
take an output directory, which defaults to a location under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module of DuckDB reference queries, which are not designed to
scale. The tests compare the Spark results against them.
"""
