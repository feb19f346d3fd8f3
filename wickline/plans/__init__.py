"""Batch jobs: each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write also take an ``output_dir``. If it is omitted, they publish to a new directory under
``spark.checkpoint.dir``, making it a dry run that does not affect later jobs.
"""
