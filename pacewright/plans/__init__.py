"""Runnable jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also take ``state_dir``, the directory where those tables persist between
runs. If it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.
"""
