"""Predefined queries and end-to-end jobs.

A query takes ``(spark, data_dir)``, reads the Parquet tables in that directory and returns a DataFrame. A ``run_...``
job takes its inputs and output directory as explicit arguments.
"""
