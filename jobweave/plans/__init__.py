"""Spark jobs, grouped by pipeline stage.

Most modules contain two kinds of function: DataFrame transformations, and a job that takes `(spark, data_dir)`,
reads the input tables and applies the transformations. Jobs that write tables also take `output_dir`.
"""
