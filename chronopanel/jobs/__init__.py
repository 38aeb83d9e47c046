"""Batch jobs that write tables and reports.

Each job takes `(spark, data_dir, output_dir)`, writes to subdirectories of `output_dir`, and returns its main result.
If `output_dir` is omitted, it writes to a new directory under `spark.checkpoint.dir`. All jobs are safe to rerun.
"""
