"""Structured Streaming jobs that incrementally update tables as files arrive.

Like a batch job, each takes `(spark, data_dir, output_dir)`. It processes all new files and returns the updated table,
or runs continuously if `every_seconds` is set. Progress is checkpointed in `output_dir`, so a job can be restarted
without losing or duplicating rows.

Readings can arrive months late and must still be included, so no job sets a watermark, and results do not depend on
the order or batching of rows.
"""
