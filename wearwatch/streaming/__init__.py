"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes ``(spark, data_dir, out_dir, pace)`` and returns its output table. Restarting with
the same ``out_dir`` resumes from the checkpoint. No job sets a watermark, so late data is never
dropped.
"""
