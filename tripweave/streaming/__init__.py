"""Structured Streaming jobs that incrementally maintain a table.

By default the jobs set no watermark and accept arbitrarily late rows. Each job keeps its checkpoint and
tables in its own directory, and resumes from the checkpoint when restarted on that directory.
"""
