"""Partition-local routines that run within a single task. The operators handle Spark partitioning and shuffles."""
