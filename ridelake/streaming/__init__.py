"""Streaming jobs that incrementally update stored tables.

Trips can arrive months late and must still be counted, so state cannot be evicted with a watermark. To avoid
unbounded growth of Spark's state store, each job uses its result table as state: every micro-batch is reduced to
mergeable rows and merged into the affected files.
"""
