"""Structured Streaming jobs that update stored tables as rows arrive.

Deduplication and aggregation use Spark's checkpointed state, and each micro-batch writes its
updated rows to plain Parquet tables. Rows can arrive months late and must not be dropped, so there
is no watermark and the state is kept on disk in RocksDB.
"""
