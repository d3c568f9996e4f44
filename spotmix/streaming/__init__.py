"""Batch-incremental and Structured Streaming maintenance of current airings, daily sums and features."""
