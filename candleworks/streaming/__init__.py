"""Structured Streaming jobs that read from file sources.

State that fits a single aggregation is kept in Spark's state store. Where data can arrive arbitrarily late, state is
kept in stored tables instead, and each micro-batch reads and writes only the affected date partitions. Every table
records its last committed batch ID, so replaying a batch after a restart is idempotent.
"""
