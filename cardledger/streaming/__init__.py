"""Structured Streaming jobs that update tables incrementally as rows arrive.

Cards and ledger entries can arrive months late and must still be counted, so no job uses a watermark or
drops late data. Aggregates that scale with the number of programs or reports are kept in Spark's RocksDB
state store. State that scales with the number of cards or feed records is kept in Parquet tables instead.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
