"""Streaming jobs that incrementally update output tables as input files arrive.

Records can arrive more than a year late and must still be counted, so no job uses a watermark.
Deduplication keys and running totals are kept in Spark's state store, and every sink is idempotent.
For large feeds, use the RocksDB state store to keep that state off the heap.
"""
