"""Structured Streaming versions of the batch jobs, processing rows as they land.

Every job takes streaming DataFrames and returns a writer, ready for a trigger and `start()`.
Checkpoints are stored next to the output tables. Writes are idempotent, so replaying a micro-batch
after a crash creates no duplicates.

Late rows are never dropped, so state can never be evicted. Jobs therefore keep their state in
tables instead of Spark's state store, and a micro-batch reads only the days or buckets it affects.
"""
