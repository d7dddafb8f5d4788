"""Structured Streaming jobs that incrementally update saved tables from live feeds.

Log rows can arrive days late and must still be counted. A watermark would drop them, and without
one Spark's state store would grow unbounded, so the jobs keep their state in saved tables instead.
Each micro-batch appends partial aggregates, which are merged on read. Each table commits the batch
ID along with its data, which makes replays idempotent.
"""
