"""Idempotent batch jobs that incrementally update saved tables from incoming batches."""
