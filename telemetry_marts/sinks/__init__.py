"""Atomic table writes, so that an interrupted job never leaves a table partially written."""
