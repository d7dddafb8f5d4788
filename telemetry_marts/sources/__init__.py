"""Readers for raw feeds, listing exports and log exports, using their declared schemas."""
