"""Backfill, compaction and repair jobs for the stored table and the topic."""
