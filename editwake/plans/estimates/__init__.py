"""Approximate queries over summaries that are much smaller than the table."""
