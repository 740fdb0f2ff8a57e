"""Streaming query execution, and jobs that update their results incrementally."""
