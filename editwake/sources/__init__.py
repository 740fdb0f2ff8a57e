"""Data sources: the HTTP feed, topics and Parquet directories."""
