"""Data sinks: catalog tables, relational databases and Parquet tables."""
