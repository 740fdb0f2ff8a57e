"""Data quality audits for missing, duplicate or corrupt data in the feed, topic and table."""
