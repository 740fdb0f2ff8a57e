"""Ingestion jobs that move changes from the feed to the topic, and from the topic to tables."""
