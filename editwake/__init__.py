"""Ingest, repair and analyse a wiki's feed of recent changes on Apache Spark."""
