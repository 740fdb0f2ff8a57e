"""End-to-end jobs: ingestion, table maintenance, audits and reports."""
