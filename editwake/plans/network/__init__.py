"""Graph analysis of revisions, editors and pages."""
