"""Models trained on the stored changes."""
