"""Data source readers and writers."""
