"""A pass-through streaming job for text lines."""

from flintwork.streaming.job import TableJob


class SavedLines(TableJob):
    """Appends each incoming line, e.g. from a file source, to Parquet exactly once."""
