"""Conversions between UTC wall-clock times (``timestamp_ntz``) and instants (``timestamp``).

Watermarks require ``timestamp`` columns. A plain cast would use the session time zone, which shifts window
boundaries and merges or skips an hour at DST transitions. These functions ignore the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, timestamp_micros, unix_micros

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to ``timestamp``, interpreting it as UTC."""
    return timestamp_micros(
        call_function("div", timestamp_ntz - expr(EPOCH), expr(MICROSECOND))
    )


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return expr(EPOCH) + expr(MICROSECOND) * unix_micros(timestamp)
