"""Numeric parsing and checks that don't fail the job on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_like, trim, when

INTEGER = r"\A *[+-]?[0-9]+ *\z"


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as a bigint. Return null if invalid."""
    return when(regexp_like(text, lit(INTEGER)), trim(text).try_cast("bigint"))


def is_finite(number: Column | str) -> Column:
    """Check that ``number`` is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_even(number: Column | str) -> Column:
    return pmod(number, lit(2)) == 0


def to_wide_decimal(integer: Column) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that products and sums stay exact beyond 64 bits."""
    return integer.cast("decimal(38,0)")
