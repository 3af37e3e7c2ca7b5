"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters don't recompute them.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot do that
    with the output of a generator, even one that produces a single row.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
