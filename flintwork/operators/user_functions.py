"""Map, filter, flat-map and reduce operators for user-defined Python functions.

Prefer column expressions, and use these operators only for logic they cannot express.
Rows are sent to Python as Arrow batches and functions receive native Python values, so 64-bit integers stay exact.
Unlike scalar UDFs, which Spark may re-evaluate or reorder, each function runs once per input row.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise, repeat
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flintwork.session import get_shuffle_partitions
from flintwork.sizing import is_small

ROWS_PER_BATCH = 10_000


def map_values(
    df: DataFrame, func: Callable[..., Any], input_cols: Sequence[str], output_ddl: str
) -> DataFrame:
    """Add a column computed by calling ``func`` with the values of ``input_cols``.

    ``output_ddl`` declares the new column, for example ``"length int"``. Nulls are passed as ``None``.
    """
    (field,) = StructType.fromDDL(output_ddl)
    arrow_field = to_arrow_schema(StructType([field])).field(0)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [func(*args) for args in _iter_tuples(batch, input_cols)]
            yield batch.append_column(arrow_field, pa.array(results, arrow_field.type))

    return df.mapInArrow(map_batches, StructType([*df.schema, field]))


def filter_rows(
    df: DataFrame, predicate: Callable[..., Any], input_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``input_cols`` values make ``predicate`` truthy. Nulls are passed as ``None``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = [bool(predicate(*args)) for args in _iter_tuples(batch, input_cols)]
            yield batch.filter(pa.array(mask, pa.bool_()))

    return df.mapInArrow(filter_batches, df.schema)


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[Any]],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str] = (),
    batch_size: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Call ``func`` with the values of ``input_cols`` and emit one row per item it produces.

    ``output_ddl`` declares the new columns, which follow the ``keep`` columns. Items are tuples, or scalars
    for a single column. They are emitted lazily in batches of ``batch_size``, so one input row can produce
    any number of them.
    """
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_args = enumerate(_iter_tuples(batch, input_cols))
            results = (
                (row_index, item)
                for row_index, args in indexed_args
                for item in func(*args)
            )
            for chunk in batched(results, batch_size):
                row_indices, items = zip(*chunk)
                passthrough = [batch[name].take(pa.array(row_indices)) for name in keep]
                yield pa.record_batch(
                    passthrough + _to_arrow_arrays(items, arrow_schema.types),
                    [*keep, *arrow_schema.names],
                )

    projected = df.select(*dict.fromkeys([*keep, *input_cols]))
    return projected.mapInArrow(
        flat_map_batches,
        StructType([*(df.schema[name] for name in keep), *output_schema]),
    )


def reduce_by_key(
    df: DataFrame,
    func: Callable[[Any, Any], Any],
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Reduce ``value_cols`` per key with an associative, commutative ``func``. Null is a valid key.

    The function takes and returns tuples of the value columns, or scalars for a single column.
    Rows are combined map-side first, so each task shuffles at most one row per key regardless of skew.
    """
    partial = reduce_within_partitions(df, func, keys, value_cols)
    return reduce_within_partitions(partial.repartition(*keys), func, keys, value_cols)


def reduce_all(
    df: DataFrame, func: Callable[[Any, Any], Any], value_cols: Sequence[str]
) -> DataFrame:
    """Reduce all rows to one, as ``reduce_by_key`` does per key. Empty input produces empty output.

    Partial results are combined with a tree reduction, so the final task receives only a few rows.
    """
    partial = reduce_within_partitions(df, func, [], value_cols)
    if not is_small(df):
        n_partitions = math.isqrt(get_shuffle_partitions(df.sparkSession))
        partial = reduce_within_partitions(
            partial.repartition(n_partitions), func, [], value_cols
        )
    return reduce_within_partitions(partial.repartition(1), func, [], value_cols)


def reduce_within_partitions(
    df: DataFrame,
    func: Callable[[Any, Any], Any],
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Reduce each partition to one row per key, without a shuffle.

    Spark sorts the partition, spilling to disk if necessary, so Python holds only one accumulator at a time.
    """
    df = (
        df.select(*keys, *value_cols).sortWithinPartitions(*keys)
        if keys
        else df.select(*value_cols)
    )
    schema = df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    key_types = arrow_schema.types[: len(keys)]
    value_types = arrow_schema.types[len(keys) :]

    def iter_key_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Any]]:
        for batch in batches:
            key_tuples = (
                zip(*[_to_grouping_keys(batch[name]) for name in keys])
                if keys
                else repeat(())
            )
            items = (
                _iter_tuples(batch, value_cols)
                if len(value_cols) > 1
                else _to_python(batch[value_cols[0]])
            )
            yield from zip(key_tuples, items)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_key_values(batches), key=itemgetter(0))
        reduced = (
            (key, reduce(func, map(itemgetter(1), group))) for key, group in groups
        )
        for chunk in batched(reduced, ROWS_PER_BATCH):
            key_tuples, items = zip(*chunk)
            key_arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(zip(*key_tuples), key_types)
            ]
            yield pa.record_batch(
                key_arrays + _to_arrow_arrays(items, value_types), schema=arrow_schema
            )

    return df.mapInArrow(reduce_batches, schema)


def _to_python(column: pa.Array) -> list:
    """Convert an Arrow array to Python values, using an equivalent NumPy fast path for the most common types."""
    dtype = column.type
    is_timestamp_ntz = pa.types.is_timestamp(dtype) and dtype.tz is None
    if (
        pa.types.is_string(dtype)
        or is_timestamp_ntz
        or (pa.types.is_integer(dtype) and not column.null_count)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_list(dtype) and not column.null_count:
        elements = _to_python(column.values)
        return [
            elements[start:end] for start, end in pairwise(_to_python(column.offsets))
        ]
    return column.to_pylist()


def _to_grouping_keys(column: pa.Array) -> list:
    """Convert a key column to Python values that match Spark's grouping semantics.

    NaNs are normalized to ``math.nan``, because tuples containing the same NaN object compare equal.
    """
    values = _to_python(column)
    if pa.types.is_floating(column.type):
        return [math.nan if value != value else value for value in values]
    return values


def _iter_tuples(batch: pa.RecordBatch, column_names: Sequence[str]) -> Iterator[tuple]:
    return zip(*[_to_python(batch[name]) for name in column_names])


def _to_arrow_arrays(
    items: Sequence[Any], types: Sequence[pa.DataType]
) -> list[pa.Array]:
    columns = zip(*items, strict=True) if len(types) > 1 else [items]
    return [
        pa.array(column, dtype) for column, dtype in zip(columns, types, strict=True)
    ]
