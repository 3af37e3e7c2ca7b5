"""Tuning decisions based on a DataFrame's estimated size. Estimating the size does not trigger a Spark job."""

from pyspark.sql import DataFrame

from flintwork.storage import materialize

# Below this many input bytes per core, the cost of an extra stage outweighs the gain in parallelism.
MIN_BYTES_PER_CORE = 16 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of ``df``, or a very large value if Spark has no estimate."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold."""
    return estimate_input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def will_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer estimates ``df`` to be small enough for an automatic broadcast join."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse if its input is large. Small inputs are cheaper to recompute."""
    return df if is_small(df) else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before expensive per-row work if its files are too small to split across cores.

    Larger inputs already keep every core busy, and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = _get_sql_conf(df).filesOpenCostInBytes()
    should_repartition = (
        MIN_BYTES_PER_CORE < estimate_input_bytes(df) / num_cores < min_split_bytes / 2
    )
    return df.repartition(num_cores) if should_repartition else df


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
