"""Jobs that process ``run_messages``, the message log of conversion runs."""

from pyspark.sql import DataFrame, SparkSession

from flintwork.operators.conversion.messages import (
    assemble_final_code,
    get_latest_status,
    route_messages,
)
from flintwork.sources.tables import read_table


def message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages and parse them into kind, subtype, payload and, for log messages, phase."""
    return route_messages(_read_messages(spark, data_dir).distinct())


def run_final_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final cleaned code for each run."""
    return assemble_final_code(_read_messages(spark, data_dir))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each run: its phase, prompts and number of selected snippets."""
    return get_latest_status(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_messages").select(
        "run_id", "seq", "content"
    )
