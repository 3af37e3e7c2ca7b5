"""Parse and aggregate conversion run messages, formatted as ``KIND:PAYLOAD`` or ``prompt:SUBTYPE:PAYLOAD``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    size,
    substring_index,
    when,
)

from flintwork.functions import strict_json
from flintwork.functions.text import substring_after
from flintwork.operators.conversion.replies import with_clean_code
from flintwork.operators.ordering import concat_in_order

# Supported message kinds, and the log keywords that identify a phase, in order of precedence.
MESSAGE_KINDS = ("prompt", "selection", "log", "code")
PHASE_BY_KEYWORD = {"Analyzing": "analyzing", "Generating": "generating"}
INITIAL_PHASE = "starting"


def classify_messages(messages: DataFrame) -> DataFrame:
    """Replace ``content`` with ``kind``, ``subtype``, ``payload`` and ``phase``. Supports streaming DataFrames.

    ``kind`` is null for a message with an unknown prefix, and for a prompt without a subtype.
    """
    prefix, body = col("_prefix"), col("_rest")
    is_prompt = prefix == "prompt"
    is_valid = prefix.isin(*MESSAGE_KINDS) & when(
        is_prompt, body.contains(":")
    ).otherwise(body.isNotNull())
    log_phase = coalesce(
        *[
            when(body.contains(keyword), phase)
            for keyword, phase in PHASE_BY_KEYWORD.items()
        ]
    )
    return (
        messages.withColumns(
            {
                "_prefix": substring_index("content", ":", 1),
                "_rest": substring_after(col("content"), ":"),
            }
        )
        .withColumns(
            {
                "kind": when(is_valid, prefix),
                "subtype": when(is_prompt, substring_index(body, ":", 1)),
                "payload": when(is_prompt, substring_after(body, ":")).otherwise(body),
                "phase": when(prefix == "log", log_phase),
            }
        )
        .drop("content", "_prefix", "_rest")
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Classify messages and drop those without a recognized kind."""
    return classify_messages(messages).filter(col("kind").isNotNull())


def assemble_final_code(messages: DataFrame) -> DataFrame:
    """Return ``n_chunks`` and the cleaned ``code`` for each run. A run without chunks has empty code."""
    runs = concat_in_order(to_chunks(messages), ["run_id"], "seq", "chunk")
    return with_clean_code(runs, "text").select(
        "run_id", col("n_pieces").alias("n_chunks"), "code"
    )


def to_chunks(messages: DataFrame) -> DataFrame:
    """Return ``run_id``, ``seq`` and ``chunk`` for each message. The last two are null for non-code messages."""
    content = col("content")
    is_code = content.startswith("code:")
    return messages.select(
        "run_id",
        when(is_code, col("seq")).alias("seq"),
        when(is_code, substring_after(content, ":")).alias("chunk"),
    )


def get_latest_status(messages: DataFrame) -> DataFrame:
    """Return each run's latest ``phase``, latest prompt of each subtype, and latest parseable selection's size.

    Uses a single aggregation with fixed-size state per run, so out-of-order and duplicate messages do not affect
    the result. Supports streaming DataFrames.
    """

    def latest_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), col("seq")))

    def prompt_payload(subtype: str) -> Column:
        return when(
            (col("kind") == "prompt") & (col("subtype") == subtype), col("payload")
        )

    return (
        classify_messages(messages)
        .withColumn(
            "selection", when(col("kind") == "selection", strict_json.parse("payload"))
        )
        .groupBy("run_id")
        .agg(
            coalesce(latest_non_null(col("phase")), lit(INITIAL_PHASE)).alias("phase"),
            latest_non_null(prompt_payload("selection")).alias("selection_prompt"),
            latest_non_null(prompt_payload("generation")).alias("generation_prompt"),
            latest_non_null(col("selection")).alias("selection"),
        )
        .withColumn(
            "n_selected",
            size(strict_json.extract_string_elements(col("selection"))).cast("bigint"),
        )
        .drop("selection")
    )
