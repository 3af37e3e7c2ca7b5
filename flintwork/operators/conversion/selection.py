"""Parse the snippet names selected by the model and match them to catalog entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from flintwork.functions import strict_json
from flintwork.functions.text import strip
from flintwork.operators.ordering import with_position
from flintwork.operators.skew import lookup_join, many_to_many_join
from flintwork.sizing import materialize_if_large

# The JSON key for the selected names, and the Markdown fence that models often wrap JSON in.
SELECTION_KEY = "selected_snippets"
# An unclosed fence consumes the remaining text, so the regex does not rescan it for each later fence.
JSON_FENCE = "(?s)```json\n(.*?)\n```|(```json\n.*)"

ENTRY_JOIN_KEYS = ["library_id", "name"]


def filter_nonempty_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with null or empty text. Whitespace-only requests are kept."""
    return requests.filter(col("request") != "")


def filter_selection_replies(replies: DataFrame) -> DataFrame:
    """Return the selection replies, without deduplicating."""
    return replies.filter((col("stage") == "selection") & (col("seq") == 0))


def parse_selections(
    replies: DataFrame, key: str = SELECTION_KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse selection replies into ``request_id``, ``parsed`` and a ``names`` array, plus the ``keep`` columns.

    ``parsed`` is true if the reply is exactly one JSON object after removing fences. A reply without an
    array under ``key`` selects nothing. Replies are deduplicated by ``request_id``.
    """
    reply = col("_reply")
    return (
        filter_selection_replies(replies)
        .select("request_id", "content", *keep)
        .dropDuplicates(["request_id"])
        .withColumn(
            "_reply",
            strict_json.parse(strip(regexp_replace("content", JSON_FENCE, "$1$2"))),
        )
        .select(
            "request_id",
            strict_json.is_object(reply).alias("parsed"),
            strict_json.extract_string_elements(strict_json.member(reply, key)).alias(
                "names"
            ),
            *keep,
        )
    )


def explode_names(selections: DataFrame) -> DataFrame:
    """Explode ``names`` into ``pos`` and ``name``. An empty selection yields one row with both set to null."""
    other_cols = selections.drop("request_id", "names").columns
    return selections.select(
        "request_id", posexplode_outer("names").alias("pos", "name"), *other_cols
    )


def get_selected_names(requests: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per request and distinct selected ``name``, with ``n_mentions`` but no request text."""
    mentions = selections.select(
        "request_id", explode_outer("names").alias("name")
    ).dropna()
    mention_counts = mentions.groupBy("request_id", "name").agg(
        count("*").alias("n_mentions")
    )
    return mention_counts.join(requests.drop("request"), "request_id")


def get_selected_entries(selected_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each selected name to all matching catalog entries in the request's library."""
    return many_to_many_join(selected_names, catalog, ENTRY_JOIN_KEYS)


def find_unknown_names(selected_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the selected names with no matching entry in the request's library."""
    return lookup_join(
        selected_names,
        catalog.select(*ENTRY_JOIN_KEYS).distinct(),
        ENTRY_JOIN_KEYS,
        "left_anti",
    )


def find_unused_entries(selected_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog entries not selected by any request for their library."""
    return lookup_join(
        catalog,
        selected_names.select(*ENTRY_JOIN_KEYS).distinct(),
        ENTRY_JOIN_KEYS,
        "left_anti",
    )


def aggregate_entry_usage(selected_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the selected catalog entries with ``n_requests`` and ``last_used_at``."""
    usage = selected_names.groupBy(*ENTRY_JOIN_KEYS).agg(
        count("*").alias("n_requests"), F.max("submitted_at").alias("last_used_at")
    )
    return lookup_join(catalog, usage, ENTRY_JOIN_KEYS)


def order_selected_first(
    requests: DataFrame, selected_names: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each request's full catalog with a zero-based ``place``: ``selected`` entries first, then by name.

    The result has one row per request and entry, so it is never sorted or shuffled. Instead, each catalog is
    ranked by name once, and each request collects its selected rank ranges, at most one per name in its
    reply. An entry's ``place`` is derived from the number of selected ranks below its own.
    """
    entries = catalog.select("library_id", "pos", "name")
    ranked = materialize_if_large(
        with_position(entries, ["library_id"], ["name", "pos"], "rank")
    )
    rank_spans = ranked.groupBy(*ENTRY_JOIN_KEYS).agg(
        F.min("rank").alias("start"), count("*").alias("length")
    )
    selected_spans = (
        lookup_join(selected_names, rank_spans, ENTRY_JOIN_KEYS)
        .groupBy("request_id")
        .agg(
            collect_list(struct("start", "length")).alias("spans"),
            F.sum("length").alias("n_selected"),
        )
    )
    requests_with_spans = requests.select("request_id", "library_id").join(
        selected_spans, "request_id", "left"
    )

    def count_selected_below(rank: Column) -> Column:
        def add_span_count(acc: Column, span: Column) -> Column:
            return acc + least(greatest(rank - span["start"], lit(0)), span["length"])

        return zeroifnull(aggregate("spans", lit(0).cast("bigint"), add_span_count))

    rank = col("rank")
    n_selected_below = col("below")
    is_selected = col("selected")
    position = when(is_selected, n_selected_below).otherwise(
        zeroifnull("n_selected") + rank - n_selected_below
    )
    return (
        many_to_many_join(requests_with_spans, ranked, ["library_id"])
        .withColumn("below", count_selected_below(rank))
        .withColumn("selected", count_selected_below(rank + 1) > n_selected_below)
        .select(
            "request_id", position.cast("int").alias("place"), "pos", "name", "selected"
        )
    )
