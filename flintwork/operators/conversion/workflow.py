"""End-to-end conversion workflow (snippet selection, then code generation) over requests and model replies."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from flintwork.functions import strict_json
from flintwork.functions.text import fill_template, null_to_empty
from flintwork.operators.conversion import prompts, selection
from flintwork.operators.conversion.catalog import build_catalog_listings
from flintwork.operators.conversion.replies import (
    extract_code_chunks,
    reassemble_replies,
    with_clean_code,
)
from flintwork.operators.ordering import concat_in_order, with_position
from flintwork.operators.skew import lookup_join
from flintwork.sizing import materialize_if_large


@dataclass(frozen=True)
class ConversionTemplates:
    """Prompt templates and log messages for a conversion."""

    selection_template: str = prompts.SELECTION_TEMPLATE
    generation_template: str = prompts.GENERATION_TEMPLATE
    snippet_template: str = prompts.SNIPPET_TEMPLATE
    analyzing: str = "Analyzing"
    unparsed: str = "Could not parse"
    selected: str = "Selected snippets: {names}"
    nothing_selected: str = "No specific snippets selected"
    generating: str = "Generating"


class Conversion:
    """Derive prompts, results and message logs from requests, a snippet catalog and model replies.

    Empty requests are skipped. A request with a missing or unparseable selection proceeds with no snippets.
    Replies to unknown requests are ignored.
    """

    def __init__(
        self,
        requests: DataFrame,
        catalog: DataFrame,
        replies: DataFrame,
        wording: ConversionTemplates = ConversionTemplates(),
    ):
        self.requests = selection.filter_nonempty_requests(requests)
        self.catalog = catalog
        self.replies = replies
        self.wording = wording

    @cached_property
    def selections(self) -> DataFrame:
        return materialize_if_large(selection.parse_selections(self.replies))

    @cached_property
    def chosen(self) -> DataFrame:
        return materialize_if_large(
            selection.get_selected_names(self.requests, self.selections)
        )

    @cached_property
    def selected(self) -> DataFrame:
        return selection.get_selected_entries(self.chosen, self.catalog)

    def generation_prompts(self) -> DataFrame:
        """Return ``request_id``, ``n_snippets`` and the code generation ``prompt`` for each request."""
        return self._with_generation_prompt(self.requests, "prompt").select(
            "request_id", "n_snippets", "prompt"
        )

    def results(self) -> DataFrame:
        """Return each request's selection ``parsed`` flag, matched ``snippets`` and cleaned ``code``."""
        snippet_names = concat_in_order(
            self.selected, ["request_id"], "pos", "name", "\n"
        )
        code = with_clean_code(reassemble_replies(self.replies), "reply").select(
            "request_id", "code"
        )
        return (
            self.requests.join(self.selections, "request_id", "left")
            .join(snippet_names, "request_id", "left")
            .join(code, "request_id", "left")
            .select(
                "request_id",
                "parsed",
                zeroifnull("n_pieces").alias("n_snippets"),
                null_to_empty("text").alias("snippets"),
                null_to_empty("code").alias("code"),
            )
        )

    def messages(self) -> DataFrame:
        """Return each request's log as ``request_id``, ``seq`` and ``content``: step messages, then code chunks."""
        with_prompts = prompts.with_selection_prompt(
            self.requests,
            build_catalog_listings(self.catalog),
            self.wording.selection_template,
            "selection_prompt",
        )
        with_selections = with_prompts.join(self.selections, "request_id", "left")
        step_messages = self._with_generation_prompt(
            with_selections, "generation_prompt"
        ).select(
            "request_id",
            posexplode(array_compact(array(*self._steps()))).alias("seq", "content"),
        )

        n_steps = len(self._steps()) - when(col("parsed"), 1).otherwise(0)
        offsets = self.requests.join(self.selections, "request_id", "left").select(
            "request_id", n_steps.alias("start")
        )
        chunks = materialize_if_large(
            extract_code_chunks(self.replies).dropna().distinct()
        )
        indexed_chunks = with_position(chunks, ["request_id"], ["seq"], "number")
        code_messages = lookup_join(indexed_chunks, offsets, ["request_id"]).select(
            "request_id",
            (col("start") + col("number")).alias("seq"),
            _format_message("code", col("content")).alias("content"),
        )
        return step_messages.unionByName(code_messages)

    def _steps(self) -> list[Column]:
        """Build the messages that precede the code. Only the selection parse warning can be null."""
        templates = self.wording
        names = coalesce("names", array())
        selection_log = when(
            size(names) > 0,
            fill_template(templates.selected, names=array_join(names, ", ")),
        )
        return [
            _format_message("log", lit(templates.analyzing)),
            _format_message("prompt:selection", col("selection_prompt")),
            when(col("parsed"), None).otherwise(
                _format_message("log", lit(templates.unparsed))
            ),
            _format_message("selection", strict_json.to_ascii_array(names)),
            _format_message("log", selection_log.otherwise(templates.nothing_selected)),
            _format_message("log", lit(templates.generating)),
            _format_message("prompt:generation", col("generation_prompt")),
        ]

    def _with_generation_prompt(
        self, requests: DataFrame, output_col: str
    ) -> DataFrame:
        return prompts.with_generation_prompt(
            requests,
            self.selected,
            self.wording.generation_template,
            self.wording.snippet_template,
            output_col,
        )


def _format_message(prefix: str, payload: Column) -> Column:
    return concat(lit(f"{prefix}:"), payload)
