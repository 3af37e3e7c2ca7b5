"""Build the selection and generation prompts. Inserted text is never escaped, so a prompt may not be valid XML."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from flintwork.functions.text import fill_template
from flintwork.operators.ordering import concat_in_order
from flintwork.operators.skew import lookup_join

# Default templates for both prompts, and for each snippet in the generation prompt.
SELECTION_TEMPLATE = (
    "<prompt>\n"
    "<user_request><![CDATA[\n{request}\n]]></user_request>\n"
    "<available_snippets>\n{listing}\n</available_snippets>\n"
    "</prompt>"
)
GENERATION_TEMPLATE = (
    "<prompt>\n"
    "<user_request><![CDATA[\n{request}\n]]></user_request>\n"
    "<reference_snippets>\n{context}\n</reference_snippets>\n"
    "</prompt>"
)
SNIPPET_TEMPLATE = '<snippet name="{name}"><![CDATA[\n{body}\n]]></snippet>'


def with_selection_prompt(
    requests: DataFrame,
    listings: DataFrame,
    template: str = SELECTION_TEMPLATE,
    output_col: str = "prompt",
) -> DataFrame:
    """Add a prompt rendered from ``{request}`` and its library's ``{listing}``, which is empty if missing."""
    joined = lookup_join(
        requests, listings.select("library_id", "listing"), ["library_id"], "left"
    )
    return joined.withColumn(
        output_col, fill_template(template, request="request", listing="listing")
    ).drop("listing")


def with_generation_prompt(
    requests: DataFrame,
    selected_entries: DataFrame,
    template: str = GENERATION_TEMPLATE,
    snippet_template: str = SNIPPET_TEMPLATE,
    output_col: str = "prompt",
) -> DataFrame:
    """Add ``n_snippets`` and a prompt rendered from ``{request}`` and ``{context}``.

    The context contains the request's ``selected_entries`` in catalog order, and is empty if there are none.
    """
    snippet = fill_template(snippet_template, name="name", body="body")
    contexts = concat_in_order(selected_entries, ["request_id"], "pos", snippet, "\n")
    return requests.join(contexts, "request_id", "left").select(
        *requests.columns,
        zeroifnull("n_pieces").alias("n_snippets"),
        fill_template(template, request="request", context="text").alias(output_col),
    )
