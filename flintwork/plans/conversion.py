"""Jobs that convert ``requests`` to code using ``snippet_files`` and the recorded ``model_replies``."""

from pyspark.sql import DataFrame, SparkSession

from flintwork.operators.conversion import prompts, replies, selection
from flintwork.operators.conversion.catalog import (
    build_catalog,
    count_tags,
    build_catalog_listings,
    with_tags_as_text,
)
from flintwork.operators.conversion.workflow import Conversion, ConversionTemplates
from flintwork.plans.inputs import read_catalog
from flintwork.sizing import materialize_if_large
from flintwork.sources.folders import read_library_folders
from flintwork.sources.parquet import overwrite_parquet
from flintwork.sources.tables import read_table
from flintwork.storage import resolve_output_path


def snippet_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    library_folders: str | None = None,
) -> DataFrame:
    """Split each library's source files into named, tagged snippets and overwrite the saved catalog.

    Files are read from the subdirectories of ``library_folders`` if given, otherwise from ``snippet_files``.
    """
    if library_folders is None:
        files = read_table(spark, data_dir, "snippet_files")
    else:
        files = read_library_folders(spark, library_folders)
    return overwrite_parquet(
        with_tags_as_text(build_catalog(files)),
        resolve_output_path(spark, output, "catalog"),
    )


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each library's catalog as a bullet list of names and tags, or an empty string if it has no snippets."""
    files = read_table(spark, data_dir, "snippet_files")
    listings = (
        files.select("library_id")
        .distinct()
        .join(build_catalog_listings(build_catalog(files)), "library_id", "left")
    )
    return listings.fillna({"n_entries": 0, "listing": ""})


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snippets and libraries that use each tag."""
    return count_tags(read_catalog(spark, data_dir))


def selection_prompts(
    spark: SparkSession, data_dir: str, template: str = prompts.SELECTION_TEMPLATE
) -> DataFrame:
    """Build a prompt for each request that asks a model to select snippets from its library's listing."""
    requests = selection.filter_nonempty_requests(
        read_table(spark, data_dir, "requests")
    )
    listings = build_catalog_listings(read_catalog(spark, data_dir))
    return prompts.with_selection_prompt(requests, listings, template).select(
        "request_id", "prompt"
    )


def selection_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snippet names from each selection reply. A reply with no names yields one row with its parse status."""
    return selection.explode_names(
        selection.parse_selections(read_table(spark, data_dir, "model_replies"))
    )


def selected_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's selected names to catalog entries."""
    selected = _build_conversion(spark, data_dir, "tags").selected
    return with_tags_as_text(selected).select("request_id", "pos", "name", "tags")


def unknown_selected_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names selected by the model that match no snippet in the request's library."""
    conversion = _build_conversion(spark, data_dir)
    return selection.find_unknown_names(conversion.chosen, conversion.catalog).select(
        "request_id", "name", "n_mentions"
    )


def snippet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of requests that selected each snippet and the time it was last requested."""
    conversion = _build_conversion(spark, data_dir)
    usage = selection.aggregate_entry_usage(conversion.chosen, conversion.catalog)
    return usage.select("library_id", "pos", "name", "n_requests", "last_used_at")


def unused_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snippets that no request has selected."""
    conversion = _build_conversion(spark, data_dir, "file_name")
    unused = selection.find_unused_entries(conversion.chosen, conversion.catalog)
    return unused.select("library_id", "pos", "file_name", "name")


def catalog_selected_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's full library catalog in display order: selected snippets first, sorted by name."""
    conversion = _build_conversion(spark, data_dir)
    return selection.order_selected_first(
        conversion.requests, conversion.chosen, conversion.catalog
    )


def generation_prompts(
    spark: SparkSession, data_dir: str, template: str = prompts.GENERATION_TEMPLATE
) -> DataFrame:
    """Build a code generation prompt for each request, including the bodies of its selected snippets."""
    return _build_conversion(
        spark,
        data_dir,
        "body",
        wording=ConversionTemplates(generation_template=template),
    ).generation_prompts()


def reply_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble streamed code replies and count the missing chunks in each."""
    return replies.reassemble_replies(read_table(spark, data_dir, "model_replies"))


def reply_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report format compliance by counting code replies by tagged block and stray code fences."""
    return replies.summarize_formats(
        replies.with_clean_code(reply_reassembly(spark, data_dir), "reply")
    )


def reply_syntax_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each reply's cleaned code is valid Python, and report the first syntax error if not."""
    cleaned = replies.with_clean_code(reply_reassembly(spark, data_dir), "reply")
    return replies.with_syntax_check(
        cleaned.select("request_id", "n_missing", "code")
    ).drop("code")


def conversion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full conversion on recorded replies and return each request's selected snippets and cleaned code."""
    return _build_conversion(spark, data_dir).results()


def workflow_messages(
    spark: SparkSession,
    data_dir: str,
    wording: ConversionTemplates = ConversionTemplates(),
) -> DataFrame:
    """Run the full conversion on recorded replies and return each request's ordered message log."""
    return _build_conversion(
        spark, data_dir, "tags", "body", wording=wording
    ).messages()


def _build_conversion(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    wording: ConversionTemplates = ConversionTemplates()
) -> Conversion:
    """Build a ``Conversion`` with its catalog pruned to ``library_id``, ``pos``, ``name`` and the given ``columns``."""
    requests = read_table(spark, data_dir, "requests")
    model_replies = read_table(spark, data_dir, "model_replies")
    catalog = materialize_if_large(
        read_catalog(spark, data_dir).select("library_id", "pos", "name", *columns)
    )
    return Conversion(requests, catalog, model_replies, wording)
