"""Jobs that generate code for ``requests`` by calling a hosted language model.

Responses are cached under ``output``. Rerun with the same directory to send only uncached prompts.
"""

from pyspark.sql import DataFrame, SparkSession

from flintwork.operators.conversion import hosted_model, selection
from flintwork.operators.conversion.hosted_model import HostedModel
from flintwork.plans.inputs import read_catalog
from flintwork.sources.tables import read_table
from flintwork.storage import materialize, resolve_output_path


def model_snippet_choice(
    spark: SparkSession, data_dir: str, model: HostedModel, output: str | None = None
) -> DataFrame:
    """Select snippets for each request using a hosted model."""
    requests = read_table(spark, data_dir, "requests")
    cache_dir = resolve_output_path(spark, output, "answers")
    selections = hosted_model.generate_selections(
        requests, read_catalog(spark, data_dir), model, cache_dir
    )
    return selection.explode_names(
        selection.parse_selections(selections, keep=["error"])
    )


def model_code_generation(
    spark: SparkSession, data_dir: str, model: HostedModel, output: str | None = None
) -> DataFrame:
    """Generate code for each request using a hosted model and the recorded snippet selections."""
    requests = read_table(spark, data_dir, "requests")
    recorded_replies = read_table(spark, data_dir, "model_replies")
    cache_dir = resolve_output_path(spark, output, "answers")
    return hosted_model.generate_code(
        requests, read_catalog(spark, data_dir), recorded_replies, model, cache_dir
    )


def model_conversion(
    spark: SparkSession, data_dir: str, model: HostedModel, output: str | None = None
) -> DataFrame:
    """Run the end-to-end conversion with a hosted model: select snippets for each request, then generate code.

    Code is generated without snippets if the selection was not ``parsed`` or failed with a ``selection_error``.
    """
    requests = read_table(spark, data_dir, "requests")
    catalog = materialize(read_catalog(spark, data_dir))
    cache_dir = resolve_output_path(spark, output, "answers")
    selections = hosted_model.generate_selections(requests, catalog, model, cache_dir)
    selection_status = selection.parse_selections(selections, keep=["error"]).drop(
        "names"
    )
    generated_code = hosted_model.generate_code(
        requests, catalog, selections, model, cache_dir
    )
    return generated_code.join(
        selection_status.withColumnRenamed("error", "selection_error"), "request_id"
    )
