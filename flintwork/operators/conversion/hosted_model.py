"""Batch inference over a DataFrame using a hosted language model.

API calls are slow, costly and non-deterministic, so responses are persisted before downstream use. They are
committed in slices to a cache keyed by a hash of the model name and prompt. Duplicate prompts are sent once, a lost
executor repeats only its own task's calls, a failed job loses at most one slice, and a rerun sends only the
prompts that have no successful response yet.
"""

import math
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, lit, max_by, sha2, struct

from flintwork.operators.conversion import prompts
from flintwork.operators.conversion.catalog import build_catalog_listings
from flintwork.operators.conversion.replies import with_clean_code
from flintwork.operators.conversion.selection import (
    SELECTION_KEY,
    filter_nonempty_requests,
)
from flintwork.operators.conversion.workflow import Conversion, ConversionTemplates
from flintwork.operators.skew import lookup_join
from flintwork.session import get_shuffle_partitions
from flintwork.storage import Folder, materialize

RESPONSE_SCHEMA = "prompt_hash string, chunks array<string>, error string"

# The default prompt templates contain only data. A live model also needs instructions.
INSTRUCTION_TEMPLATES = ConversionTemplates(
    selection_template=(
        "Below are a request, in prose or as Java Spark source, and a list of example snippets. Name the "
        "snippets that would help to write it in PySpark. Answer with nothing but a JSON object of the form "
        f'{{{{"{SELECTION_KEY}": [NAME, ...]}}}}; the array may be empty.\n{prompts.SELECTION_TEMPLATE}'
    ),
    generation_template=(
        "Write PySpark for the request below, which is prose or Java Spark source, following the examples "
        "where they apply. Answer with nothing but the program, between <code> and </code>.\n"
        f"{prompts.GENERATION_TEMPLATE}"
    ),
)


@dataclass(frozen=True)
class HostedModel:
    """A hosted model client with concurrency and retry settings.

    ``ask`` takes a prompt and returns the response as a string or an iterable of chunks. It runs on executors,
    in ``calls_per_task`` threads per task. ``tasks`` limits the load on the service and defaults to the session's
    shuffle partition count. Each call is tried up to ``attempts`` times with exponential backoff.
    Cached responses are reused only for the same ``name``, and are committed about every ``calls_per_slice`` calls.
    """

    ask: Callable[[str], str | Iterable[str | None] | None]
    name: str = ""
    calls_per_task: int = 4
    tasks: int | None = None
    attempts: int = 3
    first_pause_seconds: float = 1.0
    calls_per_slice: int = 100_000

    def answer(self, prompt: str) -> tuple[list[str | None] | None, str | None]:
        """Call the model with retries. Return ``(chunks, None)`` on success, or ``(None, last_error)`` on failure."""
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                response = self.ask(prompt)
                return (
                    [response]
                    if response is None or isinstance(response, str)
                    else list(response)
                ), None
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return None, last_error


def run_batch_inference(
    prompts_df: DataFrame, model: HostedModel, cache_dir: str
) -> DataFrame:
    """Replace the ``prompt`` column with the response ``chunks``, or with an ``error`` if every attempt failed.

    Responses are cached in ``cache_dir`` and reused across runs.
    """
    spark = prompts_df.sparkSession
    reader = spark.read.schema(RESPONSE_SCHEMA)
    path = Folder(spark, cache_dir).create().path
    hashed_prompts = materialize(
        prompts_df.withColumn(
            "prompt_hash", sha2(concat(lit(f"{model.name}\0"), "prompt"), 256)
        )
    )

    def call_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(model.calls_per_task) as pool:
            for batch in batches:
                chunks, errors = zip(
                    *pool.map(model.answer, batch["prompt"].to_pylist())
                )
                columns = [
                    batch["prompt_hash"],
                    pa.array(chunks, pa.list_(pa.string())),
                    pa.array(errors, pa.string()),
                ]
                yield pa.record_batch(columns, ["prompt_hash", "chunks", "error"])

    cache_misses = materialize(
        hashed_prompts.select("prompt_hash", "prompt")
        .dropDuplicates(["prompt_hash"])
        .join(
            reader.parquet(path).filter(col("error").isNull()),
            "prompt_hash",
            "left_anti",
        )
        .sortWithinPartitions("prompt_hash")
    )
    # Hashes are uniform, so equal ranges give evenly sized slices. The files are sorted to allow data skipping.
    n_slices = math.ceil(cache_misses.count() / model.calls_per_slice)
    for low, high in pairwise(
        [*(f"{2**32 * i // n_slices:08x}" for i in range(n_slices)), "g"]
    ):
        slice_df = cache_misses.filter(
            (col("prompt_hash") >= low) & (col("prompt_hash") < high)
        )
        repartitioned = slice_df.repartition(
            model.tasks or get_shuffle_partitions(spark), "prompt_hash"
        )
        repartitioned.mapInArrow(call_model, RESPONSE_SCHEMA).write.parquet(
            path, mode="append"
        )
    best_response = max_by(struct("chunks", "error"), col("error").isNull())
    responses = (
        reader.parquet(path)
        .groupBy("prompt_hash")
        .agg(best_response.alias("best"))
        .select("prompt_hash", "best.*")
    )
    return lookup_join(hashed_prompts.drop("prompt"), responses, ["prompt_hash"]).drop(
        "prompt_hash"
    )


def generate_selections(
    requests: DataFrame,
    catalog: DataFrame,
    model: HostedModel,
    cache_dir: str,
    templates: ConversionTemplates = INSTRUCTION_TEMPLATES,
) -> DataFrame:
    """Prompt the model to select snippets for each request. The result has the recorded reply schema plus ``error``."""
    prompts_df = prompts.with_selection_prompt(
        filter_nonempty_requests(requests),
        build_catalog_listings(catalog),
        templates.selection_template,
    )
    return run_batch_inference(
        prompts_df.select("request_id", "prompt"), model, cache_dir
    ).select(
        "request_id",
        lit("selection").alias("stage"),
        lit(0).cast("bigint").alias("seq"),
        array_join("chunks", "").alias("content"),
        "error",
    )


def generate_code(
    requests: DataFrame,
    catalog: DataFrame,
    selection_replies: DataFrame,
    model: HostedModel,
    cache_dir: str,
    templates: ConversionTemplates = INSTRUCTION_TEMPLATES,
) -> DataFrame:
    """Generate cleaned ``code`` per request, with ``n_snippets``. On failure, ``code`` is null and ``error`` is set."""
    responses = run_batch_inference(
        Conversion(
            requests, catalog, selection_replies, templates
        ).generation_prompts(),
        model,
        cache_dir,
    )
    cleaned = with_clean_code(
        responses.withColumn("reply", array_join("chunks", "")), "reply"
    )
    return cleaned.select("request_id", "n_snippets", "code", "error")
