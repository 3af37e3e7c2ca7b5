"""Streaming conversion jobs for requests, replies and messages. Late data is never dropped."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, spark_partition_id

from flintwork.operators.conversion import messages, prompts, selection
from flintwork.operators.conversion.replies import with_clean_code
from flintwork.operators.conversion.workflow import Conversion, ConversionTemplates
from flintwork.operators.ordering import concat_text_blocks, build_text_blocks
from flintwork.storage import materialize
from flintwork.streaming.batch_table import BatchTable, MergeFunction, keep_latest
from flintwork.streaming.fixed_table import BucketedLookupTable
from flintwork.streaming.job import FileSinkJob, TableJob

# Number of salt values in the first deduplication stage, which spreads a reply's duplicates across tasks.
DEDUP_SALT_BUCKETS = 64
RUN_BUCKETS = 1024


@dataclass
class SelectionPrompts(TableJob):
    """Appends a selection prompt for each incoming request, using catalog ``listings`` keyed by library."""

    listings: BucketedLookupTable
    template: str = prompts.SELECTION_TEMPLATE

    def save(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        requests_df = selection.filter_nonempty_requests(batch_df)
        prompts_df = prompts.with_selection_prompt(
            requests_df, self.listings.matching(requests_df), self.template
        )
        return self.table.append(prompts_df.select("request_id", "prompt"), batch_id)


@dataclass
class GenerationPrompts(TableJob):
    """Appends a generation prompt for each request when its first selection reply arrives.

    ``requests`` is keyed by request ID and ``catalog`` by library. Deduplication state stores only IDs, not reply text.
    """

    requests: BucketedLookupTable
    catalog: BucketedLookupTable
    wording: ConversionTemplates = ConversionTemplates()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        salted_df = selection.filter_selection_replies(stream_df).withColumn(
            "lane", spark_partition_id() % DEDUP_SALT_BUCKETS
        )
        return (
            salted_df.dropDuplicates(["request_id", "lane"])
            .drop("lane")
            .dropDuplicates(["request_id"])
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Materialize the batch because it is read several times below but must update the state only once.
        replies_df = materialize(batch_df)
        requests_df = materialize(self.requests.matching(replies_df))
        conversion = Conversion(
            requests_df, self.catalog.matching(requests_df), replies_df, self.wording
        )
        return self.table.append(conversion.generation_prompts(), batch_id)


class MessageRouting(FileSinkJob):
    """Appends incoming messages of known kinds to an output partitioned by ``kind``."""

    schema = "run_id bigint, seq bigint, kind string, subtype string, payload string"
    partition_by = ("kind",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return messages.route_messages(stream_df).select(
            "run_id", "seq", "kind", "subtype", "payload"
        )


class _RunUpsertJob(TableJob):
    """Upserts one row for each run updated in a batch."""

    output_mode = "update"

    @property
    def merge(self) -> MergeFunction:
        return keep_latest(["run_id"])


class RunCode(_RunUpsertJob):
    """Maintains each run's ``raw`` text and cleaned ``code``, handling out-of-order and duplicate chunks.

    The state stores chunks in blocks of bounded size, so a very long run is distributed across tasks. Most runs
    fit in their first block. Only overflow blocks are also stored in a separate table, from which each batch
    reads just the hash buckets of the runs it updated.
    """

    @cached_property
    def further_blocks(self) -> BatchTable:
        return BatchTable(
            self._subfolder("blocks"), keep_latest(["bucket", "run_id", "block"])
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Duplicate each chunk with a null ``seq`` so that every updated run emits its first block.
        chunks_df = (
            messages.to_chunks(stream_df)
            .dropna()
            .withColumn("seq", explode(array("seq", lit(None))))
        )
        return build_text_blocks(chunks_df, ["run_id"], "seq", "chunk")

    def save(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        updates_df = materialize(batch_df)
        is_first_block = col("block") == 0
        bucketed_df = updates_df.withColumn(
            "bucket", pmod(F.hash("run_id"), lit(RUN_BUCKETS))
        )
        self.further_blocks.append(
            bucketed_df.filter(~is_first_block).sortWithinPartitions("bucket"), batch_id
        )
        bucket_filter = col("bucket").isin(
            [bucket for (bucket,) in bucketed_df.select("bucket").distinct().collect()]
        )
        candidates_df = self.further_blocks.read().filter(bucket_filter).drop("bucket")
        overflow_df = candidates_df.join(
            updates_df.filter(is_first_block), "run_id", "left_semi"
        )
        runs_df = concat_text_blocks(
            updates_df.filter(is_first_block).unionByName(overflow_df), ["run_id"]
        ).select("run_id", col("n_pieces").alias("n_chunks"), col("text").alias("raw"))
        return self.table.append(
            with_clean_code(runs_df, "raw").select(*runs_df.columns, "code"), batch_id
        )


class RunStatus(_RunUpsertJob):
    """Maintains each run's latest phase, prompts and selection size from incoming messages."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return messages.get_latest_status(stream_df)
