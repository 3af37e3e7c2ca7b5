"""Detect benchmark passages in a training corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share the same
minimum, so a text has far fewer fingerprints than windows. Identical windows always have identical fingerprints,
so no window-length overlap is missed. Corpus fingerprints are joined with benchmark fingerprints. Each match is
expanded to the full windows that selected it, which are then verified by exact comparison.

The corpus is scanned once, only matches are shuffled, and no Python runs on the executors.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    getbit,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flintwork.functions.evaluation import with_pushdown_barrier
from flintwork.llm.columns import (
    ascii_lower,
    covered_length,
    document_key,
    let,
    positions,
    sanitize_text,
    unique_column_name,
)
from flintwork.operators.skew import lookup_join
from flintwork.sizing import repartition_if_small
from flintwork.storage import materialize

# All ASCII characters except digits and lowercase letters are word separators.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Benchmark fingerprints are broadcast as a bitmap of at most 2^20 64-bit words, regardless of benchmark size.
SIEVE_BITS = 20


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure the overlap of each document (``doc_id``, ``text``) with a benchmark (``item_id``, ``text``).

    A window is any ``window_size`` consecutive words of an item; a shorter item is a single window, and an item with
    no words has none. A document word is a hit if it falls within a matching window. Returns ``doc_id`` and:

    - ``n_words`` and ``n_hit``: the total and matched word counts, both 0 for null or empty text.
    - ``item_ids``: the sorted, distinct ids of matching items. Items with a null id produce hits but are not listed.
    - ``contaminated``: whether there are any hits and they make up at least ``min_percent`` of the words.
    """
    metrics = _compute_contamination(docs, benchmark, window_size, min_percent)
    return metrics.select(
        "document.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, leaving the rest unchanged."""
    join_key = unique_column_name(docs, "document")
    flagged = _compute_contamination(docs, benchmark, window_size, min_percent).filter(
        "contaminated"
    )
    contaminated_keys = materialize(
        flagged.select(col("document").alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def tokenize_words(text: Column) -> Column:
    return array_remove(split(ascii_lower(text), SEPARATORS), "")


def winnow(words: Column, span: int) -> Column:
    """Return one struct per run of consecutive ``span``-word windows that share a ``fingerprint``.

    ``first`` and ``last`` are the start positions of the run's first and last windows. K-grams are half a window
    long, which yields about ``4 / span`` fingerprints per word.
    """
    k = (span + 1) // 2

    def compute_fingerprints(hashes: Column) -> Column:
        def get_min_hash(start: Column) -> Column:
            return (
                least(*[hashes[start + i] for i in range(span - k + 1)])
                if span > k
                else hashes[start]
            )

        return transform(positions(size(words) - (span - 1)), get_min_hash)

    def group_into_runs(mins: Column) -> Column:
        def build_runs(run_starts: Column) -> Column:
            def build_run(first: Column, i: Column) -> Column:
                last = coalesce(get(run_starts, i + 1), size(mins)) - 1
                fields = {
                    "span": lit(span),
                    "fingerprint": mins[first],
                    "first": first,
                    "last": last,
                }
                return struct(*[value.alias(name) for name, value in fields.items()])

            return transform(run_starts, build_run)

        return let(
            F.filter(
                positions(size(mins)), lambda i: ~mins[i].eqNullSafe(get(mins, i - 1))
            ),
            build_runs,
        )

    starts = positions(size(words) - (k - 1))
    hashes = transform(
        starts, lambda start: xxhash64(lit(span), *[words[start + i] for i in range(k)])
    )
    return let(let(hashes, compute_fingerprints), group_into_runs)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_percent: int
) -> DataFrame:
    if not 1 <= window_size < 64:
        raise ValueError("a window has 1 to 63 words")
    benchmark_windows, spans = _build_benchmark_windows(benchmark, window_size)
    scanned = materialize(
        _scan_candidates(
            docs, _build_bitmap_filter(benchmark_windows), spans, window_size
        )
    )
    candidates = scanned.select("document", inline("candidates"))
    interval = struct("start", (col("start") + col("length")).alias("end"))
    hits = (
        lookup_join(candidates, benchmark_windows, ["fingerprint", "passage"])
        .groupBy("document")
        .agg(
            collect_set(interval).alias("intervals"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .select("document", covered_length(col("intervals")).alias("n_hit"), "item_ids")
    )
    word_counts = scanned.filter("leading").select("document", "n_words")
    metrics = lookup_join(
        word_counts, materialize(hits), ["document"], "left"
    ).withColumns(
        {"n_hit": coalesce("n_hit", lit(0)), "item_ids": coalesce("item_ids", array())}
    )
    n_hit = col("n_hit")
    return metrics.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, list[int]]:
    """Return all benchmark windows (``fingerprint``, ``passage``, ``length``, ``item_id``) and the spans to winnow.

    An item shorter than a window is fingerprinted by a prefix, with its length rounded down to a power of two. The
    corpus therefore needs winnowing at only a few spans, or just one if the benchmark has no short items.
    """
    items = benchmark.select(
        "item_id", with_pushdown_barrier(words=tokenize_words(sanitize_text()))
    ).filter(size("words") > 0)
    length = least(size("words"), lit(window_size))
    pow2 = call_function("shiftleft", lit(1), F.length(F.bin(length)) - 1)
    items = items.withColumns(
        {
            "length": length,
            "own_span": when(length == window_size, length).otherwise(pow2),
        }
    )
    spans = sorted(
        {
            window_size,
            *(row.own_span for row in items.select("own_span").distinct().collect()),
        }
    )

    runs = coalesce(
        *[when(col("own_span") == span, winnow(col("words"), span)) for span in spans]
    )
    exploded_runs = items.withColumn("stretches", runs).select(
        *items.columns, inline_outer("stretches")
    )
    window_starts = exploded_runs.withColumn(
        "start", explode(sequence("first", "last"))
    )
    full_windows = window_starts.filter(col("start") + col("length") <= size("words"))
    passage = _extract_passage("words", col("start"), col("length")).alias("passage")
    return (
        materialize(
            full_windows.select("fingerprint", passage, "length", "item_id").distinct()
        ),
        spans,
    )


def _build_bitmap_filter(windows: DataFrame) -> DataFrame:
    """Build two bitmaps per ``slot``: ``marks`` has a bit set per fingerprint, and ``lengths`` per window length."""
    slot, bit = _get_bitmap_position(col("fingerprint"))

    def bitmap(bit_index: Column) -> Column:
        return bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))

    return windows.groupBy(slot.alias("slot")).agg(
        bitmap(bit).alias("marks"), bitmap(col("length")).alias("lengths")
    )


def _get_bitmap_position(fingerprint: Column) -> tuple[Column, Column]:
    """Return a fingerprint's bitmap slot and bit index. Uses the low bits, which stay uniform in a minimum hash."""
    return shiftright(fingerprint, 6).bitwiseAND(
        2**SIEVE_BITS - 1
    ), fingerprint.bitwiseAND(63).cast("int")


def _scan_candidates(
    docs: DataFrame, bitmap: DataFrame, spans: list[int], window_size: int
) -> DataFrame:
    """Scan the corpus once, expanding bitmap hits into ``candidates`` and emitting a ``leading`` row per input row."""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    tokenized = texts.select(
        with_pushdown_barrier(
            document=document_key(), words=tokenize_words(sanitize_text())
        )
    )
    winnowed = tokenized.withColumn(
        "stretches", reduce(concat, [winnow(col("words"), span) for span in spans])
    )
    exploded_runs = winnowed.select(
        "document", "words", posexplode_outer("stretches").alias("number", "stretch")
    )
    run = col("stretch")
    slot, bit = _get_bitmap_position(run.fingerprint)
    joined = exploded_runs.join(
        broadcast(bitmap), (slot == col("slot")) & (getbit("marks", bit) == 1), "left"
    )

    def build_windows(length: Column) -> Column:
        def build_candidate(offset: Column) -> Column:
            start = run["first"] + offset
            passage = _extract_passage("nearby", offset, length)
            return struct(
                run.fingerprint.alias("fingerprint"),
                start.alias("start"),
                passage.alias("passage"),
            )

        return transform(
            positions(least(max_offset, size("nearby") - length) + 1), build_candidate
        )

    # Keep only the words covered by each hit's windows, to avoid copying the full text for every hit.
    max_offset = run["last"] - run["first"]
    is_first_row = coalesce("number", lit(0)) == 0
    is_hit = isnotnull("lengths")
    hits = joined.filter(is_first_row | is_hit).select(
        "document",
        "stretch",
        "lengths",
        with_pushdown_barrier(
            leading=is_first_row,
            n_words=size("words").cast("bigint"),
            nearby=F.slice("words", run["first"] + 1, max_offset + window_size),
        ),
    )
    lengths = F.filter(
        sequence(run.span, lit(window_size)),
        lambda length: getbit("lengths", length) == 1,
    )
    candidates = when(is_hit, flatten(transform(lengths, build_windows)))
    return hits.select("document", "leading", "n_words", candidates.alias("candidates"))


def _extract_passage(words: str, start: Column, length: Column) -> Column:
    return array_join(F.slice(words, start + 1, length), " ")
