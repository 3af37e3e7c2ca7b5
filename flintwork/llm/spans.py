"""Column expressions for arrays of text spans.

A span is a struct with at least ``kind``, ``start`` and ``end``. Offsets are zero-based code point positions, and
``end`` is exclusive. The cost per row is near-linear in its length, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from flintwork.llm.columns import let, running

# Spark locates a code point by linear scan, so split long texts into blocks before extracting many substrings.
BLOCK_SIZE = 512


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping match. Matches must be non-empty."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in ``kinds``, then by end."""
    kind_order = lit(list(kinds))
    keyed_spans = transform(
        spans,
        lambda span: struct(
            span.start,
            array_position(kind_order, span.kind),
            span.end,
            span.alias("span"),
        ),
    )
    return sort_array(keyed_spans).getField("span")


def drop_nested_spans(spans: Column, start_field: str = "start") -> Column:
    """Drop spans contained in another span unless ``base`` is true. ``start_field`` names the start offset field."""
    # After sorting by start, longest first, a span is nested if an earlier span ends at or after its end.
    keyed_spans = transform(
        spans,
        lambda span: struct(
            span[start_field], -span.end, ~span.base, span.alias("span")
        ),
    )

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span.base
                | (i == 0)
                | (span.end > get(max_ends, i - 1)),
            )

        return let(running(sorted_spans.end, greatest), filter_by_max_end)

    return let(sort_array(keyed_spans).getField("span"), drop_nested)


def listing(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def summarize_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build compact audit columns from sorted spans that have a ``base`` flag.

    The ``n_KIND`` counts and the ``base_sha256`` digest cover base spans only, while ``spans`` lists every span.
    """
    base_spans = F.filter(spans, lambda span: span.base)

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, base_kinds),
        sha2(listing(base_spans), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    ]


def redact(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """Replace each span in the text with ``mask(span)``. Overlapping spans are merged and use the first span's mask.

    Text with no spans, including null text, is returned unchanged.
    """

    def apply_masks(blocks: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span.start >= prev_end,
                concat(_slice_blocks(blocks, prev_end, span.start), span.mask),
            )

        tail = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, mask_span), ""), tail)

    def redact_spans(sorted_spans: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_SIZE}}}"), 0)
        bindings = struct(
            blocks.alias("blocks"), running(sorted_spans.end, greatest).alias("reach")
        )
        return let(
            bindings, lambda bound: apply_masks(bound.blocks, sorted_spans, bound.reach)
        )

    masks = transform(
        spans,
        lambda span: struct(
            span.start.alias("start"), span.end.alias("end"), mask(span).alias("mask")
        ),
    )
    return let(
        sort_array(masks),
        lambda sorted_spans: when(
            size(sorted_spans) > 0, redact_spans(sorted_spans)
        ).otherwise(text),
    )


def _slice_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first, last = (floor(offset / BLOCK_SIZE).cast("int") for offset in (start, end))
    return substr(
        array_join(F.slice(blocks, first + 1, last - first + 1), ""),
        start % BLOCK_SIZE + 1,
        end - start,
    )
