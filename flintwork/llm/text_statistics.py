"""Document-level text statistics using built-in Spark functions, for the quality rules and quality classifier.

Words are delimited by ASCII whitespace, and lengths are measured in code points.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flintwork.llm.columns import covered_length, let, positions

WHITESPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_counts(text: Column) -> Column:
    """Return a struct of word, line and character counts. All counts are 0 for empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (the total length of all words).
    - ``n_repeat_words``: words covered by any repeated 8-gram, including its first occurrence.
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    - ``n_capitals``, ``n_digits``, ``n_punctuation`` (ASCII punctuation) and its subset ``n_symbols``.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        remaining_chars = parts.rest
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_capitals": regexp_count(remaining_chars, lit(r"\p{Lu}")),
            "n_digits": regexp_count(remaining_chars, lit("[0-9]")),
            "n_punctuation": regexp_count(remaining_chars, lit(r"\p{Punct}")),
            "n_symbols": regexp_count(remaining_chars, lit(SYMBOLS)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    def split_text(full_text: Column) -> Column:
        return struct(
            array_remove(split(full_text, f"[{WHITESPACE}]+"), "").alias("words"),
            F.filter(
                split(full_text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
            ).alias("lines"),
            # Most text is lowercase letters and whitespace. Strip them so the character counts scan less data.
            regexp_replace(full_text, f"[a-z{WHITESPACE}]+", "").alias("rest"),
        )

    return let(let(text, split_text), compute_counts)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, returning 0 if both are 0."""
    return numerator / greatest(denominator, lit(1))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have none, so a cheap hash check precedes the exact comparison."""
    starts = positions(size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(REPEAT_WINDOW)]

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1).text == ngram.text) | (
                get(sorted_ngrams, i + 1).text == ngram.text
            )

        def to_interval(ngram: Column) -> Column:
            return struct(
                ngram.start.alias("start"), (ngram.start + REPEAT_WINDOW).alias("end")
            )

        return covered_length(
            transform(F.filter(sorted_ngrams, is_duplicate), to_interval)
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("start")),
    )
    has_duplicate_hash = size(array_distinct(hashes)) < size(words) - (
        REPEAT_WINDOW - 1
    )
    return when(
        has_duplicate_hash, let(sort_array(ngrams), count_covered_words)
    ).otherwise(0)
