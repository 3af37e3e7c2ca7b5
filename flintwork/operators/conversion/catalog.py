"""Build catalogs of the named, tagged snippets in each library's source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    zeroifnull,
)

from flintwork.functions.text import (
    fill_template,
    normalize_newlines,
    split_list,
    strip,
)
from flintwork.operators.ordering import concat_in_order, with_offset

# Matches a single-line section marker, "# --- snippet: NAME, tags: TAGS ---". NAME and TAGS are matched greedily.
MARKER_PATTERN = (
    # Try only the first marker prefix on each line, and stop the lookahead after each ", tags: " at the next one.
    # This limits backtracking and keeps matching linear on lines with many partial matches.
    r"(?<![^\r\n])(?>([^\r\n]*?)# --- snippet: )"
    r"([^\r\n]*), tags: (?=(?:(?! ---)[^\r\n](?<!, tags: ))*+ ---)"
    r"([^\r\n]*) ---"
)
# Template for one entry in a catalog listing.
LISTING_LINE_TEMPLATE = "- {name}: (Tags: {tags})"
TAG_SEPARATOR = ", "


def build_catalog(
    files: DataFrame, suffix: str = ".py", marker_pattern: str = MARKER_PATTERN
) -> DataFrame:
    """Parse source files (``library_id``, ``file_name``, ``content``) into one catalog entry per marker.

    Only a library's top-level files ending in ``suffix`` are used. Each entry has ``library_id``, ``pos``,
    ``file_name``, ``name``, a ``tags`` array and ``body``: the stripped text up to the next marker, with LF line
    endings. ``pos`` is the zero-based index within the library, ordered by file name and position in the file.

    ``marker_pattern`` captures three groups: leading text that belongs to the previous section, the name and the tags.

    Offsets are computed per file rather than per entry, and bodies are extracted only if used downstream.
    """
    file_name = col("file_name")
    content = col("content")
    sections = files.filter(
        file_name.endswith(suffix) & ~file_name.contains("/")
    ).select(
        "library_id",
        "file_name",
        regexp_extract_all(content, lit(marker_pattern), 0).alias("markers"),
        split(content, marker_pattern).alias("between"),
    )
    indexed = with_offset(
        sections,
        ["library_id"],
        ["file_name"],
        zeroifnull(array_size("markers")),
        "first",
    )
    next_index = col("place") + 1
    leading_text = regexp_extract(get("markers", next_index), marker_pattern, 1)
    return indexed.select("*", posexplode("markers").alias("place", "marker")).select(
        "library_id",
        (col("first") + col("place")).cast("int").alias("pos"),
        "file_name",
        regexp_extract("marker", marker_pattern, 2).alias("name"),
        split_list(regexp_extract("marker", marker_pattern, 3)).alias("tags"),
        normalize_newlines(
            strip(concat_ws("", get("between", next_index), leading_text))
        ).alias("body"),
    )


def with_tags_as_text(entries: DataFrame) -> DataFrame:
    """Replace the ``tags`` array with the comma-separated string used in listings."""
    return entries.withColumn("tags", array_join("tags", TAG_SEPARATOR))


def build_catalog_listings(
    catalog: DataFrame, line_template: str = LISTING_LINE_TEMPLATE
) -> DataFrame:
    """Return ``n_entries`` and a ``listing`` with one line per entry for each non-empty library."""
    line = fill_template(line_template, name="name", tags="tags")
    return concat_in_order(
        with_tags_as_text(catalog), ["library_id"], "pos", line, "\n"
    ).select(
        "library_id", col("n_pieces").alias("n_entries"), col("text").alias("listing")
    )


def count_tags(catalog: DataFrame) -> DataFrame:
    """Count the entries and distinct libraries that use each tag."""
    return (
        catalog.select("library_id", explode(array_distinct("tags")).alias("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("library_id").alias("n_libraries"),
        )
    )
