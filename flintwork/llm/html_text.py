"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011). Map-only, no shuffle.

The first pass labels each block independently: link-heavy blocks are bad, and long blocks with many stop words are
good. Headings, short paragraphs, lists and text in other languages stay undecided. The second pass resolves those
from their nearest decided neighbours, since both content and boilerplate occur in contiguous runs.

Markup provides further signals. Menus, forms, ads, comments and the like are bad regardless of their text. If a page
marks up its article, only that region is searched and its boundaries count as good neighbours.
"""

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from flintwork.llm.batching import limit_arrow_batch_size
from flintwork.llm.columns import sanitize_text
from flintwork.llm.html_blocks import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    NAMED_CONTENT,
    Block,
    Element,
    split_blocks,
)
from flintwork.llm.stop_words import STOP_WORDS
from flintwork.sizing import repartition_if_small

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
UNDECIDED = "undecided"
PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
# Minimum fraction of the non-link text for a marked region without the page title to count as the article.
MIN_ARTICLE_SHARE = 0.25
# Headings that start the reader comments section.
COMMENTS_HEADING = re.compile(
    r"(\d+|readers?'?) (comments?|replies|responses|kommentare|commentaires|comentarios)"
    r"|comments \(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters; densities are fractions of words or characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_word_density: float = 0.12
    high_stop_word_density: float = 0.2
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.65
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block, in_article: bool) -> str:
        """Classify a block independently of its neighbours."""
        link_density_limit = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        is_title = in_article and block.element.block == "h1"
        if _is_boilerplate(block) or (
            block.link_density > link_density_limit and not is_title
        ):
            return BAD
        if "©" in block.text and len(block.text) < self.long_length and not in_article:
            return BAD
        if len(block.text) < self.short_length:
            return UNDECIDED
        words = block.text.lower().split()
        density = sum(
            word.strip(string.punctuation) in self.stop_words for word in words
        ) / len(words)
        if (
            density >= self.high_stop_word_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return NEARLY_GOOD if density >= self.low_stop_word_density else UNDECIDED


def extract_main_text(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Apply ``extract_page_text`` to ``html`` and return ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    The text is empty, never null, if the page is null or has no main text.
    """

    @arrow_udf("string")
    def extract_text(documents: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), thresholds) for html in documents),
            pa.string(),
            size=len(documents),
        )

    limit_arrow_batch_size(pages_df.sparkSession)
    repartitioned_df = repartition_if_small(pages_df.select("page_id", "url", "html"))
    texts_df = repartitioned_df.select(
        "page_id", "url", extract_text(sanitize_text("html")).alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return a page's content blocks, one per line, with character references decoded and whitespace collapsed."""
    blocks = _unmark_wrapper_blocks(split_blocks(html))
    article_blocks = _find_article_blocks(blocks)
    blocks = article_blocks or blocks
    blocks[1:] = takewhile(_precedes_comments, blocks[1:])
    labels = [thresholds.label(block, bool(article_blocks)) for block in blocks]
    if GOOD not in labels and not article_blocks:
        # Short or foreign-language paragraphs yield no good label to propagate, so promote the next best blocks.
        fallback_mask = [
            label == NEARLY_GOOD or block.element.block == "h1"
            for label, block in zip(labels, blocks)
        ]
        labels = [
            GOOD if is_fallback and label != BAD else label
            for label, is_fallback in zip(labels, fallback_mask)
        ]
    content_mask = _classify_by_context(blocks, labels, bool(article_blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _precedes_comments(block: Block) -> bool:
    return not (
        block.element.block in HEADING_TAGS
        and block.link_density == 0
        and COMMENTS_HEADING.fullmatch(block.text)
    )


def _non_link_length(*blocks: Block) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _unmark_wrapper_blocks(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate marker of a wrapper that holds the title and the most text, such as a page-wide form."""
    lengths = Counter()
    for block in blocks:
        lengths[block.element.furniture] += _non_link_length(block)
    wrapper = max(lengths, key=lengths.get, default=0)
    if not wrapper or not any(
        block.element.furniture == wrapper and block.element.block == "h1"
        for block in blocks
    ):
        return blocks
    return [
        (
            block._replace(element=block.element._replace(furniture=0))
            if block.element.furniture == wrapper
            else block
        )
        for block in blocks
    ]


def _is_boilerplate(block: Block) -> bool:
    """Return whether a block is boilerplate. Header blocks are, except for headings inside marked content."""
    element = block.element
    return bool(element.furniture) or (
        element.header and not (element.mark and element.block in HEADING_TAGS)
    )


def _find_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the non-boilerplate blocks under the strongest plausible content marker, or an empty list if none."""
    content_blocks = [block for block in blocks if not _is_boilerplate(block)]
    for mark in (ARTICLE, MAIN, NAMED_CONTENT):
        region = [block for block in content_blocks if block.element.mark >= mark]
        has_title = any(block.element.block == "h1" for block in region) and (
            mark > NAMED_CONTENT or len(region) > 1
        )
        if region and (
            has_title
            or _non_link_length(*region)
            >= MIN_ARTICLE_SHARE * _non_link_length(*content_blocks)
        ):
            return region
    return []


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool
) -> list[bool]:
    """Run the second pass and return whether each block is main content."""
    boundary = (GOOD if in_article else BAD, Element())
    labelled = [(label, block.element) for label, block in zip(labels, blocks)]

    def find_decided_neighbours(sequence: list) -> tuple[list, list]:
        def forward_fill(previous: tuple, current: tuple) -> tuple:
            return current if current[0] in (GOOD, BAD) else previous

        backfilled = list(
            accumulate(reversed(sequence), forward_fill, initial=boundary)
        )
        return (
            list(accumulate(sequence, forward_fill, initial=boundary)),
            backfilled[-2::-1],
        )

    # Resolve nearly good blocks first: good if inside the article or next to a good neighbour, otherwise bad.
    resolved = [
        (
            (GOOD if in_article or GOOD in (before[0], after[0]) else BAD, current[1])
            if current[0] == NEARLY_GOOD
            else current
        )
        for current, before, after in zip(labelled, *find_decided_neighbours(labelled))
    ]

    def is_content(current: tuple, before: tuple, after: tuple) -> bool:
        label, element = current
        if label != UNDECIDED:
            return label == GOOD
        if before[0] == after[0]:
            return before[0] == GOOD or (in_article and element.block in ("h1", "p"))
        if element.block in HEADING_TAGS:
            return after[0] == GOOD or (in_article and element.block == "h1")
        good_neighbour = before[1] if before[0] == GOOD else after[1]
        is_sibling = (
            element.block in PROSE_TAGS and element.parent == good_neighbour.parent
        )
        return in_article or is_sibling or element.number == good_neighbour.number

    return list(map(is_content, resolved, *find_decided_neighbours(resolved)))
