"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flintwork.llm.tables import SCHEMAS
from tests.support import make_dataframe

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "candidates component_id counts document fingerprint group host key label member n_words new_text path rule "
    "scope score spans statistics token_ids verdict words x"
).split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic sentences that mix pseudo-words with English stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice("the of and to in is that with".split())
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, num_words - start)))
        for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


# Covers nulls in every column, empty and very long texts, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None, "en", "web", None),
    (9002, "", None, "web", 0),
    (9003, " \t\n\r\x0b\x0c ", "en", None, 7),
    (None, prose(9004), None, None, None),
    (None, None, None, None, None),
    (9005, prose(9005, 60_000), "en", "web", 1),
    (9006, "é" * 50_000, "fr", "web", 50_000),
    (9007, prose(9007), "en", "web", 1),
    (9007, prose(9007), "en", "web", 1),
    (9007, prose(9008), "en", "web", 1),
    (
        -9009,
        "Ünï\N{GRINNING FACE}code\x00 ▁ İSTANBUL\N{NO-BREAK SPACE}日本語",
        "de",
        "web",
        1,
    ),
]


def documents(spark: SparkSession, texts=(), rows=()) -> DataFrame:
    """Build a documents DataFrame from ``texts`` (IDs 0, 1, ...) and full ``rows``, adding conflicting columns."""
    return with_conflicting_columns(
        make_dataframe(spark, make_document_rows(texts, rows), SCHEMAS["documents"])
    )


def make_document_rows(texts=(), rows=()) -> list[tuple]:
    return [*((i, text, "en", "web", len(text)) for i, text in enumerate(texts)), *rows]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit(f"own {name}")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )
