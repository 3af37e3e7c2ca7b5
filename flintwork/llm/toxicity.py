"""A toxicity classifier: FTRL-Proximal logistic regression over hashed words, bigrams and skip-grams.

Features record presence only and are not normalised by text length, so an insult carries the same weight in long
and short documents. The model is learned entirely from labels, with no word list, and is language-agnostic.
Long words also emit a stem feature, so the weight learned for an insult generalises to its rarer inflections.
L1 regularisation leaves a few hundred to a few thousand non-zero weights, and scoring is map-only with no shuffle.
"""

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from flintwork.llm import ftrl
from flintwork.llm.batching import limit_arrow_batch_size
from flintwork.llm.columns import sanitize_text
from flintwork.llm.labelled import sample_examples
from flintwork.sizing import repartition_if_small
from flintwork.storage import materialize

WORD_PATTERN = re.compile(r"\w+")
# Fixed-length truncation stems any language with suffix inflection, without needing language detection.
STEM_LENGTH = 6
# Words and word pairs each hash into their own range of 2^22 slots. One extra slot holds the intercept.
RANGE_BITS = 22
PAIRS_START = 1 << RANGE_BITS
INTERCEPT = 2 << RANGE_BITS
# Distance between the words of a pair: 1 for bigrams, 2 for skip-grams.
PAIR_DISTANCES = (1, 2)
# Feature values for words, pairs and the intercept. Pairs are numerous and mostly noise, so they are downweighted.
FEATURE_VALUES = np.array([1.0, 0.25, 3.0], np.float32)


def feature_slots(text: str) -> np.ndarray:
    """Return the sorted, distinct feature indices of the lowercased text. Empty text yields only the intercept."""
    words = WORD_PATTERN.findall(text.lower())
    word_hashes = _hashes(words)
    stem_hashes = _hashes(
        {word[:STEM_LENGTH] for word in words if len(word) > STEM_LENGTH}
    )
    slot_arrays = [
        np.append(word_hashes, stem_hashes) >> (64 - RANGE_BITS),
        np.array([INTERCEPT], np.uint64),
    ]
    for distance in PAIR_DISTANCES:
        pair_hashes = (
            word_hashes[:-distance] * (2 * distance + 1) + word_hashes[distance:]
        ) * 0x9E3779B97F4A7C15
        slot_arrays.append((pair_hashes >> (64 - RANGE_BITS)) + PAIRS_START)
    slots = np.sort(np.concatenate(slot_arrays).astype(np.int32))
    return slots[np.append(True, slots[1:] != slots[:-1])]


def feature_values(slots: np.ndarray) -> np.ndarray:
    return FEATURE_VALUES[slots >> RANGE_BITS]


def _hashes(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, map(str.encode, words)), np.uint64)


FEATURE_SPACE = ftrl.FeatureSpace(INTERCEPT + 1, feature_slots, feature_values)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ftrl.FtrlConfig = ftrl.FtrlConfig(),
    epochs: int = 5,
    max_examples: int = 1_000_000,
    shard_size: int = 8192,
) -> ftrl.SparseVector:
    """Train a classifier on the ``text`` of ``docs`` using ``labels`` (``doc_id`` and ``label``: 1 if toxic, else 0).

    At most ``max_examples`` labelled documents are used, in shards of about ``shard_size``; only their texts are
    shuffled. Duplicate rows are counted once. If there are no labels, the model scores every document 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sampled_labels = materialize(sample_examples(docs, labels, max_examples))
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = texts.select("text", "label", xxhash64("doc_id", "text").alias("turn"))
    return ftrl.train(
        examples,
        max(1, math.ceil(sampled_labels.count() / shard_size)),
        FEATURE_SPACE,
        settings,
        epochs,
    )


def score_toxicity(docs: DataFrame, model: ftrl.SparseVector) -> DataFrame:
    """Return ``doc_id`` and ``score`` (toxicity probability) per row. Empty text is scored on the intercept alone."""
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.values)
    )

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = ftrl.SparseVector(*broadcast_model.value).dense(FEATURE_SPACE.size)
        for texts in batches:
            slots_per_doc = (feature_slots(text.as_py()) for text in texts)
            yield pa.array(
                [
                    ftrl.probability(weights[slots], feature_values(slots))
                    for slots in slots_per_doc
                ],
                pa.float64(),
            )

    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", score_batches(sanitize_text()).alias("score")
    )
