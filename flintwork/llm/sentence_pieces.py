"""SentencePiece encoding with seeded BPE-dropout, and decoding. Both are map-only operations with no shuffle.

Dropout exposes a model to many segmentations of the same words. Merges are dropped based on a hash of the seed and
the document ID rather than a random generator, so reruns and task retries produce identical tokens, while a new
seed produces a new epoch. Every segmentation decodes to exactly the original text.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from flintwork.llm.batching import limit_arrow_batch_size
from flintwork.llm.columns import sanitize_text
from flintwork.llm.piece_merging import (
    NO_MERGE_RANK,
    NO_PIECE,
    MergeTable,
    encode_batch,
    pair_key,
    position_salt,
)
from flintwork.sizing import repartition_if_small

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# Encode text in chunks of about this many bytes so the working arrays fit in the CPU cache.
CHUNK_BYTES = 2**18
PROBE_TEXT = " Unbelievably  strange tokenizations:\nﬁne, Ａ and 1234 "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model. ``surfaces`` maps each token ID to its decoded bytes."""

    merges: MergeTable
    surfaces: pa.Array
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file on the driver. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        Models that lack byte fallback or normalise their input are rejected because they cannot round-trip text.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        pieces = {
            processor.id_to_piece(i).replace(SPACE_MARKER, " "): i for i in regular_ids
        }
        surfaces = {i: piece.encode() for piece, i in pieces.items()} | {
            i: bytes([n]) for n, i in enumerate(byte_ids)
        }
        surfaces[processor.unk_id()] = "�".encode()

        ranks = np.unique([-processor.get_score(i) for i in ids], return_inverse=True)[
            1
        ]
        char_ids = {ord(piece): i for piece, i in pieces.items() if len(piece) == 1}
        merges = MergeTable(
            char_ids,
            _build_merge_pairs(pieces),
            np.append(ranks, NO_MERGE_RANK).astype(np.int32),
            np.array(byte_ids),
        )
        prefix = " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        probe_merges = MergeTable(**vars(merges))
        if encode_batch(
            probe_merges, [prefix + PROBE_TEXT], np.zeros(1, np.uint64), 0.0
        )[0].as_py() != processor.encode(PROBE_TEXT):
            raise ValueError(
                f"{path} is not a merge-type model that leaves its text as it is"
            )
        return cls(merges, pa.array([surfaces.get(i, b"") for i in ids]), prefix)

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Tokenize each text using its dropout key. A single-text batch may be large, so it is encoded in chunks."""
        prefixed = [text and self.prefix + text for text in texts.to_pylist()]
        if len(prefixed) != 1:
            return encode_batch(self.merges, prefixed, keys, dropout)
        encoded_chunks = [
            encode_batch(
                self.merges,
                [prefixed[0][start:end]],
                np.uint64([position_salt(int(keys[0]), start)]),
                dropout,
            )
            for start, end in pairwise(self.merges.cuts(prefixed[0], CHUNK_BYTES))
        ]
        ids = pa.concat_arrays([chunk.values for chunk in encoded_chunks])
        return pa.ListArray.from_arrays([0, len(ids)], ids)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten()
        if len(ids) > ids.null_count and not 0 <= pc.min(ids).as_py() <= pc.max(
            ids
        ).as_py() < len(self.surfaces):
            raise ValueError(f"token ids must be from 0 to {len(self.surfaces) - 1}")
        offsets = np.append(
            0, token_ids.value_lengths().fill_null(0).to_numpy().cumsum()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids).fill_null(b"")),
            b"",
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self.prefix)
            for raw in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each document's ``text`` and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    Each candidate merge is skipped with probability ``dropout``: 0 gives the standard segmentation and 1 gives single
    characters. ``lossless`` is true if the tokens decode back to the text. Null or empty text produces no tokens.
    A literal U+2581 is encoded with byte fallback, since the model would otherwise treat it as a space.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                ids = model.encode(
                    chunk["text"], chunk["key"].to_numpy().view(np.uint64), dropout
                )
                lossless = pc.equal(model.decode(ids), chunk["text"])
                columns = {
                    "token_ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "lossless": lossless,
                }
                yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    limit_arrow_batch_size(docs.sparkSession)
    texts = repartition_if_small(docs.select("doc_id", sanitize_text().alias("text")))
    keyed_texts = texts.withColumn("key", xxhash64(lit(seed).cast("bigint"), "doc_id"))
    return keyed_texts.mapInArrow(
        encode_partition,
        f"{_id_field_ddl(docs)}, token_ids array<int>, n_tokens bigint, lossless boolean",
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each document's ``token_ids`` and return ``doc_id`` and ``text``.

    Null arrays, null IDs and control tokens decode to empty strings. The unknown token and invalid UTF-8 decode to
    U+FFFD. An ID outside the vocabulary raises an error, since it means the tokens came from a different model.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["token_ids"])}
            )

    limit_arrow_batch_size(encoded.sparkSession)
    tokens = encoded.select("doc_id", col("token_ids").cast("array<int>"))
    return tokens.mapInArrow(decode_partition, f"{_id_field_ddl(encoded)}, text string")


def _build_merge_pairs(pieces: dict[str, int]) -> dict[int, int]:
    def get_pair_key(left: str, right: str) -> int | None:
        return (
            pair_key(pieces[left], pieces[right])
            if left in pieces and right in pieces
            else None
        )

    pairs = {
        get_pair_key(*char_pair): NO_PIECE
        for piece in pieces
        for char_pair in pairwise(piece)
    }
    pairs |= {
        get_pair_key(piece[:split], piece[split:]): i
        for piece, i in pieces.items()
        for split in range(1, len(piece))
    }
    pairs.pop(None, None)
    return pairs


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous chunks of about ``CHUNK_BYTES``. An oversized text gets its own chunk."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    is_chunk_end = (np.diff(sizes.cumsum() // CHUNK_BYTES) > 0) | (
        sizes[:-1] > CHUNK_BYTES
    )
    for start, end in pairwise([0, *(np.flatnonzero(is_chunk_end) + 1), len(batch)]):
        yield batch.slice(start, end - start)


def _id_field_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"
