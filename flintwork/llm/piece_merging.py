"""Per-task SentencePiece encoding: byte-pair encoding (BPE) with seeded dropout over a batch of texts.

Every adjacent symbol pair that forms a vocabulary piece is a merge candidate in a priority queue. The best-ranked
candidate is merged first, with ties going to the leftmost, and the merged symbol forms new candidates with its
neighbours. BPE-dropout (Provilkov et al., 2020) skips a candidate if a keyed hash of its position and piece falls
below the dropout rate.

No merge can cross a character pair that appears in no piece, so each text splits into short, independent segments
with their own queues. Each merge step is vectorized across the segments of a batch.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

# Segment length buckets for vectorized merging. Longer segments are rare and fall back to a per-segment heap.
WIDTHS = (4, 8, 16, 32, 64)
NO_PIECE, MERGED_AWAY = -1, -2
NO_MERGE_RANK = 2**24
UINT64_MASK = 2**64 - 1


@dataclass(frozen=True)
class MergeTable:
    """Vocabulary lookup tables for BPE merging.

    ``pairs`` maps the ``pair_key`` of two ids to their merged piece, or to ``NO_PIECE`` for two characters that are
    adjacent only within longer pieces. ``ranks`` holds each piece's merge priority (lowest first) and ends with
    the ``NO_MERGE_RANK`` sentinel.
    """

    characters: dict[int, int]
    pairs: dict[int, int]
    ranks: np.ndarray
    byte_ids: np.ndarray

    @cached_property
    def by_code_point(self) -> np.ndarray:
        ids = np.full(0x110000, NO_PIECE, np.int32)
        ids[list(self.characters)] = list(self.characters.values())
        return ids

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(list(self.pairs), dtype=np.int64), np.array(
            [*self.pairs.values(), NO_PIECE]
        )

    def look_up(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged piece id for each pair, and a mask of the pairs present in the table."""
        pair_index, merged_ids = self._index
        indices = pair_index.get_indexer(pair_key(left_ids, right_ids))
        return merged_ids[indices], indices >= 0

    def cuts(self, text: str, chunk_size: int) -> Iterator[int]:
        """Yield split offsets that no merge can cross, about ``chunk_size`` characters apart, including both ends."""
        pos = chunk_size
        yield 0
        while pos < len(text):
            if (
                pair_key(
                    *[
                        self.characters.get(ord(c), NO_PIECE)
                        for c in text[pos - 1 : pos + 1]
                    ]
                )
                in self.pairs
            ):
                pos += 1
            else:
                yield pos
                pos += chunk_size
        yield len(text)


def pair_key(left, right):
    return left * 0x9E3779B1 + right


def should_drop_merge(salt, piece_id, dropout: float):
    """Decide dropout from a SplitMix64 hash of the position salt and piece id. Accepts integers or unsigned arrays."""
    hashed = (salt + piece_id * 0xD1B54A32D192ED03) & UINT64_MASK
    hashed = ((hashed ^ (hashed >> 30)) * 0xBF58476D1CE4E5B9) & UINT64_MASK
    hashed = ((hashed ^ (hashed >> 27)) * 0x94D049BB133111EB) & UINT64_MASK
    return (hashed >> 32) < int(dropout * 2**32)


def position_salt(key, offset):
    return (key + offset * 0x9E3779B97F4A7C15) & UINT64_MASK


def encode_batch(
    table: MergeTable, texts: Sequence[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode texts as piece ids, seeding dropout with each text's unsigned key. Unknown characters use byte fallback."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_bounds = np.append(0, lengths.cumsum())
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    offsets = np.arange(len(code_points)) - np.repeat(text_bounds[:-1], lengths)
    salts = position_salt(np.repeat(keys, lengths), offsets.view(np.uint64))
    symbols = _Symbols(
        table, table.by_code_point[code_points], text_bounds, salts, dropout
    ).merge_all()

    positions = np.flatnonzero(symbols != MERGED_AWAY)
    is_unknown = symbols[positions] == NO_PIECE
    unknown_chars = code_points[positions[is_unknown]]
    token_counts = np.ones(len(positions), np.int64)
    token_counts[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], unknown_chars, "right"
    )
    positions = np.repeat(positions, token_counts)
    ids = symbols[positions].astype(np.int32)
    ids[ids == NO_PIECE] = table.byte_ids[
        np.frombuffer(unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, text_bounds).astype(np.int32), ids
    )


class _Symbols:
    """An array-backed doubly linked list of a batch's symbols, each stored at the index of its first character."""

    def __init__(
        self,
        table: MergeTable,
        ids: np.ndarray,
        text_bounds: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self.table = table
        self.salts = salts
        self.dropout = dropout
        self.piece = np.append(ids.astype(np.int64), NO_PIECE)
        self.previous = np.arange(-1, len(ids))
        self.following = np.arange(1, len(ids) + 2)
        self.candidate, is_known_pair = table.look_up(self.piece[:-1], self.piece[1:])
        self.opens_segment = np.append(True, ~is_known_pair)
        self.opens_segment[text_bounds] = True

    def merge_all(self) -> np.ndarray:
        segment_bounds = np.flatnonzero(self.opens_segment)
        starts = segment_bounds[:-1]
        lengths = np.diff(segment_bounds)
        initial_ranks = self._ranks(self.candidate, self.salts)
        for prev_width, width in zip((1, *WIDTHS), WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._merge_together(
                starts[in_bucket], lengths[in_bucket], width, initial_ranks
            )
        for segment in np.flatnonzero(lengths > WIDTHS[-1]):
            self._merge_by_heap(
                int(segment_bounds[segment]), int(segment_bounds[segment + 1])
            )
        return self.piece[:-1]

    def _ranks(self, piece_ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return np.where(
            should_drop_merge(salts, piece_ids.view(np.uint64), self.dropout),
            NO_MERGE_RANK,
            self.table.ranks[piece_ids],
        )

    def _merge(self, left):
        """Merge the symbols at ``left`` with their right neighbours and return those neighbours' positions."""
        right = self.following[left]
        successor = self.following[right]
        self.piece[left], self.piece[right] = self.candidate[left], MERGED_AWAY
        self.following[left], self.previous[successor] = successor, left
        return right

    def _merge_together(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        width: int,
        initial_ranks: np.ndarray,
    ) -> None:
        """Run vectorized merges. Each matrix column is one segment's queue, with entries of rank * width + offset."""
        offsets = np.arange(width, dtype=np.int32)[:, None]
        ranks = initial_ranks.take(starts + offsets, mode="clip")
        queues = np.where(offsets < lengths - 1, ranks, NO_MERGE_RANK) * width + offsets

        def update_candidates(left: np.ndarray, segments: np.ndarray) -> None:
            right = self.following[left]
            offset = left - starts[segments]
            piece_ids, _ = self.table.look_up(self.piece[left], self.piece[right])
            piece_ids[self.opens_segment[right]] = NO_PIECE
            self.candidate[left] = piece_ids
            queues[offset, segments] = (
                self._ranks(piece_ids, self.salts[left]) * width + offset
            )

        while len(
            active := np.flatnonzero(
                (best := queues.min(axis=0)) < NO_MERGE_RANK * width
            )
        ):
            left = starts[active] + best[active] % width
            queues[self._merge(left) - starts[active], active] = NO_MERGE_RANK * width
            update_candidates(left, active)
            has_previous = ~self.opens_segment[left]
            update_candidates(self.previous[left[has_previous]], active[has_previous])

    def _merge_by_heap(self, start: int, end: int) -> None:
        """Merge one segment using a min-heap with lazy deletion: stale entries are skipped when popped."""
        width, heap = end - start, []
        current_entries = np.full(width, -1)

        def update_candidate(left: int) -> None:
            right, offset = self.following[left], left - start
            piece_id = self.table.pairs.get(
                pair_key(int(self.piece[left]), int(self.piece[right])), NO_PIECE
            )
            current_entries[offset] = -1
            if (
                right < end
                and piece_id != NO_PIECE
                and not should_drop_merge(int(self.salts[left]), piece_id, self.dropout)
            ):
                self.candidate[left] = piece_id
                current_entries[offset] = entry = (
                    int(self.table.ranks[piece_id]) * width + offset
                )
                heapq.heappush(heap, entry)

        for pos in range(start, end - 1):
            update_candidate(pos)
        while heap:
            best = heapq.heappop(heap)
            if current_entries[best % width] == best:
                left = start + best % width
                current_entries[self._merge(left) - start] = -1
                update_candidate(left)
                if left > start:
                    update_candidate(int(self.previous[left]))
