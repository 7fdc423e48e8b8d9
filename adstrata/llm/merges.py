"""Standard BPE merging, used to encode the leaves and boundary windows in `byte_bpe`.

Repeatedly merge the adjacent pair of tokens whose concatenation has the lowest rank in the
vocabulary, leftmost first on ties, until no pair can be merged. A token's rank is also its id.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa

# Vectorized merging needs one pass per merge, so longer strings are merged individually by heap.
MAX_VECTORIZED_BYTES = 48

_NO_TOKEN = np.iinfo(np.int32).max


def get_bytes_and_offsets(
    strings: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets, including the end offset, of an unsliced array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


class BpeMerger:
    """Applies the BPE merges of one vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(pair_ranks))
        self._merged = np.array([*pair_ranks.values(), _NO_TOKEN])

    def encode(self, strings: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each string."""
        data, offsets = get_bytes_and_offsets(strings)
        lengths = np.diff(offsets)
        tokens = self._byte_ids[data]
        is_short = (lengths > 0) & (lengths <= MAX_VECTORIZED_BYTES)
        self._merge_in_step(
            tokens, np.flatnonzero(is_short.repeat(lengths)), lengths[is_short]
        )
        for string_idx in np.flatnonzero(lengths > MAX_VECTORIZED_BYTES):
            span = slice(offsets[string_idx], offsets[string_idx + 1])
            self._merge_by_heap(tokens[span], data[span].tobytes())
        starts = np.flatnonzero(tokens != _NO_TOKEN)
        ids = tokens[starts].astype(np.int32)
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), ids)

    def _merge_in_step(
        self, tokens: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge `tokens` in place, applying one merge per string in each vectorized pass.

        `positions` holds the indices of the strings' tokens, and `lengths` the count per string.
        """
        ranks = self._rank(tokens[positions], tokens[np.roll(positions, -1)])
        while len(positions):
            ends = lengths.cumsum()
            ranks[ends - 1] = _NO_TOKEN
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            can_merge = best_pairs >> 32 != _NO_TOKEN
            left = best_pairs[can_merge] & 0xFFFFFFFF
            tokens[positions[left]], tokens[positions[left + 1]] = (
                ranks[left],
                _NO_TOKEN,
            )
            before, merged, after = tokens[
                positions.take([left - 1, left, left + 2], mode="wrap")
            ]
            ranks[left - 1], ranks[left] = self._rank(before, merged), self._rank(
                merged, after
            )
            keep_mask = can_merge.repeat(lengths)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_by_heap(self, tokens: np.ndarray, data: bytes) -> None:
        """Merge one string in place using a linked list of boundaries; skip stale heap entries."""
        length, heap = len(data), []
        next_boundary = list(range(1, length + 2))
        prev_boundary = list(range(-1, length))

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (
                start >= 0
                and end <= length
                and (rank := self.ranks.get(data[start:end])) is not None
            ):
                heappush(heap, (rank, start, middle, end))

        for middle in range(1, length):
            push_candidate(middle - 1, middle, middle + 1)
        while heap:
            rank, start, middle, end = heappop(heap)
            if next_boundary[start] == middle and next_boundary[middle] == end:
                tokens[start], tokens[middle] = rank, _NO_TOKEN
                next_boundary[start], next_boundary[middle], prev_boundary[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(prev_boundary[start], start, end)
                push_candidate(start, end, next_boundary[end])
