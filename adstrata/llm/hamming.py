"""Link 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle.

Split the bits into m parts and assign thresholds that sum to `max_distance - m + 1`, where -1
excludes a part. Two fingerprints within `max_distance` are then within the threshold in at least
one part. Thresholds are chosen per fingerprint, so parts with many candidates can be skipped. See
Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.llm.batches import (
    BatchIterator,
    map_batches,
    group_start_mask,
    aggregate_counts,
)
from adstrata.operators.joins import broadcast_if_small, join_lookup
from adstrata.session import checkpoint_to_parquet

BITS = 64
# Histograms cover cells (sub-parts) of at most this many bits, limiting statistics to a few MB.
CELL_BITS = 16
# Shuffling and sorting one probe costs about as much as verifying this many candidates.
RELATIVE_PROBE_COST = 50
BLOCK_SIZE = 512

_ENTRY_SCHEMA = "bucket long, fingerprint long"


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Connect distinct `fingerprint` values within a Hamming distance of `max_distance`.

    Returns edges (a, b) with the same connected components as the full set of matching pairs. Each
    task reduces its verified pairs to a spanning forest, so a dense cluster produces about one edge
    per member. `n_parts` defaults to the lowest-cost value for the table size, and buckets larger
    than `block_size` are split across tasks. Neither setting affects the components.
    """
    if not 0 <= max_distance < BITS or not (n_parts is None or 2 <= n_parts <= BITS):
        raise ValueError("max_distance must lie in 0..63 and n_parts in 2..64")
    fingerprints = fingerprints.select("fingerprint")
    agreement = aggregate_counts(fingerprints, _accumulate_bit_agreement, (BITS, BITS))
    parts = group_correlated_bits(
        agreement, n_parts or choose_part_count(agreement[0, 0], max_distance)
    )
    shape = (len(parts), len(_split_into_cells(parts[0])), 1 << CELL_BITS)
    histograms = aggregate_counts(
        fingerprints, partial(_accumulate_cell_counts, parts=parts), shape
    )
    broadcast_counts = fingerprints.sparkSession.sparkContext.broadcast(
        _count_by_distance(histograms, max_distance)
    )

    def build_index(batches: BatchIterator) -> BatchIterator:
        for values in map(_get_fingerprints, batches):
            for part_idx, part in enumerate(parts):
                yield _entries(part_idx, _extract_bits(values, part), values)

    def build_probes(batches: BatchIterator) -> BatchIterator:
        planner = ProbePlanner(parts, broadcast_counts.value, max_distance)
        for values in map(_get_fingerprints, batches):
            yield from planner.probes(values)

    index_df, probes_df = (
        map_batches(fingerprints, func, _ENTRY_SCHEMA)
        for func in (build_index, build_probes)
    )
    tiles = _tile_skewed_buckets(index_df, probes_df, block_size).repartition(
        "bucket", "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("bucket", "tile", "probing")
    return map_batches(
        sorted_tiles,
        partial(_verify_candidates, max_distance=max_distance),
        "a long, b long",
    )


def choose_part_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Wide parts need many probes, while narrow parts have buckets that grow with the table.
    """

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        n_probes = sum(
            math.comb(width, unit // n_parts) for unit in range(max_distance + 1)
        )
        return n_probes * (RELATIVE_PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_correlated_bits(agreement: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily group the most correlated bits into parts, widest part first.

    This confines skew to a few parts and keeps the others selective.
    """
    correlation = np.abs(agreement).astype(float)
    unassigned, parts = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        part = []
        while len(part) < width:
            scores = correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(part)
    return parts


@dataclass(frozen=True)
class ProbePlanner:
    """Chooses thresholds per fingerprint. `counts[part, cell, distance, value]` is exact per cell."""

    parts: Sequence[Sequence[int]]
    counts: np.ndarray
    max_distance: int

    def probes(self, values: np.ndarray) -> BatchIterator:
        """Yield batches with one entry for each bucket that a fingerprint must probe."""
        costs = [self._costs(part_idx, values) for part_idx in range(len(self.parts))]
        thresholds = allocate_thresholds(np.stack(costs))
        for part_idx, part in enumerate(self.parts):
            keys = _extract_bits(values, part)
            for distance in range(thresholds[part_idx].max() + 1):
                needs_probe = thresholds[part_idx] >= distance
                for flipped_bits in combinations(range(len(part)), distance):
                    mask = sum(1 << bit for bit in flipped_bits)
                    yield _entries(
                        part_idx, keys[needs_probe] ^ mask, values[needs_probe]
                    )

    def _costs(self, part_idx: int, values: np.ndarray) -> np.ndarray:
        """Estimate probe plus candidate cost per threshold from -1, assuming independent cells."""
        part = self.parts[part_idx]
        distances = range(self.max_distance + 1)
        total = self.counts[part_idx, 0, 0].sum()
        candidates = np.zeros((len(distances), len(values)))
        candidates[0] = total
        for cell, counts in zip(_split_into_cells(part), self.counts[part_idx]):
            fractions = counts[:, _extract_bits(values, cell)] / total
            candidates = np.stack(
                [(candidates[: d + 1] * fractions[d::-1]).sum(0) for d in distances]
            )
        n_probes = np.array(
            [[math.comb(len(part), distance)] for distance in distances], float
        )
        return np.cumulative_sum(
            candidates + RELATIVE_PROBE_COST * n_probes, axis=0, include_initial=True
        )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Select the lowest-cost valid thresholds from `costs[part, threshold + 1, fingerprint]`.

    Dynamic programming allocates `max_distance + 1` units; a part with u units has threshold u - 1.
    """
    n_parts, n_options, n_fingerprints = costs.shape
    min_costs, choices = costs[0], np.zeros(costs.shape, int)
    choices[0] = np.arange(n_options)[:, None]
    for part_idx in range(1, n_parts):
        options = [
            costs[part_idx, : units + 1] + min_costs[units::-1]
            for units in range(n_options)
        ]
        choices[part_idx] = [option.argmin(axis=0) for option in options]
        min_costs = np.stack([option.min(axis=0) for option in options])
    units = np.zeros((n_parts, n_fingerprints), int)
    remaining = np.full(n_fingerprints, n_options - 1)
    for part_idx in reversed(range(n_parts)):
        units[part_idx] = choices[part_idx, remaining, np.arange(n_fingerprints)]
        remaining -= units[part_idx]
    return units - 1


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(((values >> bit) & 1) << position for position, bit in enumerate(bits))


def _split_into_cells(part: Sequence[int]) -> list[Sequence[int]]:
    return [part[start : start + CELL_BITS] for start in range(0, len(part), CELL_BITS)]


def _entries(part_idx: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"bucket": keys + (part_idx << BITS // 2), "fingerprint": values}
    )


def _accumulate_bit_agreement(agreement: np.ndarray, batch: pa.RecordBatch) -> None:
    """For each bit pair, add the number of fingerprints where they agree minus where they differ."""
    signs = 2.0 * ((_get_fingerprints(batch)[:, None] >> np.arange(BITS)) & 1) - 1
    agreement += (signs.T @ signs).astype(np.int64)


def _accumulate_cell_counts(
    counts: np.ndarray, batch: pa.RecordBatch, parts: list[list[int]]
) -> None:
    for part, histograms in zip(parts, counts):
        for cell, histogram in zip(_split_into_cells(part), histograms):
            np.add.at(histogram, _extract_bits(_get_fingerprints(batch), cell), 1)


def _count_by_distance(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    """Count fingerprints at each Hamming distance from every cell value, one bit per pass."""
    counts = np.zeros(
        (*histograms.shape[:2], max_distance + 1, 1 << CELL_BITS), np.float32
    )
    counts[:, :, 0] = histograms
    for bit in range(CELL_BITS):
        counts[:, :, 1:] += counts[:, :, :-1].take(
            np.arange(1 << CELL_BITS) ^ (1 << bit), axis=-1
        )
    return counts


def _tile_skewed_buckets(
    index_df: DataFrame, probes_df: DataFrame, block_size: int
) -> DataFrame:
    """Salt skewed buckets into a grid of tiles, with each probe/entry pair in exactly one tile."""
    block_counts = index_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed = checkpoint_to_parquet(block_counts.where("blocks > 1"))
    index_df = index_df.withColumn("probing", F.lit(False))
    probes_df = probes_df.withColumn("probing", F.lit(True))
    combined = join_lookup(
        index_df.union(probes_df), broadcast_if_small(skewed, skewed.count()), "bucket"
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    replica = F.col("other")
    tile = F.when(F.col("probing"), replica * n_blocks + salt).otherwise(
        salt * n_blocks + replica
    )
    replicated = combined.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return replicated.select("bucket", tile.alias("tile"), "probing", "fingerprint")


def _verify_candidates(batches: BatchIterator, max_distance: int) -> BatchIterator:
    """Compare probes with the index entries sorted before them in the same tile.

    Only index entries are buffered across batches.
    """
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        tile_ids = group_start_mask(batch, ["bucket", "tile"]).cumsum()
        is_probe, values = batch["probing"].to_numpy(
            zero_copy_only=False
        ), _get_fingerprints(batch)
        buffered = [batch.filter(~is_probe & (tile_ids == tile_ids[-1]))]
        starts, ends = (
            np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe] + offset)
            for offset in (0, 1)
        )
        pairs = list(
            _find_close_pairs(
                values[is_probe], values[~is_probe], starts, ends, max_distance
            )
        )
        if pairs:
            yield _build_spanning_forest(np.hstack(pairs))


def _find_close_pairs(
    probes: np.ndarray,
    entries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Scan each probe's range of `entries` in lockstep, yielding matches where entry < probe."""
    while (is_active := starts < ends).any():
        probes = probes[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        candidates = entries[starts]
        is_match = (candidates < probes) & (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        )
        yield np.stack([probes[is_match], candidates[is_match]])
        starts += 1


def _build_spanning_forest(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to edges linking each node to the smallest node in its connected component."""
    nodes = np.unique(pairs)
    edges = np.searchsorted(nodes, pairs)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})
