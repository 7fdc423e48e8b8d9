"""Process Arrow batches within tasks, with memory usage independent of table size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.session import apply_default_settings

BatchIterator = Iterator[pa.RecordBatch]

# Keep batches small: tokenizing one takes roughly 20 times its size in memory.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
CELLS_PER_BLOCK = 1024


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a Spark UDF."""
    apply_default_settings(spark, BATCH_SETTINGS)
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    apply_default_settings(df.sparkSession, BATCH_SETTINGS)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `func` to sorted batches of complete groups. The caller must bound the group size.

    `keys` must be non-null integer columns. A single call can process thousands of small groups.
    """

    def apply_to_complete_groups(batches: BatchIterator) -> BatchIterator:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = np.flatnonzero(group_start_mask(batch, keys))[-1]
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                yield func(batch.slice(0, last_group_start))
        yield from map(func, pending)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        apply_to_complete_groups,
        schema,
    )


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the first row of each group in a batch sorted by `keys`."""
    columns = np.stack([batch[key].to_numpy() for key in keys])
    return np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(axis=0)])


def aggregate_counts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate counts over all rows into an integer array of a fixed `shape`.

    `accumulate` updates a task-local array in place with one batch. These arrays are summed block
    by block on the executors, so the driver collects only one, regardless of the number of tasks.
    """

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        cells = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch({"start": pa.array(blocks, pa.int64()), "cells": cells})

    def deserialize_blocks(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start, cells in zip(*batch.to_pydict().values()):
            yield start, np.frombuffer(cells, np.int64)

    def count_partition(batches: BatchIterator) -> BatchIterator:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(counts, batch)
        starts = range(0, counts.size, CELLS_PER_BLOCK)
        blocks = zip(starts, np.split(counts.ravel(), starts[1:]))
        yield serialize_blocks({start: block for start, block in blocks if block.any()})

    def merge_counts(batches: BatchIterator) -> BatchIterator:
        sums = defaultdict(int)
        for batch in batches:
            for start, block in deserialize_blocks(batch):
                sums[start] += block
        yield serialize_blocks(sums)

    schema = "start long, cells binary"
    block_sums = map_batches(
        map_batches(df, count_partition, schema).repartition("start"),
        merge_counts,
        schema,
    )
    totals = np.zeros(shape, np.int64)
    for start, block in deserialize_blocks(block_sums.toArrow()):
        totals.ravel()[start : start + len(block)] = block
    return totals


def utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with nulls converted to empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_all(values: Iterator[bytes] | Sequence[bytes], seed: int) -> np.ndarray:
    """Return the XXH64 hash of each value."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, flattened and dictionary-encoded."""

    distinct: list[bytes]
    codes: np.ndarray
    text_index: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize texts by splitting on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        dict_array = tokens.flatten().filter(is_word).dictionary_encode()
        text_index = tokens.value_parent_indices().to_numpy()[is_word]
        return cls(
            utf8(dict_array.dictionary), dict_array.indices.to_numpy(), text_index
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all windows of `width` words within a single text."""
        end_text_index = self.text_index[width - 1 :]
        return np.flatnonzero(self.text_index[: len(end_text_index)] == end_text_index)

    def within_text(self, positions: np.ndarray) -> np.ndarray:
        """Convert batch-level word positions to positions relative to the start of each text."""
        return positions - np.searchsorted(self.text_index, self.text_index[positions])
