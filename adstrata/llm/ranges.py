"""Range-partition rows by a binary `position` sort key so that ordered scans run in parallel.

Each position ends in a tie-breaker, so the rows of a hot key can span multiple partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adstrata.llm.columns import evaluate_once

SAMPLES_PER_RANGE = 20
MAX_BOUND_BYTES = 1024


@dataclass(frozen=True)
class RangePartitioner:
    """Contiguous ranges of positions. The first range starts at the empty byte string."""

    starts: tuple[bytes, ...]

    @classmethod
    def balanced(cls, df: DataFrame) -> RangePartitioner:
        """Split the positions in `df` into about one range per shuffle partition.

        Boundaries come from a bounded sample. They affect load balancing only, not the results.
        """
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = n_partitions * SAMPLES_PER_RANGE
        sample_modulus = df.count() // sample_size + 1
        sampled_df = df.where(
            F.pmod(F.xxhash64("position"), F.lit(sample_modulus)) == 0
        )
        prefixes = sampled_df.select(F.substring("position", 1, MAX_BOUND_BYTES)).limit(
            2 * sample_size
        )
        sample = sorted(prefixes.toArrow()[0].to_pylist())
        boundaries = {
            sample[len(sample) * i // n_partitions]
            for i in range(1, n_partitions)
            if sample
        }
        return cls(tuple(sorted(boundaries | {b""})))

    def of(self, position: Column) -> Column:
        """Return the index of the range that contains `position`, using binary search."""
        starts = F.array(*map(F.lit, self.starts))
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self.starts).bit_length()))]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                candidate = index + stride
                return F.when(F.get(starts, candidate) <= target, candidate).otherwise(
                    index
                )

            return F.aggregate(strides, F.lit(0), advance)

        return evaluate_once(position, binary_search)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that each value of the `range` column has its own partition."""
        return df.repartitionById(len(self.starts), "range")


def cumulative_range_window() -> WindowSpec:
    """Return a window from the start of the range to the current row, ordered by position."""
    window = Window.partitionBy("range").orderBy("position")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
