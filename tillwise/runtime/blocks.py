"""Distributed sums of array-valued statistics.

Hundreds of k-means runs, or distances to thousands of customers, are matrix products that are
awkward to express in SQL. Instead, each task applies a NumPy function to its Arrow batches and
accumulates a partial sum, and Spark aggregates the partial sums. The amount of data shuffled and
collected depends on the size of the statistic rather than the row count.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# Partial sums use a fixed-width schema so that every sum reuses the same compiled aggregation.
_LANES = [f"lane_{lane}" for lane in range(4)]
_PARTIAL_SCHEMA = StructType(
    [
        StructField("chunk", LongType()),
        *(StructField(lane, DoubleType()) for lane in _LANES),
    ]
)

# Number of doubles a task processes at a time, sized to fit in the CPU cache.
_WORKING_CELLS = 1 << 18
_MIN_BLOCK_ROWS = 256


def as_array(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a NumPy array of doubles with shape (rows, columns)."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def sum_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``statistic(batch)``, an array of the given shape, over a DataFrame's Arrow batches."""
    size = math.prod(shape)
    chunk_count = math.ceil(size / len(_LANES))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(chunk_count * len(_LANES))
        for batch in filter(len, batches):
            total[:size] += statistic(batch).ravel()
        lanes = total.reshape(len(_LANES), chunk_count)
        yield pa.record_batch(
            [np.arange(chunk_count), *lanes], names=_PARTIAL_SCHEMA.names
        )

    partial_sums = df.mapInArrow(sum_partition, _PARTIAL_SCHEMA)
    chunk_sums = partial_sums.groupBy("chunk").sum(*_LANES).toArrow()
    total = np.zeros((len(_LANES), chunk_count))
    total[:, chunk_sums["chunk"].to_numpy()] = as_array(chunk_sums.columns[1:]).T
    return total.ravel()[:size].reshape(shape)


class Blocks:
    """A numeric DataFrame processed as NumPy row blocks, with nulls converted to NaN."""

    def __init__(self, df: DataFrame):
        self.rows = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))

    def sum(
        self, statistic: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum ``statistic(block)``, an array of the given shape, over all row blocks."""
        block_size = max(_MIN_BLOCK_ROWS, _WORKING_CELLS // shape[0])

        def sum_blocks(batch: pa.RecordBatch) -> np.ndarray:
            matrix = as_array(batch.columns)
            offsets = range(0, len(matrix), block_size)
            return sum(
                statistic(matrix[offset : offset + block_size]) for offset in offsets
            )

        return sum_batches(self.rows, sum_blocks, shape)
