"""Helpers for processing Arrow batches as ragged NumPy arrays in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

# Target number of text bytes or list items a task processes at a time. Rows are never split.
SLICE_ITEMS = 2 << 20

ArrowColumn = pa.Array | pa.ChunkedArray


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def sized(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(
            values, np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> Self:
        """Build from a list column. Null lists become empty rows."""
        sizes = pc.list_value_length(column).fill_null(0)
        return cls.sized(np.asarray(pc.list_flatten(column)), np.asarray(sizes))

    @classmethod
    def of_bytes(cls, column: ArrowColumn, dtype: type = np.uint8) -> Self:
        """Build from a string or binary column viewed as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.sizes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, row_indices: np.ndarray) -> Self:
        sizes = self.sizes[row_indices]
        return self.sized(
            self.values[concat_ranges(self.bounds[row_indices], sizes)], sizes
        )

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def map_slices(
    df: DataFrame,
    keep: Sequence[str | Column],
    input_cols: Sequence[str | Column],
    func: Callable[..., Sequence[pa.Array | np.ndarray]],
    result_ddl: str,
) -> DataFrame:
    """Return each row's ``keep`` columns and ``func(*input_cols)``, typed by ``result_ddl``.

    The first input must be a text or list column. Batches are sliced by its value lengths, so
    memory use depends on neither the partition size nor Spark's batch settings.
    """
    selected_df = df.select(*keep, *input_cols)
    num_keep_cols = len(keep)
    schema = StructType(
        [
            *selected_df.schema.fields[:num_keep_cols],
            *StructType.fromDDL(result_ddl).fields,
        ]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.column(num_keep_cols)):
                columns = batch[row_slice].columns
                results = func(*columns[num_keep_cols:])
                yield pa.record_batch(
                    [*columns[:num_keep_cols], *results], names=schema.names
                )

    renamed_df = selected_df.toDF(
        *(f"column_{index}" for index in range(len(selected_df.columns)))
    )
    return renamed_df.mapInArrow(process_batches, schema)


def iter_slices(column: pa.Array) -> Iterator[slice]:
    """Split a text or list column into row slices of about :data:`SLICE_ITEMS` bytes or items."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    ends = np.cumsum(length_func(column).fill_null(0).to_numpy())
    bounds = [*run_starts(ends // SLICE_ITEMS).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(bounds))
