"""Feature vectors packed into binary columns for iterative algorithms.

Spark serialises rows to Python value by value, which costs more than the k-means step itself.
Once packed into byte strings, the points only need to be copied on each pass.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillwise.runtime.blocks import as_array, sum_batches

# Spark sizes Arrow batches by row count, so each packed row must stay small.
_POINTS_PER_ROW = 16

_BLOCK_POINTS = 8192

# Equivalent plans share one Spark cache entry, so reference-count it across concurrent fits.
_cache_ref_counts: Counter[int] = Counter()
_CACHE_LOCK = Lock()


@dataclass(frozen=True)
class PackedPoints:
    """Rows that each pack a few ``points``, their subset ``flags`` and ID hashes (``lots``)."""

    rows: DataFrame
    width: int
    subset_count: int

    @classmethod
    def of(cls, df: DataFrame, width: int) -> "PackedPoints":
        """Pack ``df``, whose columns must be ``width`` features, subset flags, then ``customer_id``."""

        def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            points = as_array(batch.columns[:width])
            flags = as_array(batch.columns[width:-1]) > 0
            packed_columns = map(
                _pack_values, (points, flags, batch.column(-1).to_numpy())
            )
            return pa.record_batch(list(packed_columns), ["points", "flags", "lots"])

        hashed_df = df.withColumn("customer_id", xxhash64("customer_id"))
        packed_df = hashed_df.mapInArrow(
            lambda batches: map(pack_batch, batches),
            "points binary, flags binary, lots binary",
        )
        return cls(packed_df, width, len(df.columns) - width - 1)

    def persist(self) -> None:
        """Cache the rows until every caller has called :meth:`unpersist`."""
        with _CACHE_LOCK:
            _cache_ref_counts[self.rows.semanticHash()] += 1
            self.rows.persist()

    def unpersist(self) -> None:
        with _CACHE_LOCK:
            _cache_ref_counts[plan_hash := self.rows.semanticHash()] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                self.rows.unpersist()

    def sum(
        self,
        statistic: Callable[[np.ndarray, np.ndarray], np.ndarray],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Sum ``statistic(points, in_subset)``, an array of the given shape, over all points."""
        width = self.width

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            points, in_subset = unpack_batch(batch, width)
            blocks = (
                slice(i, i + _BLOCK_POINTS)
                for i in range(0, len(points), _BLOCK_POINTS)
            )
            return sum(
                statistic(points[block], in_subset[:, block]) for block in blocks
            )

        return sum_batches(self.rows.drop("lots"), aggregate_batch, shape)


def unpack_batch(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch into a (points, features) array and a (subsets, points) boolean mask."""
    points = _unpack_values(batch["points"], float).reshape(-1, width)
    return (
        points,
        _unpack_values(batch["flags"], bool).reshape(len(points), -1).T.copy(),
    )


def unpack_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return _unpack_values(batch["lots"], np.uint64)


def _pack_values(values: np.ndarray) -> pa.Array:
    offsets = range(0, len(values), _POINTS_PER_ROW)
    return pa.array(
        [values[i : i + _POINTS_PER_ROW].tobytes() for i in offsets], pa.binary()
    )


def _unpack_values(packed: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
