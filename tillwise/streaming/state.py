"""State tables that let a micro-batch read only the keys it contains.

Rows are sorted by key and stored in small Parquet pages. A batch's keys are converted to a
range predicate, which is pushed down to skip files and pages with no matching keys.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.operators.hot_keys import Split
from tillwise.runtime import files
from tillwise.runtime.small_tables import SMALL_TABLE_ROWS, local_table
from tillwise.runtime.staging import force_bucketed_scan
from tillwise.schemas import ORDER, ORDER_COLUMNS
from tillwise.sources.outputs import OutputFolder

# History from the batch run is stored under the ID preceding the first micro-batch.
HISTORY_BATCH = -1

KEYED_ORDER = StructType([*ORDER, StructField("order_key", LongType())])

_PAGE_ROWS = 200
_RUN_ROWS = 500_000
_MAX_RANGES = 128
_COMPACTION_FAN_IN = 4
_ORDER_HASH_BITS = 40
_SHIFTS = (0, 16, _ORDER_HASH_BITS, 56)


def with_order_key(orders: DataFrame) -> DataFrame:
    """Select the six order columns and add ``order_key``: their hash, prefixed with the day."""
    day = shiftleft(unix_date("order_date").cast("long"), _ORDER_HASH_BITS)
    digest = shiftrightunsigned(xxhash64(*ORDER_COLUMNS), 64 - _ORDER_HASH_BITS)
    return orders.select(*ORDER_COLUMNS, (day + digest).alias("order_key"))


def write_sorted(
    folder: OutputFolder, name: str, data: DataFrame | Split, key: str
) -> DataFrame:
    """Write a table sorted by ``key`` so that :func:`key_range_filter` can skip most of it.

    Both parts of a ``Split`` are already evenly distributed, so they are sorted within partitions.
    This avoids shuffling the history, but each lookup reads one page per sorted run.
    """
    # Parquet v2 pages delta-encode the sorted keys.
    options = {
        "parquet.page.row.count.limit": _PAGE_ROWS,
        "parquet.writer.version": "v2",
    }
    if isinstance(data, DataFrame):
        return folder.write_table(name, data.orderBy(key), options)
    num_partitions = 1 + data.keys.table_rows // _RUN_ROWS
    sorted_split = data.map(
        lambda df: df.coalesce(num_partitions).sortWithinPartitions(key)
    )
    with force_bucketed_scan(folder.spark):
        return folder.write_table(name, sorted_split.whole, options)


def key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a bounded-size range filter that matches the batch's integer keys and few others.

    The ranges exclude the widest gaps between keys. If there are too many keys to collect, they
    are bucketed by their high bits; for order keys, a bucket covers at worst a whole day.
    """
    non_null = batch.where(col(key).isNotNull())
    estimates = non_null.agg(
        *(approx_count_distinct(shiftright(key, n)) for n in _SHIFTS)
    )
    for shift, bucket_count in zip(_SHIFTS, estimates.first(), strict=True):
        if bucket_count > 2 * SMALL_TABLE_ROWS and shift != _SHIFTS[-1]:
            # The estimate is well over the limit, so skip the shuffle for an exact count.
            continue
        buckets = non_null.groupBy(shiftright(key, shift))
        bounds = (
            buckets.agg(F.min(key), F.max(key)).limit(SMALL_TABLE_ROWS + 1).toArrow()
        )
        if len(bounds) <= SMALL_TABLE_ROWS:
            break
    if not len(bounds):
        return lit(False)
    lows, highs = (np.sort(column) for column in bounds.columns[1:])
    gaps = lows[1:].astype(float) - highs[:-1]
    gap_indices = np.sort(np.argsort(-gaps, kind="stable")[: _MAX_RANGES - 1])
    ranges = zip(
        [lows[0], *lows[gap_indices + 1]], [*highs[gap_indices], highs[-1]], strict=True
    )
    return expr(_range_predicate(key, list(ranges)))


def _range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary-searches the ranges to limit comparisons per row."""
    if len(ranges) == 1:
        return f"({key} >= {ranges[0][0]}L AND {key} <= {ranges[0][1]}L)"
    middle = len(ranges) // 2
    lower = _range_predicate(key, ranges[:middle])
    upper = _range_predicate(key, ranges[middle:])
    pivot = ranges[middle][0]
    return f"({key} < {pivot}L AND {lower} OR {key} >= {pivot}L AND {upper})"


class _Segment(NamedTuple):
    first: int
    last: int

    @property
    def span(self) -> int:
        return self.last - self.first


class StateTable:
    """Streaming job state, stored as sorted segments that each cover a range of batches.

    A replayed batch overwrites its own segment. Four segments of equal span are compacted into
    one, applying ``fold`` if given, so the segment count grows logarithmically with the batch
    count. Superseded segments are deleted if this instance wrote them; those from a previous run
    are ignored but left in place.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: StructType | str,
        key: str,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.folder = folder
        self.name = f"state/{name}"
        self.key = key
        self.fold = fold
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: set[_Segment] = set()

    def write(self, batch_id: int, data: DataFrame | Split) -> DataFrame:
        return self._store(_Segment(batch_id, batch_id), data)

    def has_batch(self, batch_id: int) -> bool:
        return any(
            segment.first <= batch_id <= segment.last for segment in self._segments()
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows from earlier batches, compacting their segments first if needed."""
        segments = [segment for segment in self._segments() if segment.last < batch_id]
        while _can_compact(candidates := segments[-_COMPACTION_FAN_IN:]):
            merged = _Segment(candidates[0].first, candidates[-1].last)
            self._store(merged, self.fold(self._read(candidates)))
            segments[-_COMPACTION_FAN_IN:] = [merged]
            for superseded in self._written.intersection(candidates):
                file_system, path = files.resolve_hadoop_path(
                    self.folder.spark, self.folder.path(self._part(superseded))
                )
                file_system.delete(path, True)
                self._written.remove(superseded)
        return self._read(segments)

    def _store(self, segment: _Segment, data: DataFrame | Split) -> DataFrame:
        def select_columns(df: DataFrame) -> DataFrame:
            return df.select(*self.schema.names)

        data = (
            select_columns(data)
            if isinstance(data, DataFrame)
            else data.map(select_columns)
        )
        stored = write_sorted(self.folder, self._part(segment), data, self.key)
        self._written.add(segment)
        return stored

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return local_table(self.folder.spark, [], self.schema)
        paths = (self.folder.path(self._part(segment)) for segment in segments)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _segments(self) -> list[_Segment]:
        """List the fully written segments not superseded by compaction, oldest first."""
        names = files.list_names(self.folder.spark, self.folder.path(self.name))
        matches = (re.fullmatch(r"batches_(-?\d+)_(-?\d+)", name) for name in names)
        segments = [_Segment(*map(int, match.groups())) for match in matches if match]
        live = []
        for segment in sorted(
            segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if (not live or segment.first > live[-1].last) and self.folder.has_table(
                self._part(segment)
            ):
                live.append(segment)
        return live

    def _part(self, segment: _Segment) -> str:
        return f"{self.name}/batches_{segment.first}_{segment.last}"


def _can_compact(segments: Sequence[_Segment]) -> bool:
    spans = [segment.span for segment in segments if segment.first != HISTORY_BATCH]
    return len(spans) == _COMPACTION_FAN_IN and len(set(spans)) == 1
