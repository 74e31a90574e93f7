"""Corpus-wide aggregates for every word window, without shuffling a row per window.

A corpus has about as many windows as words, so an explode, ``groupBy`` and join back would shuffle
many times its size. Instead, texts are hash-partitioned into blocks and processed in three steps:

1. Each block pre-aggregates by key and sends the packed partials to the buckets that own the keys.
2. Each bucket merges its partials and responds only where the total differs from a block's partial.
3. Each block is cogrouped with its responses to get the global aggregate for each of its windows.

Packing is only efficient while a block has many keys per receiver. Above :data:`FAN_OUT` blocks,
keys are therefore shuffled in multiple hops, as in a butterfly network: an intermediate node treats
the partials it receives as its own block and runs the same three steps. Two hops support 400 TB.
Each sender emits one entry per key regardless of its frequency, so even a hot key, such as a
passage shared by half the corpus, causes no task skew.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tillwise.llm.batches import RaggedArray, run_starts

# Text bytes per block. A task needs about 20x this much memory; larger blocks pack better.
BLOCK_BYTES = 6 << 20

# Maximum receivers per block, which leaves about 100 keys in each packed row.
FAN_OUT = 8192

_ROW_BYTES = 32
_MAX_BLOCKS_PER_TASK = 32
_PARTIALS_SCHEMA = "block int, sender int, first long, keys binary, values binary"
_RESPONSES_SCHEMA = "block int, entries binary, values binary"


class KeyedValues(NamedTuple):
    """A 64-bit key, a value and a bucket-routing hash for each window in a block."""

    keys: np.ndarray
    values: np.ndarray
    routes: np.ndarray


EmitFn = Callable[[pa.Table], tuple[KeyedValues, Any]]
FinalizeFn = Callable[[pa.Table, Any, np.ndarray], pa.Table]


@dataclass(frozen=True)
class Aggregation:
    """A per-key combine function and the dtypes used to shuffle keys and values."""

    combine: np.ufunc
    key_type: type
    value_type: type

    def of_groups(self, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Aggregate ``values`` by key.

        Return a representative index and the total for each group, and each entry's group id.
        """
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        totals = self.combine.reduceat(values[order], starts, dtype=np.int64)
        totals = np.minimum(totals, np.iinfo(self.value_type).max).astype(
            self.value_type
        )
        group_ids = np.empty(len(keys), np.int64)
        group_ids[order] = RaggedArray(order, np.append(starts, len(keys))).rows
        return order[starts], totals, group_ids


# Keys are truncated to 32 bits within their bucket. Collisions inflate about one count in 4,000,
# but no count is too low, and all occurrences of a key get the same count.
COUNT = Aggregation(np.add, np.uint32, np.uint32)

# Keys keep all 64 bits. Bucket size does not grow with the corpus, so if the routing hashes are
# independent of the keys, the collision probability per window is below 1e-13 at any scale.
MIN = Aggregation(np.minimum, np.uint64, np.int64)


def emit_unit_counts(keys: np.ndarray) -> KeyedValues:
    return KeyedValues(keys, np.ones(len(keys), np.uint32), keys)


def map_with_global_aggregates(
    texts_df: DataFrame,
    aggregation: Aggregation,
    emit_fn: EmitFn,
    finalize_fn: FinalizeFn,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``finalize_fn(block, state, totals)`` to every block of ``texts_df``.

    ``emit_fn(block)`` returns the block's key-value pairs and any state to pass on. It runs twice
    and must be deterministic. ``totals`` holds the corpus-wide aggregate for each emitted pair.
    The columns other than ``text`` identify a row and determine its block.
    """
    spark = texts_df.sparkSession
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 0
    )
    network = ButterflyNetwork.joining(
        max(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        ),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    row_hash = xxhash64(*(name for name in texts_df.columns if name != "text"))
    blocks_df = texts_df.withColumn(
        "block", pmod(row_hash, lit(network.blocks)).cast("int")
    )
    return _ShuffleRound(network, aggregation).resolve(
        blocks_df, emit_fn, finalize_fn, schema
    )


@dataclass(frozen=True)
class ButterflyNetwork:
    """Routes between blocks with ``hops``-digit ids in base ``radix``, one digit per hop."""

    radix: int
    hops: int
    tasks: int

    @classmethod
    def joining(cls, num_blocks: int, partitions: int) -> Self:
        """Build a network of at least ``num_blocks`` blocks with the fewest hops fan-out allows."""
        num_tasks = max(
            min(num_blocks, partitions), math.ceil(num_blocks / _MAX_BLOCKS_PER_TASK)
        )
        num_blocks = num_tasks * math.ceil(num_blocks / num_tasks)
        num_hops = max(1, math.ceil(math.log(num_blocks, FAN_OUT)))
        return cls(math.ceil(num_blocks ** (1 / num_hops)), num_hops, num_tasks)

    @property
    def blocks(self) -> int:
        return self.radix**self.hops

    def grouped(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.tasks, "block").groupBy("block")

    def receivers(self, sender: int, routes: np.ndarray, hop: int) -> np.ndarray:
        """Return each route's next block from ``sender``; on the last hop, its target bucket."""
        buckets = ((routes >> 32) * self.blocks >> 32).astype(np.int32)
        stride = self.radix**hop
        return (
            sender
            + (buckets // stride % self.radix - sender // stride % self.radix) * stride
        )


@dataclass(frozen=True)
class _ShuffleRound:
    """One exchange of partials and responses. Its receivers are the next round's senders."""

    network: ButterflyNetwork
    total: Aggregation
    number: int = 0

    @property
    def is_last(self) -> bool:
        return self.number == self.network.hops - 1

    def resolve(
        self, df: DataFrame, emit_fn: EmitFn, finalize_fn: FinalizeFn, schema: str
    ) -> DataFrame:
        """Finalize every ``block`` of ``df`` with the aggregates from this and all later rounds."""

        def emit_partials(block: pa.Table) -> pa.Table:
            return self._parcels(block, emit_fn(block)[0])

        def merge_partials(bucket: pa.Table) -> pa.Table:
            pairs, partial_values = self._received(bucket)
            _, totals, group_ids = self.total.of_groups(pairs.keys, pairs.values)
            return _build_responses(bucket, partial_values, totals[group_ids])

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            pairs, state = emit_fn(block)
            unique_indices, totals, group_ids = self.total.of_groups(
                pairs.keys, pairs.values
            )
            _, order = self._routing(block, pairs.routes[unique_indices])
            updated_groups = order[
                RaggedArray.of_bytes(responses["entries"], np.uint32).values
            ]
            totals[updated_groups] = RaggedArray.of_bytes(
                responses["values"], self.total.value_type
            ).values
            return finalize_fn(block, state, totals[group_ids])

        senders = self.network.grouped(df)
        if self.is_last:
            buckets = self.network.grouped(
                senders.applyInArrow(emit_partials, _PARTIALS_SCHEMA)
            )
            responses_df = buckets.applyInArrow(merge_partials, _RESPONSES_SCHEMA)
        else:
            partials_df = senders.applyInArrow(
                emit_partials, f"{_PARTIALS_SCHEMA}, routes binary"
            )
            next_round = _ShuffleRound(self.network, self.total, self.number + 1)
            responses_df = next_round.resolve(
                partials_df, self._received, _build_responses, _RESPONSES_SCHEMA
            )
        return senders.cogroup(self.network.grouped(responses_df)).applyInArrow(
            finalize_block, schema
        )

    def _parcels(self, block: pa.Table, pairs: KeyedValues) -> pa.Table:
        """Pack a block's distinct keys and partial aggregates into one row per receiver."""
        unique_indices, totals, _ = self.total.of_groups(pairs.keys, pairs.values)
        receivers, order = self._routing(block, pairs.routes[unique_indices])
        sorted_indices = unique_indices[order]
        starts = run_starts(receivers)
        payload = {
            "keys": pairs.keys[sorted_indices].astype(self.total.key_type),
            "values": totals[order],
        }
        if not self.is_last:
            payload["routes"] = (pairs.routes[sorted_indices] >> 32).astype(np.uint32)
        offsets = np.append(starts, len(order))
        return pa.table(
            {
                "block": receivers[starts],
                "sender": pa.repeat(block["block"][0], len(starts)),
                "first": starts,
                **{
                    name: RaggedArray(values, offsets).to_bytes()
                    for name, values in payload.items()
                },
            }
        )

    def _received(self, parcels: pa.Table) -> tuple[KeyedValues, RaggedArray]:
        """Unpack received partials into key-value pairs, plus the values grouped by packed row."""
        keys = RaggedArray.of_bytes(parcels["keys"], self.total.key_type).values
        partial_values = RaggedArray.of_bytes(parcels["values"], self.total.value_type)
        if self.is_last:
            return KeyedValues(keys, partial_values.values, keys), partial_values
        # An intermediate node serves many buckets, so mix in the route to keep their keys distinct.
        routes = (
            RaggedArray.of_bytes(parcels["routes"], np.uint32).values.astype(np.uint64)
            << 32
        )
        return KeyedValues(keys ^ routes, partial_values.values, routes), partial_values

    def _routing(
        self, block: pa.Table, routes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries' receivers in ascending order and the indices that sort them."""
        receivers = self.network.receivers(
            block["block"][0].as_py(), routes, self.number
        )
        order = np.argsort(receivers, kind="stable")
        return receivers[order], order


def _build_responses(
    parcels: pa.Table, own: RaggedArray, totals: np.ndarray
) -> pa.Table:
    """Return, for each sender, the entries whose total differs from its partial in ``own``."""
    is_changed = totals != own.values
    entry_indices = (parcels["first"].to_numpy()[own.rows] + own.places).astype(
        np.uint32
    )
    changed_entries = RaggedArray(entry_indices, own.bounds).where(is_changed)
    values = RaggedArray(totals[is_changed], changed_entries.bounds)
    responses = {
        "block": parcels["sender"],
        "entries": changed_entries.to_bytes(),
        "values": values.to_bytes(),
    }
    return pa.table(responses).filter(changed_entries.sizes > 0)
