"""Exact top-k search using Fagin's threshold algorithm.

Rows are hash-partitioned into shards and queries into blocks, with one task per (block, shard)
pair. The task sorts the shard once per dimension and scans each list from the end that scores
highest for the query. A row found in any list is scored in full. The inner product with the values
at the current depth is an upper bound for all unseen rows, so a query terminates as soon as its
k-th score exceeds that bound.

Early termination depends on the data: it is most effective when a few dimensions dominate or the
dimensions are correlated, and least effective with many independent dimensions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from tillwise.llm.vectors import (
    top_k_matches,
    to_dense_matrix,
    clean_embeddings,
    kth_largest,
    top_k_indices,
    squared_norm,
)
from tillwise.runtime.staging import release, stage

_SCORE_CELLS = 1 << 21
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class ThresholdSearch:
    """Finds each query's ``k`` largest inner products, quantizing with ``floor(scale * x)``.

    Each shard and each query block holds about ``task_cells`` vector components.
    """

    k: int = 5
    scale: float = 256
    task_cells: int = 1 << 21

    def search(self, embeddings_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and integer ``score`` for the top-k matches.

        Both inputs have ``vec_id`` and ``embedding``. Ties go to the lower id, and a query never
        matches its own id. Vectors are dropped if they are null or non-finite, have no id, or have
        a norm large enough to overflow a 64-bit score. Zero vectors are kept. Shorter vectors are
        zero-padded, and rows that share an id are deduplicated by keeping the greatest vector.
        """
        candidates_df, queries_df = (
            stage(self._integers(df), "vectors") for df in (embeddings_df, queries_df)
        )
        dim = (
            candidates_df.union(queries_df).agg(F.max(size("embedding"))).first()[0]
            or 1
        )
        num_shards, num_blocks = (
            math.ceil(max(df.count(), 1) * dim / self.task_cells)
            for df in (candidates_df, queries_df)
        )
        num_shards = max(
            num_shards,
            candidates_df.sparkSession.sparkContext.defaultParallelism // num_blocks,
        )
        k = self.k

        def replicate_to_tasks(
            df: DataFrame,
            num_buckets: int,
            bucket_stride: int,
            num_replicas: int,
            replica_stride: int,
        ) -> GroupedData:
            first_task = pmod(xxhash64("vec_id"), lit(num_buckets)) * bucket_stride
            task_ids = sequence(
                first_task,
                first_task + (num_replicas - 1) * replica_stride,
                lit(replica_stride),
            )
            replicated_df = df.withColumn("task", explode(task_ids.cast("array<int>")))
            return replicated_df.repartitionById(
                num_shards * num_blocks, "task"
            ).groupBy("task")

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            index = SortedLists(
                shard["vec_id"].to_numpy(),
                to_dense_matrix(shard["embedding"], dim, np.int64),
            )
            query_ids = block["vec_id"].to_numpy()
            weights = to_dense_matrix(block["embedding"], dim, np.int64)
            batches = np.array_split(
                np.arange(len(query_ids)),
                1 + len(query_ids) * len(shard) // _SCORE_CELLS,
            )
            matches = np.hstack(
                [index.top(query_ids[batch], weights[batch], k)[0] for batch in batches]
            )
            return pa.table(list(matches), names=["query_id", "vec_id", "score"])

        cogrouped = replicate_to_tasks(
            queries_df, num_blocks, num_shards, num_shards, 1
        ).cogroup(
            replicate_to_tasks(candidates_df, num_shards, 1, num_blocks, num_shards)
        )
        shard_matches_df = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )
        matches_df = stage(top_k_matches(shard_matches_df, self.k), "matches")
        release(candidates_df, queries_df)
        return matches_df

    def _integers(self, embeddings_df: DataFrame) -> DataFrame:
        valid_df = clean_embeddings(embeddings_df).where(
            squared_norm() * self.scale**2 < 2.0**62
        )
        quantized = transform(
            "embedding", lambda x: floor(x.cast("double") * self.scale)
        )
        return valid_df.withColumn("embedding", quantized)


class SortedLists:
    """An index over a shard of integer vectors, with one ascending list of rows per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def top(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return the top-k matches and the number of rows scanned.

        Matches are a 3 x n array of query ids, row ids and scores. Queries scan the lists together,
        doubling the depth on each iteration, so a row is fetched once for all active queries.
        """
        seen = np.zeros(len(self.ids), bool)
        matches = np.zeros((3, 0), np.int64)
        kth_scores = np.full(len(weights), _NO_SCORE)
        active, depth = np.arange(len(weights)), 0
        while len(active) and not seen.all():
            next_depth = min(max(2 * depth, 1), len(seen))
            new_rows = self._sorted_access(weights[active], depth, next_depth)
            new_rows = new_rows[~seen[new_rows]]
            depth = next_depth
            seen[new_rows] = True
            if len(new_rows):
                not_self = query_ids[active, None] != self.ids[new_rows]
                scores = np.where(
                    not_self,
                    _inner_products(weights[active], self.vectors[new_rows]),
                    _NO_SCORE,
                )
                cutoff = np.maximum(kth_scores[active, None], kth_largest(scores, k))
                query_idx, row_idx = np.nonzero(not_self & (scores >= cutoff))
                matches = np.hstack(
                    [
                        matches,
                        [
                            active[query_idx],
                            self.ids[new_rows[row_idx]],
                            scores[query_idx, row_idx],
                        ],
                    ]
                )
                ranked = top_k_indices(*matches, k)
                kth_indices = ranked.values[ranked.places == k - 1]
                kth_scores[matches[0, kth_indices]] = matches[2, kth_indices]
                matches = matches[:, ranked.values]
            # An unseen row that ties the k-th score could still win the tie-break with a lower id.
            active = active[
                (kth_scores[active] == _NO_SCORE)
                | (kth_scores[active] <= self._bound(weights[active], depth))
            ]
        return np.array([query_ids[matches[0]], matches[1], matches[2]]), int(
            seen.sum()
        )

    def _sorted_access(self, weights: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the rows between depths ``start`` and ``end``.

        Lists are read from the top for positive weights and from the bottom for negative ones.
        """
        from_top = (weights > 0).any(axis=0)
        from_bottom = (weights < 0).any(axis=0)
        # A zero query ties with every row, so it needs a full scan of at least one list.
        from_top[0] |= not weights.any()
        return np.union1d(
            self.rows[::-1][start:end, from_top], self.rows[start:end, from_bottom]
        )

    def _bound(self, weights: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound, rounded up, on the score of a row past ``depth`` in every list."""
        frontier = np.where(weights > 0, self.values[-depth], self.values[depth - 1])
        terms = weights * frontier.astype(float)
        return terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)


def _inner_products(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 math when it loses no precision."""
    if int(np.abs(weights).sum(axis=1).max()) * int(np.abs(vectors).max()) < 2**53:
        return (weights.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return weights @ vectors.T
