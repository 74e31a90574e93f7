"""Approximate maximum inner product search (MIPS) using shifted Hilbert curves.

Each vector gets several random low-dimensional projections, and each projection is sorted in
Hilbert order on a randomly shifted grid. Spark range-partitions the keys to rank the rows along
each curve. A query is scored against the rows within a window around its rank on every curve, and
the top matches from all windows are merged.

The right window size depends on the data, so it is calibrated: a bounded sample of the queries is
searched by brute force, and the smallest window that meets the target recall is used. The window
stays small on clustered data. On data without structure it grows with the table.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
    zip_with,
)

from tillwise.llm.tables import sample_by_hash
from tillwise.llm.vectors import (
    top_k_matches,
    to_dense_matrix,
    clean_embeddings,
    kth_largest,
    top_k_indices,
    squared_norm,
)
from tillwise.operators.running_totals import running_totals
from tillwise.runtime.small_tables import lookup
from tillwise.runtime.staging import release, stage

_log = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"

_AXES, _BITS = 10, 6
# Grid extent in standard deviations. The random shift is at most half a standard deviation.
_GRID_SPAN = 8
_SCORE_CELLS = 1 << 20


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1
            swap = (axes[0] ^ axis) & (low_mask * (1 - reflect))
            axes[0] ^= low_mask * reflect | swap
            axis ^= swap
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode each by XOR with the last decoded bit.
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys


@dataclass(frozen=True)
class HilbertEncoder:
    """Maps vectors to one Hilbert key per curve.

    Indexed rows get an extra coordinate that puts them on a sphere whose ``radius`` is the maximum
    row norm, and queries are scaled onto its equator. This reduces maximum inner product search to
    nearest neighbour search.
    """

    width: int
    radius: float
    projections: np.ndarray
    origins: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: float, num_curves: int, seed: int) -> Self:
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        bases = np.linalg.qr(
            rng.normal(size=(num_curves, max(dim + 1, _AXES), _AXES))
        ).Q
        projections = bases[:, : dim + 1]
        projected = _lift_to_sphere(sample / radius) @ projections
        std = projected.std(axis=1, keepdims=True) + 1e-12
        shifts = rng.uniform(-0.5, 0.5, std.shape)
        origins = (
            projected.mean(axis=1, keepdims=True) + (shifts - _GRID_SPAN / 2) * std
        )
        return cls(dim, radius, projections, origins, _GRID_SPAN * std / 2**_BITS)

    def keys(self, vectors: DataFrame, is_row: bool) -> DataFrame:
        """Return ``vec_id``, ``curve``, ``key`` and ``is_row`` (1 for rows, 0 for queries)."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_dense_matrix(batch["embedding"], self.width)
                scale = (
                    self.radius
                    if is_row
                    else np.linalg.norm(points, axis=1, keepdims=True)
                )
                points = _lift_to_sphere(points / scale)
                for curve, projection in enumerate(self.projections):
                    coords = (points @ projection - self.origins[curve]) / self.steps[
                        curve
                    ]
                    keys = hilbert_keys(coords.clip(0, 2**_BITS - 1), _BITS)
                    curve_ids = np.full(len(keys), curve, np.int32)
                    yield pa.record_batch(
                        {"vec_id": batch["vec_id"], "curve": curve_ids, "key": keys}
                    )

        keyed = vectors.mapInArrow(encode_batches, "vec_id long, curve int, key long")
        return keyed.withColumn("is_row", lit(int(is_row)))


@dataclass(frozen=True)
class SearchResult:
    """The matches, the window (rows searched on each side of a query) and the sampled recall."""

    matches: DataFrame
    window: int
    sampled_recall: float


@dataclass(frozen=True)
class HilbertSearch:
    """Approximate top-``k`` inner product search with a target ``recall``.

    The grids are fitted on ``grid_sample`` rows and the window is calibrated on ``probe_queries``
    queries. All rows are indexed and all queries are searched. A task holds at most ``page_rows``
    rows and about as many queries.
    """

    k: int = 20
    recall: float = 0.95
    curves: int = 8
    grid_sample: int = 1024
    probe_queries: int = 200
    page_rows: int = 8192
    seed: int = 42

    def search(self, embeddings: DataFrame, queries: DataFrame) -> SearchResult:
        """Match ``queries`` against ``embeddings``; both have ``vec_id`` and ``embedding``.

        Matches have ``query_id``, ``rank``, ``vec_id`` and ``score`` (the inner product in double
        precision), with ties broken by lowest id. A query never matches its own id. Vectors that
        are null, zero or non-finite, or have a null id, are dropped. Shorter vectors are
        zero-padded, and rows are deduplicated by id, keeping the greatest vector.
        """
        rows, queries = (
            stage(clean_embeddings(df).where(squared_norm() > 0), "vectors")
            for df in (embeddings, queries)
        )
        sample = sample_by_hash(rows, self.grid_sample, self.seed)
        probes = sample_by_hash(queries, self.probe_queries, self.seed)
        if not len(sample) or not len(probes):
            empty_matches = rows.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
            release(rows, queries)
            return SearchResult(top_k_matches(empty_matches, self.k), 0, 1.0)

        dim = rows.union(queries).agg(F.max(size("embedding"))).first()[0]
        radius = math.sqrt(rows.agg(F.max(squared_norm())).first()[0])
        encoder = HilbertEncoder.fit(
            to_dense_matrix(sample["embedding"], dim), radius, self.curves, self.seed
        )
        ranks = stage(
            _curve_ranks(encoder.keys(rows, True).union(encoder.keys(queries, False))),
            "places",
        )
        row_ranks, query_ranks = (
            ranks.where(col("is_row") == flag).drop("is_row") for flag in (1, 0)
        )

        distances = _min_rank_distances(
            brute_force_search(rows, probes, dim, self.k), row_ranks, query_ranks
        )
        min_window = (
            np.quantile(distances, self.recall, method="higher")
            if len(distances)
            else 0
        )
        window = max(int(min_window), self.k + 1)
        if 2 * window * self.curves > rows.count():
            _log.warning(
                "windows of %d rows add up to more than a full scan per query",
                2 * window,
            )
        candidates = self._scan(
            rows.join(row_ranks, "vec_id"),
            queries.join(query_ranks, "vec_id"),
            window,
            dim,
        )
        matches = stage(top_k_matches(candidates, self.k), "matches")
        release(rows, queries, ranks)
        return SearchResult(
            matches,
            window,
            float(np.mean(distances <= window)) if len(distances) else 1.0,
        )

    def _scan(
        self, rows: DataFrame, queries: DataFrame, window: int, dim: int
    ) -> DataFrame:
        """Score each query against the pages that overlap its window on each curve."""
        k, page_rows = self.k, min(window, self.page_rows)
        page_keys = ["curve", "page"]

        def page_at(offset: int) -> Column:
            return floor(greatest(col("place") + offset, lit(0)) / page_rows)

        per_curve_cols = [
            "vec_id",
            "embedding",
            posexplode("places").alias("curve", "place"),
        ]
        row_pages = rows.select(*per_curve_cols).withColumn("page", page_at(0))
        pages_in_window = explode(sequence(page_at(-window), page_at(window)))
        query_pages = queries.select(*per_curve_cols).withColumn(
            "page", pages_in_window
        )

        # Identical queries share a rank, causing skew: salt the queries and replicate hot pages.
        salt_counts = lookup(
            query_pages.groupBy(*page_keys).agg(
                ceil(count("*") / self.page_rows).alias("copies")
            )
        )
        query_pages = query_pages.join(salt_counts, page_keys).withColumn(
            "copy", pmod(xxhash64("vec_id"), "copies")
        )
        all_salts = explode(sequence(lit(0), col("copies") - 1))
        row_pages = row_pages.join(salt_counts, page_keys).withColumn("copy", all_salts)
        query_groups, row_groups = (
            df.select(*page_keys, "copy", "vec_id", "embedding").groupBy(
                *page_keys, "copy"
            )
            for df in (query_pages, row_pages)
        )
        return query_groups.cogroup(row_groups).applyInArrow(
            lambda query_table, row_table: local_top_k(query_table, row_table, dim, k),
            _MATCHES_SCHEMA,
        )


def brute_force_search(
    rows: DataFrame, queries: pa.Table, dim: int, k: int
) -> DataFrame:
    """Return the exact top ``k`` matches for a few collected queries in one scan of ``rows``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from local_top_k(queries, pa.table(batch), dim, k).to_batches()

    return top_k_matches(rows.mapInArrow(score_batches, _MATCHES_SCHEMA), k)


def local_top_k(queries: pa.Table, rows: pa.Table, dim: int, k: int) -> pa.Table:
    """Return the top ``k`` matches in ``rows`` for each query.

    Rounding in a matrix product varies between blocks, so it is only used to select candidates.
    These are rescored one dimension at a time, so a pair gets the same score in every block.
    """
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix = to_dense_matrix(queries["embedding"], dim)
    row_matrix = to_dense_matrix(rows["embedding"], dim)
    max_norm = np.linalg.norm(row_matrix, axis=1).max(initial=0)
    tolerance = (
        4
        * dim
        * np.finfo(float).eps
        * max_norm
        * np.linalg.norm(query_matrix, axis=1, keepdims=True)
    )

    results = [(query_ids[:0], row_ids[:0], np.zeros(0))]
    num_chunks = math.ceil(len(query_matrix) * len(row_matrix) / _SCORE_CELLS)
    for chunk in (
        np.array_split(np.arange(len(query_matrix)), num_chunks) if num_chunks else ()
    ):
        not_self = query_ids[chunk, None] != row_ids
        approx_scores = np.where(not_self, query_matrix[chunk] @ row_matrix.T, -np.inf)
        query_idx, row_idx = np.nonzero(
            not_self
            & (approx_scores >= kth_largest(approx_scores, k) - tolerance[chunk])
        )
        query_idx = chunk[query_idx]
        scores = sum(
            query_matrix[query_idx, axis] * row_matrix[row_idx, axis]
            for axis in range(dim)
        )
        top_idx = top_k_indices(query_idx, row_ids[row_idx], scores, k).values
        results.append(
            (query_ids[query_idx[top_idx]], row_ids[row_idx[top_idx]], scores[top_idx])
        )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _lift_to_sphere(points: np.ndarray) -> np.ndarray:
    """Append a coordinate that maps points in the unit ball onto the unit sphere."""
    extra_coord = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
    return np.column_stack([points, extra_coord])


def _curve_ranks(keys: DataFrame) -> DataFrame:
    """Rank every row and query on each curve by the number of indexed rows that precede it."""
    ranked = running_totals(
        keys, ["is_row"], order_by=["key", "is_row", "vec_id"], by=["curve"]
    )
    by_curve = array_sort(collect_list(struct("curve", "is_row_below")))
    return ranked.groupBy("is_row", "vec_id").agg(
        by_curve["is_row_below"].alias("places")
    )


def _min_rank_distances(
    ground_truth: DataFrame, row_ranks: DataFrame, query_ranks: DataFrame
) -> np.ndarray:
    """Return each ground-truth match's minimum rank distance from its query across all curves."""
    query_matches = query_ranks.toDF("query_id", "origins").join(
        lookup(ground_truth), "query_id"
    )
    distances = zip_with(
        "places", "origins", lambda row_rank, query_rank: F.abs(row_rank - query_rank)
    )
    min_distances = row_ranks.join(lookup(query_matches), "vec_id").select(
        array_min(distances)
    )
    return min_distances.toArrow().column(0).to_numpy()
