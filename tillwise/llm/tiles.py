"""Exact similarity join of sets that share a posting list, without materializing candidate pairs.

Each set is assigned to one bounded-size *cell* with other sets from its longest posting list, and
is replicated to a *tile* for each cell it shares a list with. Each pair of sets belongs to exactly
one tile, which computes exact intersection sizes and returns one row per linked set.

Large near-duplicate clusters (the ``crowd`` column) are connected first, in linear time. When only
connectivity is needed, comparisons within a cluster are then skipped. When links are counted, they
are skipped only within its *clique*: the members so similar to the cluster's majority shingles that
any two of them are guaranteed to be linked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.batches import RaggedArray
from tillwise.llm.components import connected_components, local_connected_components
from tillwise.runtime.skew import salted_join
from tillwise.runtime.staging import release, stage

_ENTRIES_PER_SALT = 1024
_SHINGLES_PER_CHUNK = 2048
# Cluster detection costs two tiles per cell, which is cheaper than all pairs from this many cells.
_CROWDED_CELLS = 4

_POSTING_LIST_COLUMNS = ["list", "length", "by_subset"]


@dataclass(frozen=True)
class TiledSimilarityJoin:
    """Compares ``sets`` (``set_id``, ``size``, ``copies``, ``shared``) via posting list ``entries``.

    Sets of up to ``boundary`` shingles are paired with each other only through subset-keyed lists.
    """

    sets: DataFrame
    entries: DataFrame
    threshold: Fraction
    boundary: int
    cell_places: int

    def all_links(self) -> DataFrame:
        """Return rows of ``set_id``, a ``root`` reachable from it and a partial ``links`` count."""
        if (clusters_df := self._crowds()) is None:
            return self._links_beyond(None)
        cliques_df = stage(self._cliques(clusters_df), "cliques")
        release(clusters_df)
        return self._links_beyond(cliques_df)

    def spanning_links(self) -> DataFrame:
        """Return (``set_id``, ``root``) edges with the same connected components as all links."""
        return self._links_beyond(self._crowds(), counting=False)

    def _crowds(self) -> DataFrame | None:
        """Cluster the sets that are linked within a cell, returning ``set_id`` and ``crowd``.

        Each set is assigned to two cells, one by its longest posting list and one by a random long
        list, so near-duplicates are connected regardless of which shingles their edits removed.
        """
        is_long_list = (
            col("length") * col("places") >= _CROWDED_CELLS * self.cell_places
        )
        random_list = xxhash64(min_by("list", xxhash64("set_id", "list")))
        by_set = self.entries.where(is_long_list).groupBy("set_id", "places")
        assignments_df = by_set.agg(array(_longest_list(), random_list).alias("family"))
        assignments_df = stage(
            assignments_df.withColumn("family", explode("family")), "seats"
        )
        if assignments_df.count() == 0:
            release(assignments_df)
            return None

        cells_df = self._sized(assignments_df).select("set_id", _cell_id())
        diagonal_tiles_df = cells_df.withColumns(
            dict.fromkeys(["low_cell", "high_cell"], col("cell"))
        )
        edges_df = stage(
            self._linked(diagonal_tiles_df).select("set_id", "root"), "ties"
        )
        members_df = connected_components(edges_df).toDF("set_id", "crowd")
        roots_df = members_df.select(col("crowd").alias("set_id"), "crowd").distinct()
        clusters_df = stage(members_df.union(roots_df), "crowds")
        release(assignments_df, edges_df)
        return clusters_df

    def _cliques(self, clusters_df: DataFrame) -> DataFrame:
        """Return ``set_id``, ``crowd`` and intra-clique ``links`` for each cluster's clique members.

        A cluster's core is the shingles found in a majority of its sets, so it is under twice their
        mean size. Two sets that contain ``x`` and ``y`` of its ``n`` shingles share at least
        ``x + y - n``. If that lower bound meets the threshold for each set paired with one of the
        same size and core overlap, it also meets the threshold for the two sets together.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        members_df = stage(self.sets.join(clusters_df, "set_id"), "crowd-sets")
        cluster_sizes_df = members_df.groupBy("crowd").agg(count("*").alias("voters"))
        shingles_df = members_df.select("crowd", explode("shared").alias("shingle"))
        shingle_counts_df = shingles_df.groupBy("crowd", "shingle").agg(
            count("*").alias("votes")
        )
        majority_df = salted_join(
            shingle_counts_df, cluster_sizes_df, "crowd", "shingle"
        ).where("2 * votes > voters")
        cores_df = majority_df.groupBy("crowd").agg(
            collect_list("shingle").alias("core")
        )

        core_overlap = F.size(array_intersect("shared", "core")).cast("long")
        in_clique = (numerator + denominator) * (
            2 * core_overlap - F.size("core")
        ) >= 2 * numerator * col("size")
        cliques_df = salted_join(members_df, cores_df, "crowd", "set_id").where(
            in_clique
        )
        cliques_df = stage(cliques_df.select("set_id", "crowd", "copies"), "sure")
        release(members_df)
        totals_df = cliques_df.groupBy("crowd").agg(F.sum("copies").alias("total"))
        link_count = (col("total") - col("copies")).alias("links")
        return salted_join(cliques_df, totals_df, "crowd", "set_id").select(
            "set_id", "crowd", link_count
        )

    def _links_beyond(
        self, clusters_df: DataFrame | None, counting: bool = True
    ) -> DataFrame:
        """Materialize ``clusters_df`` plus the links of all pairs not in the same cluster."""
        columns = ["set_id", "root", "links"] if counting else ["set_id", "root"]
        assignments_df = self.entries.groupBy("set_id", "places").agg(
            _longest_list().alias("family")
        )
        if clusters_df is None:
            assignments_df = assignments_df.withColumn("crowd", lit(None).cast("long"))
        else:
            assignments_df = assignments_df.join(
                clusters_df.select("set_id", "crowd"), "set_id", "left"
            )
        partition_key = when(col("crowd").isNull(), col("family")).otherwise(
            xxhash64("crowd")
        )
        assignments_df = stage(
            assignments_df.withColumn("family", partition_key), "homes"
        )
        cells_df = stage(
            self._sized(assignments_df).select("set_id", "crowd", _cell_id()), "cells"
        )

        postings_df = self.entries.join(cells_df, "set_id")
        if clusters_df is None:
            links_df = self._linked(
                self._visits(postings_df, inside=lit(False))
            ).select(columns)
        else:
            dominant_clusters_df = (
                postings_df.dropna(subset="crowd")
                .groupBy("list")
                .agg(mode("crowd", True))
            )
            postings_df = salted_join(
                postings_df,
                dominant_clusters_df.toDF("list", "ruler"),
                "list",
                "set_id",
                "left",
            )
            links_df = self._linked(
                self._visits(postings_df, _non_null_equal("crowd", "ruler"))
            ).select(columns)
            links_df = links_df.unionByName(
                clusters_df.withColumnRenamed("crowd", "root")
            )
        links_df = stage(links_df, "linked")
        release(assignments_df, cells_df)
        if clusters_df is not None:
            release(clusters_df)
        return links_df

    def _sized(self, assignments_df: DataFrame) -> DataFrame:
        """Add the number of ``cells`` needed for each set's partition key (``family``)."""
        num_cells = ceil(F.sum("places") / self.cell_places).alias("cells")
        return salted_join(
            assignments_df,
            assignments_df.groupBy("family").agg(num_cells),
            "family",
            "set_id",
        )

    def _visits(self, postings_df: DataFrame, inside: Column) -> DataFrame:
        """Assign each set to its tiles, skipping pairs of cells from the same cluster.

        ``inside`` flags the entries in a posting list's largest cluster; those are never paired
        with each other.
        """
        by_cell = postings_df.withColumn("inside", inside).groupBy(
            *_POSTING_LIST_COLUMNS, "cell", "crowd", "inside"
        )
        probes_df = by_cell.agg(
            collect_list(struct("set_id", "size", "reach")).alias("sets")
        )
        cell_bounds_df = by_cell.agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("reach").alias("furthest"),
        ).withColumnsRenamed({"cell": "other", "crowd": "other_crowd"})
        cell_pairs_df = _join_cell_pairs(
            probes_df, "cell", cell_bounds_df.where("NOT inside")
        ).unionByName(
            _join_cell_pairs(
                cell_bounds_df.where("inside"), "other", probes_df.where("NOT inside")
            )
        )
        cell_pairs_df = cell_pairs_df.where(~_non_null_equal("crowd", "other_crowd"))

        def is_candidate(probe: Column) -> Column:
            size = probe["size"]
            max_match_size = probe["reach"]
            is_eligible_list = col("by_subset") | (
                greatest(size, "largest") > self.boundary
            )
            return (
                is_eligible_list
                & (col("smallest") <= max_match_size)
                & (size <= col("furthest"))
            )

        candidate_ids = flatten(collect_set(F.filter("sets", is_candidate)["set_id"]))
        tiles_df = cell_pairs_df.groupBy("cell", "other").agg(
            array_distinct(candidate_ids).alias("visitors")
        )
        return tiles_df.select(
            explode("visitors").alias("set_id"),
            "cell",
            least("cell", "other").alias("low_cell"),
            greatest("cell", "other").alias("high_cell"),
        )

    def _linked(self, tile_assignments_df: DataFrame) -> DataFrame:
        threshold = self.threshold
        by_tile = tile_assignments_df.join(self.sets, "set_id").groupBy(
            "low_cell", "high_cell"
        )
        return by_tile.applyInArrow(
            lambda tile: _link_similar_sets(tile, threshold),
            "set_id long, root long, links long",
        )


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each row of ``left`` with each row of ``right``.

    Posting lists become columns of a binary incidence matrix, one chunk at a time. Values are
    dictionary-encoded in order of first appearance, so a chunk of rare values involves few rows.
    """
    codes = (
        pa.array(np.concatenate([left.values, right.values]))
        .dictionary_encode()
        .indices
    )
    left_codes, right_codes = np.split(codes.to_numpy(), [len(left.values)])
    chunk_bounds = np.arange(
        0, left_codes.max(initial=0) + _SHINGLES_PER_CHUNK + 1, _SHINGLES_PER_CHUNK
    )

    def iter_incidence_chunks(
        side: RaggedArray, side_codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(side_codes)
        offsets = np.searchsorted(side_codes[order], chunk_bounds)
        row_indices = side.rows
        for chunk in RaggedArray(order, offsets):
            unique_rows, local_rows = np.unique(row_indices[chunk], return_inverse=True)
            matrix = np.zeros((len(unique_rows), _SHINGLES_PER_CHUNK), np.float32)
            matrix[local_rows, side_codes[chunk] % _SHINGLES_PER_CHUNK] = 1
            yield unique_rows, matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_iters = iter_incidence_chunks(left, left_codes), iter_incidence_chunks(
        right, right_codes
    )
    for (rows, left_matrix), (columns, right_matrix) in zip(*chunk_iters, strict=True):
        counts[np.ix_(rows, columns)] += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _longest_list() -> Column:
    return F.max(struct("length", "list"))["list"]


def _cell_id() -> Column:
    bucket = pmod(xxhash64("family", "set_id"), "cells")
    return xxhash64(bucket, "family").alias("cell")


def _non_null_equal(left_col: str, right_col: str) -> Column:
    """Return whether both columns are non-null and equal."""
    return (col(left_col) == col(right_col)).eqNullSafe(True)


def _join_cell_pairs(
    salted_df: DataFrame, cell_col: str, replicated_df: DataFrame
) -> DataFrame:
    """Join cells rather than sets: one row per posting list and cell pair, salted by list length."""
    num_salts = ceil(col("length") / _ENTRIES_PER_SALT)
    salted_df = salted_df.drop("inside").withColumn(
        "salt", pmod(xxhash64(cell_col), num_salts)
    )
    replicated_df = replicated_df.drop("inside").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*_POSTING_LIST_COLUMNS, "salt"])


def _link_similar_sets(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's lowest reachable set id and linked document count within a tile."""
    numerator, denominator = threshold.as_integer_ratio()
    tile = tile.sort_by("set_id")
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(tile["cell"], tile[side]))
        for side in ("low_cell", "high_cell")
    )
    shared_shingles = RaggedArray.of_lists(tile["shared"])

    overlap = intersection_sizes(
        shared_shingles.take(low_rows), shared_shingles.take(high_rows)
    )
    is_similar = (numerator + denominator) * overlap >= numerator * (
        sizes[low_rows, None] + sizes[high_rows]
    )
    if tile["low_cell"][0] == tile["high_cell"][0]:
        is_similar = np.triu(is_similar, 1)
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[low_rows] += is_similar @ copies[high_rows]
    link_counts[high_rows] += copies[low_rows] @ is_similar
    left, right = np.nonzero(is_similar)
    roots = ids[local_connected_components(len(ids), low_rows[left], high_rows[right])]
    return pa.table({"set_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
