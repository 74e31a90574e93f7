"""Exact n-gram Jaccard self-join, using the size-aware method of Deng, Tao and Li (2018).

Identical sets are deduplicated, and each set's shingles are sorted by ascending document frequency.
Two similar sets then share a shingle in their prefixes, and two shingles in prefixes one longer:

* **small** sets enumerate the two-shingle subsets of their prefix and join on those subsets;
* **large** sets, which have too many subsets, scan the inverted lists of their prefix shingles;
* the **boundary** between the two is the size that minimizes the list entries scanned.

Sets that differ only in shingles unique to them, such as one page with different timestamps, are
deduplicated too. The rest are compared in the bounded tiles of :mod:`tillwise.llm.tiles`.
"""

import logging
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.batches import RaggedArray
from tillwise.llm.components import connected_components
from tillwise.llm.tables import doc_id, sanitized_text
from tillwise.llm.tally import (
    BLOCK_BYTES,
    COUNT,
    KeyedValues,
    emit_unit_counts,
    map_with_global_aggregates,
)
from tillwise.llm.tiles import TiledSimilarityJoin
from tillwise.llm.words import WordSpans, shingle_sets
from tillwise.runtime.skew import salted_join
from tillwise.runtime.staging import release, stage

_log = logging.getLogger(__name__)

# A set occupies one slot in its cell per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 512
_MIN_CELL_SIZE = 128


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings affect only the execution plan, not the result: ``largest_small`` is the
    maximum set size for subset enumeration, ``boundary`` overrides the cost-based size boundary,
    and ``cell_places`` limits the number of sets per cell.
    """

    width: int = 5
    threshold: Fraction = Fraction(3, 4)
    largest_small: int = 64
    boundary: int | None = None
    cell_places: int = 1024
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.threshold.as_integer_ratio()[1] > 10_000:
            raise ValueError(
                "the threshold must be a fraction in (0, 1], such as Fraction(4, 5)"
            )
        if (self.boundary or 0) > self.largest_small:
            raise ValueError("the boundary cannot exceed largest_small")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the minimum id in the connected component, and ``n_links`` counts the
        linked documents, including duplicates. The threshold is inclusive. Texts are lowercased
        (ASCII only) and never truncated; a text without words has no links. Rows with a null id
        are dropped. Rows are deduplicated by id, keeping the one with the largest set.

        Links among very close duplicates of a text are counted in linear time. Only its less
        similar duplicates need pairwise comparison with all the others.
        """
        members, sets, entries = self._indexed(docs)
        links = self._tiling(sets, entries).all_links()
        release(entries, sets)

        components = connected_components(links.select("set_id", "root"))
        degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
        set_results = degrees.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        link_count = when(
            col("size") > 0, zeroifnull("links") + col("copies") - 1
        ).otherwise(0)
        return _expand_to_documents(members, set_results, link_count.alias("n_links"))

    def components(self, docs: DataFrame) -> DataFrame:
        """Return the result of :meth:`groups` without ``n_links``, which avoids comparing all
        pairs in a large group of near-duplicates."""
        members, sets, entries = self._indexed(docs)
        links = self._tiling(sets, entries).spanning_links()
        components = connected_components(links)
        release(entries, sets, links)
        return _expand_to_documents(members, components.toDF("set_id", "component"))

    def _indexed(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Stage the document-to-set mapping, the deduplicated sets and their inverted index."""
        profiles = stage(self._profiles(docs), "profiles")
        members = stage(_group_duplicate_sets(profiles), "members")
        sets = stage(_select_representatives(profiles, members), "sets")
        release(profiles)
        return members, sets, stage(self._list_entries(sets), "entries")

    def _tiling(self, sets: DataFrame, entries: DataFrame) -> TiledSimilarityJoin:
        """Split the sets into small and large, and build a join over the entries each needs."""
        boundary = self.boundary
        if boundary is None:
            boundary = choose_size_boundary(entries, self.largest_small)
            _log.info("sets of up to %d shingles are joined by their subsets", boundary)
        is_small = col("size") <= boundary
        # Keep a small set's shingle entries wherever it could still match a large set.
        on_shingle_list = ~is_small | (col("reach") > boundary)
        required_entries = entries.where(
            when(col("by_subset"), is_small).otherwise(on_shingle_list)
        )
        return TiledSimilarityJoin(
            sets, required_entries, self.threshold, boundary, self._cell_size(sets)
        )

    def _profiles(self, docs: DataFrame) -> DataFrame:
        """Compute each document's set digest, set size and shingles shared with other documents.

        Shared shingles are sorted by ascending document frequency. They are omitted when there are
        too few to reach the threshold, which prunes most documents from all later steps. Sets with
        the same ``likeness`` key have the same size and shared shingles, hence the same links, and
        overlap enough to be linked to each other.
        """
        width, (numerator, denominator) = self.width, self.threshold.as_integer_ratio()

        def emit_shingle_counts(block: pa.Table) -> tuple[KeyedValues, RaggedArray]:
            sets = shingle_sets(
                WordSpans(pc.ascii_lower(block["text"])).hashes(), width
            )
            return emit_unit_counts(sets.values), sets

        def build_profiles(
            block: pa.Table, sets: RaggedArray, doc_freqs: np.ndarray
        ) -> pa.Table:
            can_link = denominator * sets.count(doc_freqs > 1) >= numerator * sets.sizes
            shared_mask = (doc_freqs > 1) & np.repeat(can_link, sets.sizes)
            shared = sets.where(shared_mask)
            rarest_first = shared.values[
                np.lexsort((doc_freqs[shared_mask], shared.rows))
            ]
            collapsible = (
                numerator + denominator
            ) * shared.sizes >= 2 * numerator * sets.sizes
            digests = [blake2b(row, digest_size=16).digest() for row in sets]
            dedup_keys = [
                (
                    blake2b(np.append(row, np.uint64(size)), digest_size=16).digest()
                    if can_collapse
                    else None
                )
                for row, size, can_collapse in zip(
                    shared, sets.sizes, collapsible, strict=True
                )
            ]
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "digest": digests,
                    "likeness": pa.array(dedup_keys, pa.binary()),
                    "size": sets.sizes,
                    "shared": RaggedArray(
                        rarest_first.view(np.int64), shared.bounds
                    ).to_lists(),
                }
            )

        texts = docs.select(doc_id(), sanitized_text()).where(col("doc_id").isNotNull())
        schema = (
            "doc_id long, digest binary, likeness binary, size long, shared array<long>"
        )
        return map_with_global_aggregates(
            texts, COUNT, emit_shingle_counts, build_profiles, schema, self.block_bytes
        )

    def _list_entries(self, sets: DataFrame) -> DataFrame:
        """Build inverted index entries by shingle and by subset, keeping lists of two or more sets.

        ``reach`` is the maximum size of a matching set, assuming this entry holds the first
        shingle that the two sets share.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        size, shared = col("size"), col("shared")
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice(shared, 1, (F.size(shared) - min_overlap + 1).cast("int"))
        shingles = sets.select(
            "set_id",
            "size",
            F.size(shared).alias("n_shared"),
            min_overlap.alias("least_overlap"),
            when(
                size <= self.largest_small, F.slice(shared, 1, F.size(prefix) + 1)
            ).alias("pool"),
            posexplode(prefix).alias("place", "shingle"),
        )

        later_shingles = F.slice("pool", col("place") + 2, F.size("pool"))
        pairs = transform(later_shingles, lambda other: xxhash64("shingle", other))
        # If one shared shingle is enough to reach the threshold, also index the singleton subset.
        with_singleton = array_append(pairs, xxhash64("shingle"))
        subsets = when(col("least_overlap") == 1, with_singleton).otherwise(pairs)
        keys = array_prepend(coalesce(subsets, array()), col("shingle"))
        remaining = (col("n_shared") - col("place")).cast("long")
        entries = shingles.select(
            "set_id",
            "size",
            ceil(col("n_shared") / _SHINGLES_PER_SLOT).alias("places"),
            (floor(remaining * (numerator + denominator) / numerator) - size).alias(
                "reach"
            ),
            posexplode(keys).alias("number", "list"),
        )
        entries = entries.withColumn("by_subset", col("number") > 0).drop("number")

        list_lengths = entries.groupBy("list").agg(count("*").alias("length"))
        return salted_join(
            entries, list_lengths.where(col("length") > 1), "list", "set_id"
        )

    def _cell_size(self, sets: DataFrame) -> int:
        """Return the slots per cell, reduced if a cell would exceed the sets per partition."""
        num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return min(
            self.cell_places, max(_MIN_CELL_SIZE, sets.count() // num_partitions)
        )


def choose_size_boundary(entries: DataFrame, largest_small: int) -> int:
    """Return the size boundary that minimizes list entries scanned, or the largest on a tie."""
    saving = when(col("by_subset"), -col("length")).otherwise(col("length"))
    per_size = (
        entries.where(col("size") <= largest_small).groupBy("size").agg(F.sum(saving))
    )
    savings = {0: 0} | dict(sorted(per_size.collect()))
    return max(zip(accumulate(savings.values()), savings, strict=True))[1]


def _group_duplicate_sets(profiles: DataFrame) -> DataFrame:
    """Assign each document its duplicate group's minimum id (``set_id``) and size (``copies``)."""
    set_struct = struct(
        "size", "digest", coalesce("likeness", "digest").alias("likeness")
    )
    members = (
        profiles.groupBy("doc_id")
        .agg(F.max(set_struct).alias("set"))
        .select("doc_id", "set.*")
    )
    duplicate_groups = members.groupBy("likeness").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    return salted_join(members, duplicate_groups, "likeness", "doc_id").drop("likeness")


def _select_representatives(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Return one representative row for each distinct set that could have a link."""
    join_keys = ["doc_id", "digest", "size"]
    representatives = members.where(col("doc_id") == col("set_id"))
    deduplicated = (
        profiles.where(F.size("shared") > 0)
        .join(representatives, join_keys)
        .dropDuplicates(join_keys)
    )
    return deduplicated.select("set_id", "size", "copies", "shared")


def _expand_to_documents(
    members: DataFrame, set_results: DataFrame, *extra_cols: Column
) -> DataFrame:
    component = when(col("size") > 0, coalesce("component", "set_id"))
    return salted_join(members, set_results, "set_id", "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.otherwise(col("doc_id")).alias("component_id"),
        *extra_cols,
    )
