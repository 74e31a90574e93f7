"""Distributed connected components for large graphs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillwise.runtime.skew import salted_join
from tillwise.runtime.staging import release, stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the minimum reachable node id) for each non-root node.

    ``edges`` must be a materialized DataFrame with two id columns. Each task first contracts its
    partition of the edges. Large-star and small-star steps (Kiveris et al., 2014) then merge the
    local components, in a number of iterations that is logarithmic in the longest path.
    """
    endpoint_cols = edges.columns
    oriented = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    links = stage(
        oriented.repartition(num_partitions).mapInArrow(
            _contract_edges, "high long, low long"
        ),
        "links",
    )
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            previous_links = links
            links = stage(step(links), "links")
            release(previous_links)
    return links.toDF("node", "component")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each zero-indexed node with the minimum node reachable via edges ``left``-``right``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        nodes, endpoints = np.unique([edges["high"], edges["low"]], return_inverse=True)
        roots = nodes[local_connected_components(len(nodes), *endpoints)]
        yield pa.record_batch({"high": nodes, "low": roots}).filter(nodes != roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = salted_join(links, min_neighbours, "low", "high", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(links, min_neighbours, "high", "low")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree one."""
    endpoints = links.unpivot([], ["high", "low"], "role", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("role") == "high").alias("has_lower")
    )
    return degrees.where(col("has_lower") & (col("edges") > 1)).count() == 0
