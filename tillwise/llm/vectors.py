"""Shared vector search helpers: embedding cleaning, dense matrices and top-k result merging."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, dense_rank, desc, forall, lit

from tillwise.llm.batches import ArrowColumn, RaggedArray, run_starts


def clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    valid_embeddings = df.where(col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def squared_norm() -> Column:
    return aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )


def to_dense_matrix(
    column: ArrowColumn, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding those shorter than ``dim``."""
    vectors = RaggedArray.of_lists(column)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < vectors.sizes[:, None]] = vectors.values
    return matrix


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th largest score (its minimum if fewer than k) as a column vector."""
    kth_index = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_index, axis=1)[:, kth_index, None]


def top_k_indices(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> RaggedArray:
    """Return the top ``k`` match indices per query, by descending score, then ascending id."""
    order = np.lexsort((ids, -scores, queries))
    ranked = RaggedArray(order, np.append(run_starts(queries[order]), len(order)))
    return ranked.where(ranked.places < k)


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per ``query_id``, by ``score`` and then ``vec_id``."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", dense_rank().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k).distinct()
