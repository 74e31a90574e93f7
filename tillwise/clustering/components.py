"""Principal component analysis (PCA) for visualising customers. Not used for clustering."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor

from tillwise.functions.numeric import weighted_sum
from tillwise.operators.exploration import pairwise_moments
from tillwise.runtime.small_tables import local_table


@dataclass(frozen=True)
class Component:
    """A principal component's feature loadings and explained variance ratio."""

    loadings: dict[str, float]
    explained_variance_ratio: float


def fit_components(
    scaled_df: DataFrame, features: Sequence[str], n_components: int = 2
) -> list[Component]:
    """Compute the covariance matrix in Spark and return its leading eigenvectors as components.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    covariance = np.zeros((len(features), len(features)))
    for pair in pairwise_moments(
        scaled_df, list(combinations_with_replacement(features, 2))
    ).collect():
        i = features.index(pair.feature_a)
        j = features.index(pair.feature_b)
        covariance[i, j] = covariance[j, i] = pair.covariance or 0.0

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    total_variance = covariance.trace() or 1.0
    components = []
    for variance, vector in zip(
        eigenvalues[::-1][:n_components], eigenvectors.T[::-1], strict=False
    ):
        signed_vector = vector * np.sign(vector[np.abs(vector).argmax()])
        loadings = dict(zip(features, signed_vector.tolist(), strict=True))
        components.append(
            Component(loadings, float(max(variance, 0.0) / total_variance))
        )
    return components


def component_scores(components: Sequence[Component]) -> list[Column]:
    """Return columns ``pca_1``, ``pca_2``, ... projecting scaled features onto each component."""
    return [
        weighted_sum(component.loadings).alias(f"pca_{number}")
        for number, component in enumerate(components, start=1)
    ]


def count_by_grid_cell(scored_df: DataFrame, cell_size: float = 0.25) -> DataFrame:
    """Count customers per segment in each non-empty PCA grid cell, keyed by its lower bounds.

    This 2D histogram replaces a scatter plot, which would not scale to millions of customers.
    """
    lower_bounds = (
        (floor(col(axis) / cell_size) * float(cell_size)).alias(f"{axis}_low")
        for axis in ("pca_1", "pca_2")
    )
    return scored_df.groupBy("segment", *lower_bounds).agg(
        count("*").alias("customer_count")
    )


def loadings_table(spark: SparkSession, components: Sequence[Component]) -> DataFrame:
    """Return the PCA loadings with one row per component and feature."""
    return local_table(
        spark,
        [
            (number, feature, loading, component.explained_variance_ratio)
            for number, component in enumerate(components, start=1)
            for feature, loading in component.loadings.items()
        ],
        "component int, feature string, loading double, explained_variance_ratio double",
    )
