"""Model training and persistence, so that later snapshots are scored exactly like the first."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tillwise.clustering.components import Component, component_scores, fit_components
from tillwise.clustering.kmeans import KMeansFit, fit_kmeans
from tillwise.clustering.partitions import MAX_SEGMENTS
from tillwise.clustering.quality import group_centres
from tillwise.clustering.scaling import CLUSTERING_FEATURES, Matrix, Scaler, fit_scaler
from tillwise.defaults import KMEANS_STARTS, SEED
from tillwise.functions.geometry import two_nearest_centres
from tillwise.runtime.blocks import as_array
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.small_tables import collect_at_most
from tillwise.runtime.staging import release
from tillwise.sources.outputs import OutputFolder

# Each kind has its own file, so models can share an output folder without overwriting each other.
ModelKind = Literal["scaler", "components", "kmeans", "scoring"]


@dataclass(frozen=True)
class Centroid:
    """A segment's centre in the scaled feature space, and how many customers it was trained on."""

    segment: int
    member_count: int
    centre: list[float]


@dataclass(frozen=True)
class Model:
    """A power transform and scaler, with the centroids and components fitted on their output.

    All parts are saved in one JSON file, so that artefacts from different runs cannot be mixed.
    """

    scaler: Scaler
    centroids: list[Centroid] = field(default_factory=list)
    components: list[Component] = field(default_factory=list)

    def save(self, output: OutputFolder, kind: ModelKind) -> None:
        output.write_text(
            model_file(kind), json.dumps(asdict(self), indent=2, allow_nan=False)
        )

    @classmethod
    def load(cls, output: OutputFolder, kind: ModelKind) -> "Model":
        payload = json.loads(output.read_text(model_file(kind)))
        return cls(
            Scaler(**payload["scaler"]),
            [Centroid(**centroid) for centroid in payload["centroids"]],
            [Component(**component) for component in payload["components"]],
        )

    def score(
        self, features_df: DataFrame, keep: Sequence[str] = ("customer_id",)
    ) -> DataFrame:
        """Assign customers to segments from their unscaled features, without a shuffle.

        Returns the ``keep`` columns unchanged, the nearest ``segment`` and its ``distance``
        (ties go to the lower segment), the second nearest as ``second_segment`` and
        ``second_distance``, and a ``pca_*`` score for each component.
        """
        scaled_df = self.scaler.transform(
            features_df, keep=[struct(*keep).alias("kept")]
        )
        scored_df = scaled_df.withColumn("nearest", self._two_nearest())
        return scored_df.select(
            "kept.*", "nearest.*", *component_scores(self.components)
        )

    def renumbered(self, new_labels: Sequence[int]) -> "Model":
        """Return a copy of the model with segment ``n`` relabelled as ``new_labels[n]``."""
        relabelled = (
            replace(centroid, segment=new_labels[centroid.segment])
            for centroid in self.centroids
        )
        return replace(
            self, centroids=sorted(relabelled, key=lambda centroid: centroid.segment)
        )

    def _two_nearest(self) -> Column:
        """Return a struct column with the two nearest segments and their distances.

        Uses an Arrow UDF because equivalent column expressions exceed JVM compilation limits.
        """
        segments = pa.array(
            [centroid.segment for centroid in self.centroids], pa.int32()
        )
        centres = np.array([centroid.centre for centroid in self.centroids])

        @arrow_udf(
            "segment int, distance double, second_segment int, second_distance double"
        )
        def find_nearest(*features: pa.Array) -> pa.Array:
            fields = {}
            ranked = zip(
                ("", "second_"),
                *two_nearest_centres(as_array(features), centres),
                strict=True,
            )
            for prefix, indexes, distances in ranked:
                null_mask = np.isinf(distances)
                fields[f"{prefix}segment"] = segments.take(
                    pa.array(indexes, mask=null_mask)
                )
                fields[f"{prefix}distance"] = pa.array(distances, mask=null_mask)
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return find_nearest(*self.scaler.features)


def model_file(kind: ModelKind) -> str:
    return f"models/{kind}.json"


def fitted_centroids(fit: KMeansFit) -> list[Centroid]:
    clusters = zip(fit.sizes.tolist(), fit.centres.tolist(), strict=True)
    return [
        Centroid(segment, size, centre)
        for segment, (size, centre) in enumerate(clusters)
    ]


def train_by_kmeans(
    customers_df: DataFrame,
    k: int,
    seed: int = SEED,
    n_starts: int = KMEANS_STARTS,
    features: Sequence[str] = CLUSTERING_FEATURES,
) -> Model:
    """Fit the power transform, scaler, k-means and two-component PCA from unscaled features."""
    scaler = fit_scaler(customers_df, features)
    matrix = Matrix.of(customers_df, scaler)
    fits, components = run_concurrently(
        customers_df.sparkSession,
        lambda: fit_kmeans(matrix, [k], n_starts, seed),
        lambda: fit_components(matrix.rows, matrix.features),
    )
    release(matrix.rows)
    return Model(scaler, fitted_centroids(fits[k]), components)


def train_from_labels(
    labelled_df: DataFrame, scaler: Scaler, label_col: str = "segment"
) -> Model:
    """Build a model whose centroids are the means of existing groups, ignoring null labels."""
    centres_df = group_centres(
        scaler.transform(labelled_df, keep=[label_col]), scaler.features, [label_col]
    )
    centroids_df = centres_df.select("segment", "customer_count", "centre")
    centroid_rows = collect_at_most(centroids_df, MAX_SEGMENTS, "segments")
    return Model(scaler, [Centroid(*row) for row in sorted(centroid_rows)])
