"""Jobs that train the scoring model from the stored labels and evaluate clustering quality.

These jobs use fixed power transform exponents to keep the feature space consistent across runs.
"""

from collections.abc import Callable, Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.clustering import quality
from tillwise.clustering.kmeans import refine_centres
from tillwise.clustering.model import Model, model_file, train_from_labels
from tillwise.clustering.scaling import (
    CLUSTERING_FEATURES,
    SCORING_EXPONENTS,
    Matrix,
    fit_scaler,
)
from tillwise.clustering.silhouette import silhouettes
from tillwise.defaults import SEED, SNAPSHOT_DATE
from tillwise.plans.inputs import load_features, load_labelled_features
from tillwise.runtime.small_tables import local_table, materialise
from tillwise.runtime.staging import tidy
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import read_table

STORED_LABEL_COLUMNS = ("segment", "alt_segment")


@tidy
def scoring_matrix(
    spark: SparkSession,
    data_dir: str,
    exponents: Mapping[str, float] = SCORING_EXPONENTS,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Power-transform customer features with the given exponents, then standardise them."""
    customers = load_features(spark, data_dir, CLUSTERING_FEATURES, snapshot_date)
    return fit_scaler(customers, exponents=exponents).transform(customers)


@tidy
def segment_centroids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Train and save the scoring model, and return its saved parameters by segment and feature."""
    labelled = load_labelled_features(
        spark, data_dir, CLUSTERING_FEATURES, snapshot_date
    )
    output = OutputFolder.at(spark, output_dir)
    train_scoring_model(labelled).save(output, "scoring")
    model = Model.load(output, "scoring")
    scaler = model.scaler
    return local_table(
        spark,
        [
            (
                centroid.segment,
                feature,
                centroid.member_count,
                scaler.exponents.get(feature),
                scaler.means[feature],
                scaler.deviations[feature],
                coordinate,
            )
            for centroid in model.centroids
            for feature, coordinate in zip(
                scaler.features, centroid.centre, strict=True
            )
        ],
        "segment int, feature string, member_count long, lambda_value double, "
        "feature_mean double, feature_std double, centre double",
    )


@tidy
def nearest_centroid(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each customer's nearest and second-nearest segments alongside their stored label."""
    labelled = load_labelled_features(
        spark, data_dir, CLUSTERING_FEATURES, snapshot_date
    )
    customers = labelled.withColumnRenamed("segment", "held_segment")
    scored = train_scoring_model(labelled).score(
        customers, keep=["customer_id", "held_segment"]
    )
    return scored.select(
        "customer_id",
        "segment",
        "distance",
        "second_segment",
        "second_distance",
        "held_segment",
    )


@tidy
def kmeans_warm_start(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Warm-start k-means from the stored segments' centroids, preserving segment IDs."""
    labelled = load_labelled_features(
        spark, data_dir, CLUSTERING_FEATURES, snapshot_date
    )
    model = train_scoring_model(labelled)
    segment_stats = []
    if model.centroids:
        initial_centres = np.array([centroid.centre for centroid in model.centroids])
        fit = refine_centres(Matrix.of(labelled, model.scaler), initial_centres)
        shifts = np.linalg.norm(fit.centres - initial_centres, axis=1)
        segment_stats = [
            (
                centroid.segment,
                fit.sizes[index],
                fit.inertias[index],
                shifts[index],
                fit.steps,
            )
            for index, centroid in enumerate(model.centroids)
        ]
    return local_table(
        spark,
        segment_stats,
        "segment int, customer_count long, inertia double, centre_shift double, rounds int",
    )


@tidy
def calinski_harabasz_scores(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the Calinski-Harabasz index for both stored segmentations."""
    customers = _labelled_matrix(spark, data_dir, snapshot_date)
    return quality.calinski_harabasz(
        customers, CLUSTERING_FEATURES, STORED_LABEL_COLUMNS
    )


@tidy
def davies_bouldin_by_segment(
    spark: SparkSession,
    data_dir: str,
    label: str = "segment",
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute the Davies-Bouldin index, with each segment's scatter and most similar segment."""
    customers = _labelled_matrix(spark, data_dir, snapshot_date)
    return quality.davies_bouldin(customers, CLUSTERING_FEATURES, [label]).drop(
        "labelling"
    )


@tidy
def segment_silhouette(
    spark: SparkSession,
    data_dir: str,
    label: str = "segment",
    seed: int = SEED,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute silhouette scores for the stored labels, per segment and overall."""
    scores = silhouettes(
        _labelled_matrix(spark, data_dir, snapshot_date),
        CLUSTERING_FEATURES,
        [label],
        seed=seed,
    )
    return scores.drop("labelling")


@tidy
def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contingency table and adjusted Rand index of the two stored segmentations."""
    labels = read_table(spark, data_dir, "segment_labels")
    label_pairs = {"held": (col("segment"), col("alt_segment"))}
    contingency = materialise(quality.cross_tabulate(labels, label_pairs))
    return contingency.select(
        col("first").alias("segment"),
        col("second").alias("alt_segment"),
        "customer_count",
        quality.adjusted_rand(contingency).select("ari").scalar().alias("ari"),
    )


def train_scoring_model(labelled: DataFrame) -> Model:
    """Fit the scaler on all customers, labelled or not, and use segment means as centroids."""
    return train_from_labels(
        labelled, fit_scaler(labelled, exponents=SCORING_EXPONENTS)
    )


def load_or_train_scoring_model(
    output: OutputFolder, load_labelled: Callable[[], DataFrame]
) -> Model:
    """Load the scoring model, first training and saving one on ``load_labelled()`` if missing."""
    if not output.has(model_file("scoring")):
        train_scoring_model(load_labelled()).save(output, "scoring")
    return Model.load(output, "scoring")


def _labelled_matrix(
    spark: SparkSession, data_dir: str, snapshot_date: date
) -> DataFrame:
    labelled = load_labelled_features(
        spark, data_dir, CLUSTERING_FEATURES, snapshot_date
    )
    scaler = fit_scaler(labelled, exponents=SCORING_EXPONENTS)
    return scaler.transform(labelled, keep=["customer_id", *STORED_LABEL_COLUMNS])
