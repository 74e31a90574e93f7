"""Sensitivity of the segmentation to the choice of linkage method and feature set."""

import statistics
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise import defaults
from tillwise.clustering import selection
from tillwise.clustering.hierarchy import LINKAGES, Tree, fit_leaves
from tillwise.clustering.kmeans import KMeansFit, fit_kmeans
from tillwise.clustering.partitions import Clustering, with_labels
from tillwise.clustering.quality import adjusted_rand, cross_tabulate
from tillwise.clustering.scaling import CLUSTERING_FEATURES, Matrix, fit_scaler
from tillwise.clustering.silhouette import silhouettes
from tillwise.operators.exploration import correlations
from tillwise.operators.features import RFM
from tillwise.plans.clustering import load_matrix
from tillwise.plans.inputs import load_features
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.small_tables import local_table, lookup
from tillwise.runtime.staging import stage, tidy
from tillwise.sources.outputs import OutputFolder


@tidy
def linkage_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    linkages: Sequence[str] = LINKAGES,
    k: int = defaults.SEGMENT_COUNT,
    seed: int = defaults.SEED,
    snapshot_date: date = defaults.SNAPSHOT_DATE,
) -> DataFrame:
    """Return each linkage's customer labels, silhouette score and agreement with k-means.

    All linkages merge the same leaf clusters, each identified by its lowest customer id. Labels
    are written to ``linkage_labels`` and per-linkage metrics to ``linkage_comparison``.
    """
    output = OutputFolder.at(spark, output_dir)
    matrix = load_matrix(spark, data_dir, snapshot_date=snapshot_date)
    fits, leaves = run_concurrently(
        spark,
        lambda: fit_kmeans(matrix, [k], seed=seed),
        lambda: fit_leaves(matrix, seed),
    )
    clusterings = {linkage: Tree.over(leaves, linkage).cut(k) for linkage in linkages}
    centres = leaves.centres[leaves.sizes > 0]
    clusterings |= {
        "leaf": Clustering(centres, np.arange(len(centres))),
        "kmeans_segment": fits[k].partition,
    }
    labelled = stage(with_labels(matrix, clusterings), "labels")

    leaf_ids = lookup(
        labelled.groupBy("leaf").agg(F.min("customer_id").alias("leaf_id"))
    )
    id_cols = ["customer_id", "leaf_id", "kmeans_segment"]
    labels = labelled.join(leaf_ids, "leaf").unpivot(
        id_cols, list(linkages), "linkage", "segment"
    )
    labels = labels.select(
        "linkage", "customer_id", "leaf_id", "segment", "kmeans_segment"
    )

    silhouette_df = silhouettes(labelled, matrix.features, list(linkages), seed=seed)
    silhouette_df = silhouette_df.selectExpr(
        "labelling AS linkage", "overall_silhouette AS silhouette"
    )
    label_pairs = {
        linkage: (col(linkage), col("kmeans_segment")) for linkage in linkages
    }
    agreement = adjusted_rand(cross_tabulate(labelled, label_pairs)).toDF(
        "linkage", "agreement_ari"
    )
    metrics = output.write_table(
        "linkage_comparison", silhouette_df.distinct().join(agreement, "linkage")
    )
    return output.write_table("linkage_labels", labels).join(lookup(metrics), "linkage")


@tidy
def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    feature_sets: Mapping[str, Sequence[str]] | None = None,
    k: int = defaults.SEGMENT_COUNT,
    starts: int = defaults.KMEANS_STARTS,
    seed: int = defaults.SEED,
    draws: int = defaults.STABILITY_DRAWS,
    draw_pct: int = defaults.STABILITY_DRAW_PCT,
    snapshot_date: date = defaults.SNAPSHOT_DATE,
) -> DataFrame:
    """Compare k-means inertia, silhouette score and stability across named feature sets.

    Agreement is measured against the first set. The default sets are all clustering features,
    RFM (recency, frequency, monetary), and the features not redundant with an earlier one.
    """
    feature_lists = (feature_sets or {"all": CLUSTERING_FEATURES}).values()
    columns = list(
        dict.fromkeys(name for features in feature_lists for name in features)
    )
    customers = load_features(spark, data_dir, columns, snapshot_date)
    feature_sets = feature_sets or {
        "all": columns,
        "rfm": RFM,
        "non_redundant": _drop_redundant_features(customers, columns),
    }
    scaled = Matrix.of(customers, fit_scaler(customers, columns)).rows

    def evaluate(features: Sequence[str]) -> tuple[KMeansFit, float | None, float]:
        matrix = Matrix(scaled, tuple(features))
        (fits, scores), refits = run_concurrently(
            spark,
            lambda: selection.fit_and_score(matrix, [k], seed, starts),
            lambda: selection.refit_on_draws(
                matrix, [k], starts, seed, draws, draw_pct
            ),
        )
        return (
            fits[k],
            scores[k],
            statistics.fmean(selection.agreement_with_refits(matrix, fits, refits)[k]),
        )

    results = run_concurrently(
        spark, *(partial(evaluate, features) for features in feature_sets.values())
    )
    labelled, label_pairs = scaled, {}
    for i, (name, features) in enumerate(feature_sets.items()):
        clustering = {f"segment_{i}": results[i][0].partition}
        labelled = with_labels(Matrix(labelled, tuple(features)), clustering)
        label_pairs[name] = col("segment_0"), col(f"segment_{i}")
    agreement = dict(adjusted_rand(cross_tabulate(labelled, label_pairs)).collect())
    return local_table(
        spark,
        [
            (
                name,
                list(features),
                fit.customer_count,
                fit.inertia,
                *scores,
                agreement[name],
                fit.centres.tolist(),
            )
            for (name, features), (fit, *scores) in zip(
                feature_sets.items(), results, strict=True
            )
        ],
        "feature_set string, features array<string>, customer_count long, inertia double, "
        "silhouette double, stability_ari double, agreement_ari double, "
        "centres array<array<double>>",
    )


def _drop_redundant_features(
    customers: DataFrame, features: Sequence[str]
) -> list[str]:
    redundant_pairs = {
        row[:2]
        for row in correlations(customers, features).where("is_redundant").collect()
    }
    selected = []
    for name in features:
        if not any((previous, name) in redundant_pairs for previous in selected):
            selected.append(name)
    return selected
