"""Clustering jobs: feature preprocessing, model fitting and model selection."""

import statistics
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering import selection
from tillwise.clustering.components import (
    component_scores,
    fit_components,
    loadings_table,
    count_by_grid_cell,
)
from tillwise.clustering.hierarchy import (
    DENDROGRAM_SAMPLE_SIZE,
    fit_tree,
    sample_merge_table,
)
from tillwise.clustering.kmeans import fit_kmeans
from tillwise.clustering.model import Model, fitted_centroids, train_by_kmeans
from tillwise.clustering.partitions import with_labels
from tillwise.clustering.power_transform import fit_exponents
from tillwise.clustering.scaling import (
    CLUSTERING_FEATURES,
    SKEWED_FEATURES,
    Matrix,
    fit_scaler,
    skew_reduction,
)
from tillwise.defaults import (
    CANDIDATE_SEGMENT_COUNTS,
    KMEANS_STARTS,
    SEARCHED_SEGMENT_COUNTS,
    SEED,
    SEGMENT_COUNT,
    SNAPSHOT_DATE,
    STABILITY_DRAW_PCT,
    STABILITY_DRAWS,
)
from tillwise.operators.profiling import PROFILE_METRICS, profile_segments
from tillwise.operators.significance import validate_segments
from tillwise.plans.inputs import load_features
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.small_tables import local_table
from tillwise.runtime.staging import release, stage, tidy
from tillwise.sources.outputs import OutputFolder

_CENTRES_TYPE = "array<array<double>>"


@tidy
def power_transform_fit(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Fit the maximum-likelihood Yeo-Johnson exponent for each skewed feature."""
    fits = fit_exponents(
        load_features(spark, data_dir, SKEWED_FEATURES, snapshot_date), SKEWED_FEATURES
    )
    return local_table(
        spark,
        [
            (name, fit.value_count, fit.exponent, fit.log_likelihood)
            for name, fit in fits.items()
        ],
        "feature string, customer_count long, lambda_value double, log_likelihood double",
    )


@tidy
def clustering_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return transformed and standardised features per customer, and save the fitted scaler."""
    customers = load_features(spark, data_dir, features, snapshot_date)
    scaler = fit_scaler(customers, features)
    Model(scaler).save(OutputFolder.at(spark, output_dir), "scaler")
    return scaler.transform(customers)


@tidy
def skew_before_after(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compare each clustering feature's skewness before and after the power transform."""
    customers = load_features(spark, data_dir, features, snapshot_date)
    return skew_reduction(customers, fit_scaler(customers, features))


@tidy
def pca_loadings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 2,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return the PCA loadings, and save the principal components with the scaler."""
    customers = load_features(spark, data_dir, features, snapshot_date)
    scaler = fit_scaler(customers, features)
    components = fit_components(scaler.transform(customers), scaler.features, count)
    Model(scaler, components=components).save(
        OutputFolder.at(spark, output_dir), "components"
    )
    return loadings_table(spark, components)


@tidy
def pca_scores(
    spark: SparkSession,
    data_dir: str,
    count: int = 2,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Project each customer onto the leading principal components."""
    customers = load_features(spark, data_dir, features, snapshot_date)
    scaled = fit_scaler(customers, features).transform(customers)
    components = fit_components(scaled, features, count)
    return scaled.select("customer_id", *component_scores(components))


@tidy
def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SEGMENT_COUNT,
    starts: int = KMEANS_STARTS,
    seed: int = SEED,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return each customer's k-means segment and distance to its centroid, and save the model."""
    customers = load_features(spark, data_dir, features, snapshot_date)
    scaler = fit_scaler(customers, features)
    fit = fit_kmeans(Matrix.of(customers, scaler), [k], starts, seed)[k]
    model = Model(scaler, fitted_centroids(fit))
    model.save(OutputFolder.at(spark, output_dir), "kmeans")
    return model.score(customers).select("customer_id", "segment", "distance")


@tidy
def segment_map(
    spark: SparkSession,
    data_dir: str,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    starts: int = KMEANS_STARTS,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build a density grid of the k-means segments over the first two principal components."""
    customers = load_features(spark, data_dir, features, snapshot_date)
    return count_by_grid_cell(
        train_by_kmeans(customers, k, seed, starts, features).score(customers)
    )


@tidy
def elbow_curve(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = SEARCHED_SEGMENT_COUNTS,
    seed: int = SEED,
    starts: int = KMEANS_STARTS,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute the k-means inertia (within-cluster sum of squares) for each k."""
    fits = fit_kmeans(
        load_matrix(spark, data_dir, features, snapshot_date), ks, starts, seed
    )
    return local_table(
        spark,
        [
            (k, fit.customer_count, fit.inertia, fit.centres.tolist())
            for k, fit in fits.items()
        ],
        f"k int, customer_count long, inertia double, centres {_CENTRES_TYPE}",
    )


@tidy
def silhouette_by_k(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = SEARCHED_SEGMENT_COUNTS,
    seed: int = SEED,
    starts: int = KMEANS_STARTS,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute the k-means silhouette score for each k and flag the best k."""
    matrix = load_matrix(spark, data_dir, features, snapshot_date)
    fits, scores = selection.fit_and_score(matrix, ks, seed, starts)
    best_k = selection.best_k(scores)
    return local_table(
        spark,
        [
            (k, fit.customer_count, scores[k], k == best_k, fit.centres.tolist())
            for k, fit in fits.items()
        ],
        f"k int, customer_count long, silhouette double, is_best boolean, centres {_CENTRES_TYPE}",
    )


@tidy
def kmeans_stability(
    spark: SparkSession,
    data_dir: str,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    starts: int = KMEANS_STARTS,
    draws: int = STABILITY_DRAWS,
    draw_pct: int = STABILITY_DRAW_PCT,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute the adjusted Rand index between the full fit and refits on random subsamples."""
    matrix = load_matrix(spark, data_dir, features, snapshot_date)
    fits, refits = run_concurrently(
        spark,
        lambda: fit_kmeans(matrix, [k], starts, seed),
        lambda: selection.refit_on_draws(matrix, [k], starts, seed, draws, draw_pct),
    )
    scores = selection.agreement_with_refits(matrix, fits, refits)[k]
    summary = (
        statistics.fmean(scores),
        statistics.pstdev(scores),
        fits[k].centres.tolist(),
    )
    return local_table(
        spark,
        [
            (
                draw_no,
                refit.customer_count,
                scores[draw_no],
                *summary,
                refit.centres.tolist(),
            )
            for draw_no, refit in enumerate(refits.fits[k])
        ],
        "draw_no int, sample_size long, ari double, mean_ari double, std_ari double, "
        f"full_centres {_CENTRES_TYPE}, draw_centres {_CENTRES_TYPE}",
    )


@tidy
def ward_segments(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = CANDIDATE_SEGMENT_COUNTS,
    seed: int = SEED,
    linkage: str = "ward",
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Label customers by cutting a single Ward tree at each k, as a cross-check on k-means."""
    matrix = load_matrix(spark, data_dir, features, snapshot_date)
    tree = fit_tree(matrix, seed, linkage)
    cuts = {f"segment_k{k}": tree.cut(k) for k in ks}
    return with_labels(matrix, cuts).select("customer_id", *cuts)


@tidy
def ward_merge_table(
    spark: SparkSession,
    data_dir: str,
    size: int = DENDROGRAM_SAMPLE_SIZE,
    seed: int = SEED,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return the dendrogram merge table for a random sample of customers."""
    return sample_merge_table(
        load_matrix(spark, data_dir, features, snapshot_date), size, seed
    )


@tidy
def ward_top_merges(
    spark: SparkSession,
    data_dir: str,
    groups: int = 30,
    seed: int = SEED,
    linkage: str = "ward",
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return the merges from ``groups`` clusters down to one in the Ward tree of all customers."""
    tree = fit_tree(
        load_matrix(spark, data_dir, features, snapshot_date), seed, linkage
    )
    labels = tree.cut(groups).labels
    top_merges = tree.merges[::-1][: groups - 1]
    return local_table(
        spark,
        [
            (
                remaining,
                labels[merge.left],
                labels[merge.right],
                merge.height,
                merge.size,
            )
            for remaining, merge in enumerate(top_merges, start=1)
        ],
        "groups_left int, left_group int, right_group int, height double, merged_size long",
    )


@tidy
def compare_algorithms(
    spark: SparkSession,
    data_dir: str,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    linkage: str = "ward",
    starts: int = KMEANS_STARTS,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compare k-means and hierarchical clustering on quality metrics and label agreement."""
    matrix = load_matrix(spark, data_dir, features, snapshot_date)
    fits, tree = run_concurrently(
        spark,
        lambda: fit_kmeans(matrix, [k], starts, seed),
        lambda: fit_tree(matrix, seed, linkage),
    )
    comparison = selection.compare_with_tree(matrix, fits, tree, seed)[k]
    metrics_by_algorithm = {
        "kmeans": comparison.kmeans,
        "hierarchical": comparison.hierarchical,
    }
    return local_table(
        spark,
        [
            (
                algorithm,
                fits[k].customer_count,
                metrics.inertia,
                metrics.silhouette,
                metrics.calinski_harabasz,
                metrics.davies_bouldin,
                comparison.agreement_ari,
            )
            for algorithm, metrics in metrics_by_algorithm.items()
        ],
        "algorithm string, customer_count long, inertia double, silhouette double, "
        "calinski_harabasz double, davies_bouldin double, agreement_ari double",
    )


@tidy
def model_selection(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = CANDIDATE_SEGMENT_COUNTS,
    seed: int = SEED,
    starts: int = KMEANS_STARTS,
    draws: int = STABILITY_DRAWS,
    draw_pct: int = STABILITY_DRAW_PCT,
    linkage: str = "ward",
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Report fit, separation, agreement and stability per candidate k, without selecting one."""
    matrix = load_matrix(spark, data_dir, features, snapshot_date)
    evidence = selection.gather_evidence(
        matrix, ks, starts, seed, draws, draw_pct, linkage
    )
    return selection_table(spark, evidence)


@tidy
def best_k_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ks: Sequence[int] = SEARCHED_SEGMENT_COUNTS,
    seed: int = SEED,
    starts: int = KMEANS_STARTS,
    draws: int = STABILITY_DRAWS,
    draw_pct: int = STABILITY_DRAW_PCT,
    linkage: str = "ward",
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Select and evaluate the k with the best silhouette; write all candidates to ``k_search``."""
    matrix = load_matrix(spark, data_dir, features, snapshot_date)
    fits, scores = selection.fit_and_score(matrix, ks, seed, starts)
    candidate_rows = [(k, fit.inertia, scores[k]) for k, fit in fits.items()]
    search_results = local_table(
        spark, candidate_rows, "k int, inertia double, silhouette double"
    )
    OutputFolder.at(spark, output_dir).write_csv(
        "k_search", search_results.orderBy("k")
    )

    k = selection.best_k(scores)
    evidence = selection.gather_evidence(
        matrix, [k], starts, seed, draws, draw_pct, linkage, fits
    )
    comparison = evidence.comparisons[k]
    result_row = (
        k,
        fits[k].customer_count,
        fits[k].inertia,
        scores[k],
        comparison.kmeans.calinski_harabasz,
        comparison.kmeans.davies_bouldin,
        evidence.stability[k],
        comparison.hierarchical.silhouette,
        comparison.agreement_ari,
        fits[k].centres.tolist(),
    )
    return local_table(
        spark,
        [result_row],
        "best_k int, customer_count long, inertia double, silhouette double, "
        "calinski_harabasz double, davies_bouldin double, stability_ari double, "
        f"hierarchical_silhouette double, agreement_ari double, centres {_CENTRES_TYPE}",
    )


@tidy
def fitted_segment_evaluation(
    spark: SparkSession,
    data_dir: str,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    starts: int = KMEANS_STARTS,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Fit, profile, name and significance-test segments; return one row per segment and metric."""
    customers = load_features(
        spark, data_dir, [*features, *PROFILE_METRICS], snapshot_date
    )
    scaler = fit_scaler(customers, features)
    fit = fit_kmeans(Matrix.of(customers, scaler), [k], starts, seed)[k]
    scored = Model(scaler, fitted_centroids(fit)).score(customers, keep=PROFILE_METRICS)
    segmented = stage(scored.select("segment", *PROFILE_METRICS), "segments")

    id_cols = ["segment", "segment_name", "customer_count"]
    means = (
        profile_segments(segmented)
        .withColumnsRenamed({f"avg_{metric}": metric for metric in PROFILE_METRICS})
        .unpivot(id_cols, list(PROFILE_METRICS), "metric", "metric_mean")
    )
    centres = local_table(
        spark, enumerate(fit.means.tolist()), "segment int, centre array<double>"
    )
    return (
        means.join(validate_segments(segmented), "metric", "left")
        .join(centres, "segment")
        .select(
            "segment",
            "metric",
            "segment_name",
            "customer_count",
            "metric_mean",
            "h_statistic",
            "p_value_fdr_corrected",
            "effect_size_epsilon_sq",
            "effect_size_label",
            "centre",
        )
    )


def load_matrix(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = CLUSTERING_FEATURES,
    snapshot_date: date = SNAPSHOT_DATE,
) -> Matrix:
    """Build the feature matrix for all customers using a newly fitted scaler."""
    customers = load_features(spark, data_dir, features, snapshot_date)
    matrix = Matrix.of(customers, fit_scaler(customers, features))
    release(customers)
    return matrix


def selection_table(spark: SparkSession, evidence: selection.Evidence) -> DataFrame:
    """Convert the model selection metrics to a DataFrame with one row per k."""
    return local_table(
        spark,
        [
            (
                k,
                evidence.fits[k].customer_count,
                evidence.fits[k].inertia,
                comparison.kmeans.silhouette,
                comparison.hierarchical.silhouette,
                comparison.kmeans.davies_bouldin,
                comparison.agreement_ari,
                evidence.stability[k],
                evidence.fits[k].centres.tolist(),
            )
            for k, comparison in evidence.comparisons.items()
        ],
        "k int, customer_count long, inertia double, kmeans_silhouette double, "
        "hierarchical_silhouette double, kmeans_davies_bouldin double, "
        f"kmeans_vs_hier_agreement_ari double, bootstrap_stability_ari double, centres {_CENTRES_TYPE}",
    )
