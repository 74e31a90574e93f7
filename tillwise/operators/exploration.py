"""Distribution statistics and correlations for customer features."""

from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, expr, lit

from tillwise.functions.numeric import (
    round_for_comparison,
    round_for_display,
    percentage,
    quoted,
)
from tillwise.operators.features import RFM
from tillwise.operators.quantiles import QUARTILES, exact_quartiles
from tillwise.runtime.blocks import Blocks
from tillwise.runtime.small_tables import local_table

CORE_FEATURES = (*RFM, "avg_order_value", "tenure_months")

# Candidate clustering features. Their order determines the order of the reported pairs.
CANDIDATE_FEATURES = (
    "recency_days",
    "frequency",
    "monetary_total",
    "avg_order_value",
    "median_order_value",
    "order_value_std",
    "tenure_months",
    "distinct_categories_purchased",
    "return_rate",
    "orders_per_tenure_month",
    "spend_per_tenure_month",
    "engagement_score",
    "support_tickets_12m",
    "avg_satisfaction_score",
)

# A feature pair is redundant if its absolute correlation exceeds this threshold.
REDUNDANCY_THRESHOLD = 0.8

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def aggregate_per_feature(
    df: DataFrame, features: Sequence[str], **statistics: str
) -> DataFrame:
    """Compute statistics in a single pass and return one row per feature.

    Each statistic is a SQL aggregate template with ``{x}`` as the column placeholder.
    """

    def build_struct_expr(feature: str) -> str:
        value = f"double({quoted(feature)})"
        fields = (
            f"'{name}', {template.format(x=value)}"
            for name, template in statistics.items()
        )
        return f"named_struct('feature', '{feature}', {', '.join(fields)})"

    stats_df = df.selectExpr(
        f"array({', '.join(map(build_struct_expr, features))}) AS records"
    )
    return stats_df.selectExpr("inline(records)")


def describe(df: DataFrame, features: Sequence[str] = CORE_FEATURES) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each feature."""
    moments = aggregate_per_feature(
        df,
        features,
        value_count="count({x})",
        mean_value="avg({x})",
        std_value="stddev_samp({x})",
        min_value="min({x})",
        max_value="max({x})",
    )
    quartiles = exact_quartiles(df, features).selectExpr(
        "measure AS feature", *QUARTILES
    )
    return moments.join(quartiles, "feature", "left").select(
        "feature",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def skewness(df: DataFrame, features: Sequence[str] = CORE_FEATURES) -> DataFrame:
    """Compute bias-adjusted sample skewness: null for fewer than three values, 0 if constant."""
    moments = aggregate_per_feature(
        df,
        features,
        n="double(count({x}))",
        constant="min({x}) = max({x})",
        g1="skewness({x})",
    )
    return moments.selectExpr(
        "feature",
        "if(n < 3, NULL, if(constant, 0, g1 * sqrt(n * (n - 1)) / (n - 2))) AS skewness",
    )


def pairwise_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the population covariance and Pearson correlation of each column pair.

    Nulls are handled by pairwise deletion: each pair uses the rows where both values are non-null.
    """
    features = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_indices = [(features.index(a), features.index(b)) for a, b in pairs]
    summaries = aggregate_per_feature(
        df,
        features,
        n="count(*)",
        is_complete="every({x} IS NOT NULL)",
        mean="if(min({x}) < max({x}), avg({x}), min({x}))",
        varies="min({x}) < max({x})",
    ).collect()
    if all(summary.is_complete for summary in summaries):
        moments = _moments_without_nulls(
            df.select(*map(quoted, features)), summaries, pair_indices
        )
    else:
        moments = _pairwise_moments(df, features, pair_indices)
    pair_names = local_table(
        df.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(pairs)],
        "pair_no int, feature_a string, feature_b string",
    )
    return pair_names.join(moments, "pair_no", "left").selectExpr(
        "feature_a",
        "feature_b",
        "zeroifnull(pair_count) AS pair_count",
        "covariance",
        "if(both_vary, try_divide(covariance, spread), NULL) AS correlation",
    )


def correlations(
    df: DataFrame,
    features: Sequence[str] = CANDIDATE_FEATURES,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Compute the correlation of every feature pair and flag redundant pairs."""
    is_redundant = coalesce(F.abs("correlation") > threshold, lit(False))
    moments = pairwise_moments(df, list(combinations(features, 2)))
    return moments.drop("covariance").withColumn("is_redundant", is_redundant)


def histograms(
    df: DataFrame, features: Sequence[str] = RFM, num_bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram over each feature's range, including empty bins.

    Each bin includes its lower edge; the last bin also includes its upper edge.
    """
    edges_by_feature = {}
    ranges = aggregate_per_feature(df, features, low="min({x})", high="max({x})")
    for feature, low, high in ranges.collect():
        if low is not None:
            margin = 0.5 if low == high else 0.0
            edges_by_feature[feature] = np.linspace(
                low - margin, high + margin, num_bins + 1
            )

    bins_df = local_table(
        df.sparkSession,
        [
            (feature, bin_no, edges[bin_no - 1], edges[bin_no])
            for feature, edges in edges_by_feature.items()
            for bin_no in range(1, num_bins + 1)
        ],
        "feature string, bin_no int, bin_low double, bin_high double",
    )
    counts = (
        df.select(*(round_for_comparison(col(name)).alias(name) for name in features))
        .select(
            *(
                _bin_number(name, edges_by_feature.get(name, np.zeros(2)))
                for name in features
            )
        )
        .unpivot([], list(features), "feature", "bin_no")
        .groupBy("feature", "bin_no")
        .agg(count("*").alias("customer_count"))
    )
    return bins_df.join(counts, ["feature", "bin_no"], "left").fillna(
        {"customer_count": 0}
    )


def density_curves(
    df: DataFrame, features: Sequence[str] = RFM, points: int = 200
) -> DataFrame:
    """Estimate each feature's Gaussian kernel density, averaged over each of ``points`` grid cells.

    To stop a single outlier from oversmoothing the curve or stretching the grid, the bandwidth
    uses Scott's rule on the smaller of the standard deviation and its IQR-based estimate, and
    cells widen with distance from the median. Density times cell width sums to just under 1.
    Constant features are skipped.
    """
    summaries = describe(df, features).where("min_value < max_value").collect()
    grids = [_density_grid(stats, points) for stats in summaries]
    z_grid = np.linspace(-8, 8, 16_001)
    normal_cdf = np.array([NormalDist().cdf(z) for z in z_grid])

    def sum_cdfs(block: np.ndarray) -> np.ndarray:
        sums = []
        for values, (edges, bandwidth) in zip(block.T, grids, strict=True):
            z_scores = np.subtract.outer(edges, values[~np.isnan(values)]) / bandwidth
            sums.append(np.interp(z_scores, z_grid, normal_cdf).sum(axis=1))
        return np.concatenate(sums)

    records = []
    if summaries:
        blocks = Blocks(df.select(*(stats.feature for stats in summaries)))
        cdf_sums = blocks.sum(sum_cdfs, (len(summaries) * (points + 1), 1)).reshape(
            len(summaries), -1
        )
        for stats, (edges, _), cumulative_counts in zip(
            summaries, grids, cdf_sums, strict=True
        ):
            widths = np.diff(edges)
            densities = np.diff(cumulative_counts).clip(0) / (
                stats.value_count * widths
            )
            cells = zip(edges[:-1] + widths / 2, widths, densities, strict=True)
            records += [
                (stats.feature, i, *cell) for i, cell in enumerate(cells, start=1)
            ]
    schema = (
        "feature string, point_no int, value double, cell_width double, density double"
    )
    return local_table(df.sparkSession, records, schema)


def summarise_exploration(features: DataFrame) -> DataFrame:
    """Report skewness, redundant pairs and non-buyers as ``finding, subject, figure`` rows."""
    skewness_df = skewness(features).select(
        lit("skewness").alias("finding"),
        col("feature").alias("subject"),
        round_for_display(col("skewness"), 2).alias("figure"),
    )
    redundant_pairs_df = (
        correlations(features)
        .where("is_redundant")
        .select(
            lit("redundant_pair").alias("finding"),
            concat_ws(",", "feature_a", "feature_b").alias("subject"),
            round_for_display(col("correlation"), 3).alias("figure"),
        )
    )
    non_buyer_count = count_if(col("never_purchased_flag") == 1)
    never_purchased_df = (
        features.agg(
            non_buyer_count.cast("double").alias("count"),
            round_for_display(percentage(non_buyer_count, count("*")), 2).alias("pct"),
        )
        .withColumn("finding", lit("never_purchased"))
        .unpivot("finding", ["count", "pct"], "subject", "figure")
    )
    return skewness_df.unionByName(redundant_pairs_df).unionByName(never_purchased_df)


def _density_grid(stats: Row, points: int) -> tuple[np.ndarray, float]:
    """Return the cell edges and bandwidth, padding the feature's range by three bandwidths."""
    scale = min(stats.std_value, (stats.q3 - stats.q1) / _NORMAL_IQR or stats.std_value)
    bandwidth = scale * stats.value_count**-0.2
    bounds = np.array(
        [stats.min_value - 3 * bandwidth, stats.max_value + 3 * bandwidth]
    )
    arcsinh_edges = np.linspace(*np.arcsinh((bounds - stats.q2) / scale), points + 1)
    return stats.q2 + scale * np.sinh(arcsinh_edges), bandwidth


def _bin_number(feature: str, edges: np.ndarray) -> Column:
    value = quoted(feature)
    upper_edges = enumerate(np.round(edges[1:-1], 8).tolist(), start=1)
    when_clauses = (
        f"WHEN {value} < {edge!r}D THEN {bin_no}" for bin_no, edge in upper_edges
    )
    last_bin_clause = f"WHEN {value} IS NOT NULL THEN {len(edges) - 1}"
    return expr(f"CASE {' '.join(when_clauses)} {last_bin_clause} END").alias(feature)


def _moments_without_nulls(
    df: DataFrame, summaries: Sequence[Row], pair_indices: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute all moments with one matrix product; without nulls, all pairs use the same rows."""
    n = summaries[0].n
    means = np.array([summary.mean for summary in summaries])

    def compute_partial_sums(block: np.ndarray) -> np.ndarray:
        centred = block - means
        return np.vstack([centred.T @ centred, centred.sum(axis=0)])

    moments = Blocks(df).sum(compute_partial_sums, (len(means) + 1, len(means))) / n
    covariances = moments[:-1] - np.outer(moments[-1], moments[-1])
    stddevs = np.sqrt(covariances.diagonal())
    varies = [summary.varies for summary in summaries]
    return local_table(
        df.sparkSession,
        [
            (
                pair_no,
                n,
                covariances[a, b],
                stddevs[a] * stddevs[b],
                varies[a] and varies[b],
            )
            for pair_no, (a, b) in enumerate(pair_indices)
        ],
        "pair_no int, pair_count long, covariance double, spread double, both_vary boolean",
    )


def _pairwise_moments(
    df: DataFrame, features: Sequence[str], pair_indices: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode feature pairs into rows and compute moments in one pass with map-side aggregation."""
    pair_structs = ", ".join(
        f"named_struct('pair_no', {pair_no}, 'a', {a}, 'b', {b})"
        for pair_no, (a, b) in enumerate(pair_indices)
    )
    values = ", ".join(f"double({quoted(name)})" for name in features)
    return (
        df.selectExpr(f"array({values}) AS features")
        .selectExpr("features", f"inline(array({pair_structs}))")
        .selectExpr("pair_no", "features[a] AS x", "features[b] AS y")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair_no")
        .agg(
            expr("count(*) AS pair_count"),
            expr("covar_pop(x, y) AS covariance"),
            expr("stddev_pop(x) * stddev_pop(y) AS spread"),
            expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
        )
    )
