"""Exact clustering quality metrics. Each evaluates several label columns in one pass."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from tillwise.clustering.partitions import MAX_SEGMENTS
from tillwise.runtime.small_tables import collect_at_most, local_table, lookup


def group_centres(
    df: DataFrame, features: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Compute each cluster's size, mean ``centre`` and ``inertia`` for every label column."""
    return (
        _unpivot_labels(df, features, label_cols)
        .groupBy("labelling", "segment")
        .agg(
            count("*").alias("customer_count"),
            expr(f"array({', '.join(f'avg({name})' for name in features)}) AS centre"),
            expr(f"count(*) * ({' + '.join(map(_variance_sql, features))}) AS inertia"),
        )
    )


def calinski_harabasz(
    df: DataFrame, features: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Compute within- and between-cluster sums of squares and the Calinski-Harabasz score.

    Returns one row per label column. An all-null column gets zeros and a null score.
    """
    window = Window.partitionBy("labelling")
    size = col("customer_count")

    def squared_deviation(axis: int) -> Column:
        coordinate = col("centre")[axis]
        global_mean = F.sum(size * coordinate).over(window) / F.sum(size).over(window)
        return F.pow(coordinate - global_mean, 2)

    score_sql = """
        CASE WHEN group_count < 2 OR group_count = customer_count THEN NULL
             WHEN inertia = 0 THEN 1
             ELSE (between_ss / (group_count - 1)) / (inertia / (customer_count - group_count)) END
    """
    sums_df = (
        group_centres(df, features, label_cols)
        .withColumn(
            "between_ss", size * sum(map(squared_deviation, range(len(features))))
        )
        .groupBy("labelling")
        .agg(
            F.sum(size).alias("customer_count"),
            count("*").cast("int").alias("group_count"),
            F.sum("inertia").alias("inertia"),
            F.sum("between_ss").alias("between_ss"),
        )
    )
    names_df = local_table(df.sparkSession, zip(label_cols), "labelling string")
    return (
        names_df.join(sums_df, "labelling", "left")
        .fillna(0)
        .withColumn("score", expr(score_sql))
    )


def davies_bouldin(
    df: DataFrame, features: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Compute the Davies-Bouldin index for each label column.

    Returns one row per cluster, including its spread and its most similar cluster.
    """
    centres_df = lookup(group_centres(df, features, label_cols).drop("inertia"))
    squared_diffs = (
        f"pow({name} - centre[{axis}], 2)" for axis, name in enumerate(features)
    )
    spreads_df = (
        _unpivot_labels(df, features, label_cols)
        .join(centres_df, ["labelling", "segment"])
        .groupBy("labelling", "segment")
        .agg(expr(f"avg(sqrt({' + '.join(squared_diffs)})) AS spread"))
        .join(centres_df, ["labelling", "segment"])
    )
    cluster_rows = sorted(
        collect_at_most(spreads_df, MAX_SEGMENTS * len(label_cols), "segments")
    )

    results = []
    for label_col in label_cols:
        clusters = [
            cluster for cluster in cluster_rows if cluster.labelling == label_col
        ]
        overlaps = [(None, None, None)] * len(clusters)
        if len(clusters) > 1:
            ratios = _davies_bouldin_ratios(
                np.array([cluster.centre for cluster in clusters]),
                np.array([c.spread for c in clusters]),
            )
            score = ratios.max(axis=1).mean()
            overlaps = [
                (clusters[row.argmax()].segment, row.max(), score) for row in ratios
            ]
        results += [
            (
                label_col,
                cluster.segment,
                cluster.customer_count,
                cluster.spread,
                *overlap,
            )
            for cluster, overlap in zip(clusters, overlaps, strict=True)
        ]
    return local_table(
        df.sparkSession,
        results,
        "labelling string, segment int, customer_count long, spread double, rival_segment int, "
        "worst_ratio double, davies_bouldin_index double",
    )


def cross_tabulate(
    df: DataFrame, pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Build a contingency table for each named pair of label columns, excluding null labels."""
    pair_structs = (
        struct(lit(name).alias("pair"), first.alias("first"), second.alias("second"))
        for name, (first, second) in pairs.items()
    )
    return (
        df.select(inline(array(*pair_structs)))
        .where("first IS NOT NULL AND second IS NOT NULL")
        .groupBy("pair", "first", "second")
        .agg(count("*").alias("customer_count"))
    )


def adjusted_rand(contingency_df: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index, ``ari``, for each pair in a :func:`cross_tabulate` result.

    Customer pairs are counted in 38-digit decimals: billions of customers overflow a long, and
    doubles would lose the small differences that the index depends on.
    """
    group_sizes_df = contingency_df.groupingSets(
        [["pair", "first", "second"], ["pair", "first"], ["pair", "second"], ["pair"]],
        "pair",
        "first",
        "second",
    ).agg(F.sum("customer_count").cast("decimal(14, 0)").alias("size"))

    def count_pairs(condition: str, name: str) -> Column:
        return expr(f"sum(size * (size - 1)) FILTER (WHERE {condition}) AS {name}")

    pair_counts_df = group_sizes_df.groupBy("pair").agg(
        count_pairs("first IS NOT NULL AND second IS NOT NULL", "in_both"),
        count_pairs("first IS NOT NULL AND second IS NULL", "in_first"),
        count_pairs("first IS NULL AND second IS NOT NULL", "in_second"),
        count_pairs("first IS NULL AND second IS NULL", "overall"),
    )
    agreement_sql = "double(in_both) * double(overall - in_first - in_second + in_both)"
    disagreement_sql = "double(in_first - in_both) * double(in_second - in_both)"
    denominator_sql = (
        "double(in_first) * double(overall - in_second) "
        "+ double(in_second) * double(overall - in_first)"
    )
    ari_sql = f"coalesce(try_divide(2 * ({agreement_sql} - {disagreement_sql}), {denominator_sql}), 1)"
    return pair_counts_df.selectExpr("pair", f"{ari_sql} AS ari")


def _unpivot_labels(
    df: DataFrame, features: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    unpivoted_df = df.unpivot(list(features), list(label_cols), "labelling", "segment")
    return unpivoted_df.where("segment IS NOT NULL")


def _variance_sql(name: str) -> str:
    return f"if(min({name}) < max({name}), var_pop({name}), 0)"


def _davies_bouldin_ratios(centres: np.ndarray, spreads: np.ndarray) -> np.ndarray:
    """Return the pairwise ratios of summed spreads to the distance between centres.

    The ratio is 0 for identical centres and -1 on the diagonal.
    """
    distances = np.array(
        [np.linalg.norm(centres - centre, axis=1) for centre in centres]
    )
    ratios = np.divide(
        np.add.outer(spreads, spreads),
        distances,
        np.zeros_like(distances),
        where=distances > 0,
    )
    np.fill_diagonal(ratios, -1)
    return ratios
