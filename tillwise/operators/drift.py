"""Measure feature drift between two snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillwise.functions.numeric import round_for_comparison
from tillwise.operators.exploration import aggregate_per_feature
from tillwise.operators.running_totals import running_totals


def measure_drift(
    before: DataFrame, after: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's standardised mean shift and Kolmogorov-Smirnov distance."""
    before_stats = aggregate_per_feature(
        before,
        features,
        mean_before="avg({x})",
        std_before="if(min({x}) = max({x}), 0, stddev_pop({x}))",
    )
    after_stats = aggregate_per_feature(after, features, mean_after="avg({x})")
    return (
        before_stats.join(after_stats, "feature")
        .join(_ks_distances(before, after, features), "feature", "left")
        .selectExpr(
            "feature",
            "mean_before",
            "mean_after",
            "std_before",
            "try_divide(mean_after - mean_before, std_before) AS mean_shift",
            "ks_distance",
        )
    )


def _ks_distances(
    before: DataFrame, after: DataFrame, features: Sequence[str]
) -> DataFrame:
    combined = before.select(lit(False).alias("is_after"), *features).unionByName(
        after.select(lit(True).alias("is_after"), *features)
    )
    counts = (
        combined.unpivot("is_after", list(features), "feature", "value")
        .where("value IS NOT NULL")
        .groupBy("feature", round_for_comparison(col("value")).alias("value"))
        .agg(
            expr("count_if(NOT is_after) AS before"),
            expr("count_if(is_after) AS after"),
        )
    )
    cdf_diff = "abs(try_divide(before_through, before_total) - try_divide(after_through, after_total))"
    cumulative = running_totals(
        counts, ["before", "after"], order_by=["value"], by=["feature"]
    )
    return cumulative.groupBy("feature").agg(expr(f"max({cdf_diff}) AS ks_distance"))
