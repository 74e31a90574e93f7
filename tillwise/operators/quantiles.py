"""Exact quantiles without a global sort or collecting a group's values in a single task.

Spark's built-in ``percentile`` merges all distinct values of a group in one task. Here each pass
builds a bounded-size histogram with map-side aggregation, finds the bucket containing the target
position, and refines only that bucket in the next pass. The search ends when the bucket has one
distinct value: after one pass for prices and scores, two or three for continuous measures.

Nulls are ignored, all-null measures produce no rows, and ``by`` columns must be non-null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.runtime.small_tables import lookup, materialise

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Buckets per natural-log unit in the first pass, and per remaining range in later passes.
_CELLS = 16_384


def exact_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return linearly interpolated quantiles: ``*by, measure, value_count, statistic, value``."""
    positions = {
        name: f"{p!r}D * (value_count - 1)" for name, p in probabilities.items()
    }
    interpolated = (
        "if(position > size - 1, low + (next - low) * (position - (size - 1)), low)"
    )
    return _locate_positions(df, measures, positions, by).selectExpr(
        *by, "measure", "value_count", "statistic", f"{interpolated} AS value"
    )


def exact_quartiles(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return quartiles in wide format: ``*by, measure, value_count, q1, q2, q3``."""
    quartiles = exact_quantiles(df, measures, QUARTILES, by)
    return quartiles.groupBy(*by, "measure", "value_count").agg(
        *(
            expr(f"max(value) FILTER (WHERE statistic = '{name}') AS {name}")
            for name in QUARTILES
        )
    )


def order_statistics(
    df: DataFrame,
    measures: Sequence[str],
    positions: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return values at given sorted positions: ``*by, measure, value_count, statistic, value``.

    Positions are zero-based SQL expressions and may reference ``value_count``.
    """
    return _locate_positions(df, measures, positions, by).selectExpr(
        *by, "measure", "value_count", "statistic", "low AS value"
    )


def _locate_positions(
    df: DataFrame,
    measures: Sequence[str],
    positions: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Refine each position's histogram bucket until it contains a single distinct value."""
    group_cols = [*by, "measure"]
    target_cols = [*group_cols, "value_count", "statistic", "band"]
    values = (
        df.unpivot(list(by), list(measures), "measure", "value")
        .where("value IS NOT NULL")
        .selectExpr(
            "*", f"floor(signum(value) * ln(1 + abs(double(value))) * {_CELLS}) AS band"
        )
    )
    map_entries = ", ".join(
        f"'{name}', {position}" for name, position in positions.items()
    )
    bands = (
        _histogram(values, group_cols, "band")
        .selectExpr("*", "total AS value_count")
        .selectExpr("*", f"explode(map({map_entries})) AS (statistic, position)")
    )
    ranges = materialise(_find_target_cells(bands, target_cols, "next_low"))

    while not (unresolved := ranges.where("low < high")).isEmpty():
        candidates = (
            values.join(lookup(unresolved), [*group_cols, "band"])
            .where("value BETWEEN low AND high")
            .selectExpr("*", f"floor((value - low) / (high - low) * {_CELLS}) AS cell")
        )
        buckets = _histogram(candidates, [*target_cols, "position", "next"], "cell")
        refined = _find_target_cells(buckets, target_cols, "coalesce(next_low, next)")
        ranges = materialise(ranges.where("low = high").unionByName(refined))
    return ranges


def _histogram(
    values: DataFrame, group_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Compute each bucket's row count, value range and cumulative offset within its group."""
    window_sql = f"PARTITION BY {', '.join(group_cols)} ORDER BY {bucket_col}"
    buckets = values.groupBy(*group_cols, bucket_col).agg(
        expr("count(*) AS size"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    return buckets.selectExpr(
        "*",
        f"sum(size) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) - size AS before",
        f"sum(size) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        " AS total",
        f"lead(low) OVER ({window_sql}) AS next_low",
    )


def _find_target_cells(
    buckets: DataFrame, target_cols: Sequence[str], next_expr: str
) -> DataFrame:
    """Return each target's bucket, its position within it and the first value after the bucket."""
    return buckets.where("position >= before AND position < before + size").selectExpr(
        *target_cols,
        "position - before AS position",
        "size",
        "low",
        "high",
        f"{next_expr} AS next",
    )
