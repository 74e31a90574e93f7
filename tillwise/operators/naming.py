"""Assign business names to segments based on their percent ranks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    format_string,
    greatest,
    lit,
    rank,
    substring_index,
    when,
)

# Segment names and their SQL conditions; the first match applies. The *_standing columns are
# percent ranks from 0 (most valuable, most recent, longest tenure) to 1.
NAMING_RULES = {
    "High-Value Loyal": "value_standing <= 0.3 AND recency_standing <= 0.5",
    "At-Risk High Value": "value_standing <= 0.3",
    "New / Low Engagement": "value_standing > 0.7 AND tenure_standing > 0.5",
    "Dormant Long-Tenure": "value_standing > 0.7",
    "At-Risk / Lapsing": "recency_standing > 0.5 AND tenure_standing <= 0.5",
    "Emerging Customers": "recency_standing <= 0.5",
    "Steady Mid-Value": "true",
}

# Metrics whose per-segment means determine the name.
NAMING_METRICS = ("recency_days", "frequency", "monetary_total", "tenure_months")

PERCENT_RANK_COLUMNS = ("value_standing", "recency_standing", "tenure_standing")

_SUFFIX_START = " (Segment"


def name_segments(means: DataFrame) -> DataFrame:
    """Add percent rank columns and a unique ``segment_name`` to a table of per-segment means."""
    percent_ranks = {
        "value_standing": _mean_percent_rank(
            desc("avg_monetary_total"), desc("avg_frequency")
        ),
        "recency_standing": _mean_percent_rank(asc("avg_recency_days")),
        "tenure_standing": _mean_percent_rank(desc("avg_tenure_months")),
    }
    matched_name = coalesce(
        *(when(expr(rule), name) for name, rule in NAMING_RULES.items())
    )
    is_duplicate = count("*").over(Window.partitionBy("segment_name")) > 1
    suffixed = format_string(f"%s{_SUFFIX_START} %s)", "segment_name", "segment")
    return (
        means.withColumns(percent_ranks)
        .withColumn("segment_name", matched_name)
        .withColumn(
            "segment_name", when(is_duplicate, suffixed).otherwise(col("segment_name"))
        )
    )


def base_name(segment_name: Column) -> Column:
    """Strip the segment number suffix used to disambiguate duplicate names."""
    return substring_index(segment_name, _SUFFIX_START, 1)


def is_at_risk(segment_name: Column) -> Column:
    return segment_name.rlike("(?i)At-Risk")


def _mean_percent_rank(*sort_cols: Column) -> Column:
    """Average (rank - 1) / (segments - 1) over ``sort_cols``, using the average rank for ties.

    Integers are divided only once, so a percent rank exactly on a threshold compares equal to it.
    """
    windows = [Window.orderBy(sort_col) for sort_col in sort_cols]
    doubled_rank_sum = sum(rank().over(w) + count("*").over(w) - 2 for w in windows)
    max_rank = greatest(count("*").over(Window.partitionBy()) - 1, lit(1))
    return doubled_rank_sum / (max_rank * 2 * len(sort_cols))
