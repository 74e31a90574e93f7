"""Approximations, with documented error, of statistics that are expensive to compute exactly."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc_nulls_last,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    ln,
    percentile_approx,
    zeroifnull,
)

from tillwise.functions.numeric import round_for_comparison
from tillwise.operators.cleaning import Fences, clean_order_values
from tillwise.operators.exploration import aggregate_per_feature
from tillwise.operators.profiling import PROFILE_METRICS
from tillwise.operators.significance import effect_label, kruskal_wallis
from tillwise.runtime.small_tables import lookup
from tillwise.runtime.staging import stage

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_TABLE_ACCURACY = 10_000
_ACCOUNT_ACCURACY = 500

_SPEND_BINS_PER_LOG_UNIT = 1000
_RANK_BINS = 1000

# HyperLogLog sketches of 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_fences(deduped_orders: DataFrame) -> Fences:
    """Estimate order value fences in one pass, from quartiles with at most 0.01% rank error."""
    quartiles_expr = percentile_approx("order_value", [0.25, 0.75], _TABLE_ACCURACY)
    count, quartiles = (
        clean_order_values(deduped_orders).agg(F.count("*"), quartiles_expr).first()
    )
    return Fences.around(count, *quartiles) if count else Fences()


def estimate_medians(orders: DataFrame) -> DataFrame:
    """Return each buyer's order count and approximate median order value, within 0.2% in rank.

    Sketches are built on the map side and have bounded size, however large the account.
    """
    median = percentile_approx("order_value_capped", 0.5, _ACCOUNT_ACCURACY)
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("frequency"), median.alias("median_order_value")
    )


def estimate_concentration(features: DataFrame) -> DataFrame:
    """Estimate the spend share of the top 1% to 100% of customers, within 0.1 percentage points.

    Customers are grouped into log-scale spend bins 0.1% wide, which bounds the number of bins.
    The only approximation is assigning the bin's mean spend to every customer in a cutoff bin.
    """
    spend_bin = floor(ln("monetary_total") * _SPEND_BINS_PER_LOG_UNIT).alias("band")
    histogram = features.groupBy(spend_bin).agg(
        F.count("*").alias("size"), F.sum("monetary_total").alias("spend")
    )
    higher_bins = Window.orderBy(desc_nulls_last("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_bins = higher_bins.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "size_above": zeroifnull(F.sum("size").over(higher_bins)),
            "spend_above": zeroifnull(F.sum("spend").over(higher_bins)),
            "everyone": F.sum("size").over(all_bins),
            "all_spend": F.sum("spend").over(all_bins),
        }
    )
    top_spend = "spend_above + spend * ((top_count - size_above) / size)"
    return (
        cumulative.selectExpr("*", "explode(sequence(1, 100)) AS top_pct")
        .withColumn("top_count", expr("greatest(everyone * top_pct DIV 100, 1)"))
        .where("top_count > size_above AND top_count <= size_above + size")
        .withColumn("share_pct", expr(f"100 * try_divide({top_spend}, all_spend)"))
        .select("top_pct", "top_count", "share_pct")
    )


def estimate_effect_sizes(
    customers: DataFrame,
    label_col: str = "segment",
    metrics: Sequence[str] = PROFILE_METRICS,
) -> DataFrame:
    """Estimate Kruskal-Wallis effect sizes from about a thousand rank bins per metric.

    Values between adjacent quantiles are treated as ties, so bins are shuffled instead of customer
    rows. A value equal to a quantile gets its own bin, which keeps real ties exact.
    """
    values = customers.where(col(label_col).isNotNull()).select(
        label_col, *(round_for_comparison(col(name)).alias(name) for name in metrics)
    )
    probabilities = ", ".join(f"{step / _RANK_BINS}D" for step in range(_RANK_BINS + 1))
    quantiles_expr = (
        f"percentile_approx({{x}}, array({probabilities}), {_TABLE_ACCURACY})"
    )
    quantiles = aggregate_per_feature(
        values, metrics, quantiles=quantiles_expr
    ).collect()
    binned = values.select(
        label_col, *(_rank_bin(name, edges or []) for name, edges in quantiles)
    )
    return kruskal_wallis(binned, [label_col], metrics, is_binned=True).select(
        "metric",
        "n",
        "k_groups",
        "effect_size_epsilon_sq",
        effect_label(col("effect_size_epsilon_sq")).alias("effect_size_label"),
    )


def estimate_category_reach(labelled_orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers by segment and category, plus buyers by segment."""
    category_sketches = (
        labelled_orders.where("product_category IS NOT NULL")
        .groupBy("segment", "product_category")
        .agg(
            F.count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    category_sketches = stage(category_sketches, "category-sketches")
    segment_counts = category_sketches.groupBy("segment").agg(
        hll_sketch_estimate(hll_union_agg("buyers")).alias("segment_buyer_count")
    )
    return category_sketches.join(lookup(segment_counts), "segment").select(
        "segment",
        "product_category",
        "order_count",
        hll_sketch_estimate("buyers").alias("buyer_count"),
        "segment_buyer_count",
    )


def _rank_bin(column_name: str, quantiles: Sequence[float]) -> Column:
    bin_edges = np.unique(quantiles)

    @arrow_udf("long")
    def assign_bins(column: pa.Array) -> pa.Array:
        values = column.to_numpy(zero_copy_only=False)
        bins = bin_edges.searchsorted(values, "left") + bin_edges.searchsorted(
            values, "right"
        )
        return pa.array(bins, mask=np.isnan(values))

    return assign_bins(column_name).alias(column_name)
