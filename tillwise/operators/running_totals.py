"""Distributed running totals over groups of any size, used for ranks and cumulative shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from tillwise.runtime.small_tables import lookup
from tillwise.runtime.staging import stage


def running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add three totals for each column in ``sum_cols``, computed within the row's ``by`` group.

    ``<col>_below`` sums the rows that sort strictly lower, ``<col>_through`` includes the row
    and its ties, and ``<col>_total`` sums the whole group. The ``by`` columns must be non-null.

    A plain window would shuffle each group to one task. Instead, rows are range-partitioned
    evenly, summed within each partition, and offset by the totals of preceding partitions.
    Ties stay in one partition, so pre-aggregate equal values to avoid skew.
    Each task sorts one partition; ``num_partitions`` defaults to the shuffle partition count.
    """
    partition_args = () if num_partitions is None else (num_partitions,)
    partitioned = df.repartitionByRange(*partition_args, *by, *order_by)
    # Range boundaries are sampled, so stage the result to keep both reads below consistent.
    partitioned = stage(
        partitioned.withColumn("range_no", spark_partition_id()), "ranges"
    )

    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*by, "range_no").agg(
        *(F.sum(c).alias(c) for c in sum_cols)
    )
    offsets = subtotals.select(
        *by,
        "range_no",
        *(
            zeroifnull(F.sum(c).over(offset_window)).alias(f"{c}_offset")
            for c in sum_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sum_cols),
    )

    running_window = Window.partitionBy(*by, "range_no").orderBy(*order_by)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    total_cols = []
    for c in sum_cols:
        inclusive = col(f"{c}_offset") + F.sum(c).over(running_window)
        exclusive = inclusive - F.sum(c).over(ties_window)
        total_cols += [
            exclusive.alias(f"{c}_below"),
            inclusive.alias(f"{c}_through"),
            f"{c}_total",
        ]
    with_offsets = partitioned.join(lookup(offsets), [*by, "range_no"])
    repartitioned = with_offsets.repartitionById(
        len(partitioned.inputFiles()) or 1, "range_no"
    )
    return repartitioned.select(*df.columns, *total_cols)
