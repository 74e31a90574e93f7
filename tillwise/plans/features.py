"""Jobs that build the customer feature table and related outputs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from tillwise.defaults import SNAPSHOT_DATE
from tillwise.functions.numeric import quoted
from tillwise.operators.dictionary import describe_columns, with_descriptions
from tillwise.operators.features import build_features_from_inputs, rfm_history
from tillwise.operators.purchases import channel_counts, summarise_purchases
from tillwise.plans.inputs import load_cleaned_inputs
from tillwise.runtime.staging import tidy
from tillwise.sources.outputs import OutputFolder


@tidy
def customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Clean both inputs and write the 31 customer feature columns with their descriptions."""
    inputs = load_cleaned_inputs(spark, data_dir)
    features = with_descriptions(build_features_from_inputs(inputs, snapshot_date))
    stored = OutputFolder.at(spark, output_dir).write_table(
        "customer_features", features
    )
    inputs.release()
    return stored


@tidy
def data_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table and build a data dictionary from its stored schema."""
    output = OutputFolder.at(spark, output_dir)
    customer_features(spark, data_dir, output.root)
    return describe_columns(output.read_table("customer_features"))


@tidy
def purchase_aggregates(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Aggregate RFM and purchase behaviour metrics for each customer with a valid order."""
    inputs = load_cleaned_inputs(spark, data_dir)
    aggregates = summarise_purchases(inputs.orders.repaired_parts, snapshot_date)
    return aggregates.join(inputs.customers.clean, "customer_id", "left_semi")


@tidy
def channel_order_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order counts per customer pivoted by channel, and return them in long format."""
    inputs = load_cleaned_inputs(spark, data_dir)
    pivoted = channel_counts(inputs.customers.clean, inputs.orders.uncapped_parts)
    stored = OutputFolder.at(spark, output_dir).write_table(
        "channel_order_counts", pivoted
    )
    inputs.release()
    names = stored.columns[1:]
    counts = map_from_arrays(lit(names), array(*map(quoted, names))).cast(
        "map<string, long>"
    )
    return stored.select(
        "customer_id", explode(counts).alias("column_name", "order_count")
    )


@tidy
def monthly_rfm_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill recency, frequency and spend, by default for the last 13 month ends.

    Existing snapshots for other dates in the output folder are preserved.
    """
    dates = list(snapshot_dates or month_ends(SNAPSHOT_DATE, 13))
    inputs = load_cleaned_inputs(spark, data_dir)
    history = rfm_history(inputs.customers.clean, inputs.orders.repaired, dates)
    stored = OutputFolder.at(spark, output_dir).write_snapshots(
        "rfm_snapshots", history
    )
    inputs.release()
    return stored.where(col("snapshot_date").isin(dates))


def month_ends(end_date: date, count: int) -> list[date]:
    """Return ``end_date`` and the preceding month ends, ``count`` dates in total, oldest first."""
    dates = [end_date]
    while len(dates) < count:
        dates.append(dates[-1].replace(day=1) - timedelta(days=1))
    return dates[::-1]
