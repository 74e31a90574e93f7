"""Input loading and feature staging shared by most jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import SNAPSHOT_DATE
from tillwise.operators.cleaning import CleanedInputs, clean
from tillwise.operators.dictionary import FEATURE_COLUMNS
from tillwise.operators.features import build_features_from_inputs
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.staging import stage
from tillwise.sources.tables import read_table


def read_raw(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw customer export and order log concurrently."""
    return run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "customer_master"),
        lambda: read_table(spark, data_dir, "transaction_log"),
    )


def load_cleaned_inputs(spark: SparkSession, data_dir: str) -> CleanedInputs:
    """Read and clean the customer export and the order log."""
    return clean(*read_raw(spark, data_dir))


def load_features(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = FEATURE_COLUMNS,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build the selected features for every customer and stage them to avoid recomputation."""
    inputs = load_cleaned_inputs(spark, data_dir)
    features = stage(
        build_features_from_inputs(inputs, snapshot_date, columns), "features"
    )
    inputs.release()
    return features


def load_labelled_features(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = FEATURE_COLUMNS,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Like :func:`load_features`, plus the stored labels (null for unlabelled customers)."""
    inputs = load_cleaned_inputs(spark, data_dir)
    labels = read_table(spark, data_dir, "segment_labels")
    labelled = stage_labelled_features(inputs, labels, columns, snapshot_date)
    inputs.release()
    return labelled


def stage_labelled_features(
    inputs: CleanedInputs,
    labels: DataFrame,
    columns: Sequence[str],
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    return stage(
        build_features_from_inputs(inputs, snapshot_date, columns, labels), "features"
    )
