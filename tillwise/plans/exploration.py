"""Exploratory analysis of customer features prior to clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import SEED, SNAPSHOT_DATE
from tillwise.operators import concentration, exploration
from tillwise.operators.exploration import CANDIDATE_FEATURES, CORE_FEATURES
from tillwise.operators.features import RFM
from tillwise.operators.sampling import SAMPLE_SIZE, sample_customers
from tillwise.plans.inputs import load_features
from tillwise.runtime.staging import tidy


@tidy
def eda_summary(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarise core feature skewness, redundant feature pairs and customers with no purchases."""
    features = load_features(
        spark, data_dir, [*CANDIDATE_FEATURES, "never_purchased_flag"], snapshot_date
    )
    return exploration.summarise_exploration(features)


@tidy
def describe_features(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles of the core features."""
    return exploration.describe(
        load_features(spark, data_dir, CORE_FEATURES, snapshot_date)
    )


@tidy
def rfm_histograms(
    spark: SparkSession,
    data_dir: str,
    bins: int = 50,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute equal-width histograms of recency, frequency and spend."""
    return exploration.histograms(
        load_features(spark, data_dir, RFM, snapshot_date), RFM, bins
    )


@tidy
def rfm_density_curves(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate density curves of recency, frequency and spend to overlay on their histograms."""
    return exploration.density_curves(
        load_features(spark, data_dir, RFM, snapshot_date)
    )


@tidy
def feature_correlations(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute Pearson correlations between the candidate features and flag redundant pairs."""
    return exploration.correlations(
        load_features(spark, data_dir, CANDIDATE_FEATURES, snapshot_date)
    )


@tidy
def top_fifth_spend_share(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the share of total spend from the top quintile of customers by spend."""
    return concentration.top_spend_share(
        load_features(spark, data_dir, ["monetary_total"], snapshot_date)
    )


@tidy
def customer_spend_ranks(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rank customers by spend and by frequency, and flag the top quintile."""
    features = load_features(
        spark, data_dir, ["monetary_total", "frequency"], snapshot_date
    )
    return concentration.spend_ranks(features)


@tidy
def customer_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Draw a reproducible uniform sample of customers for plots and pairwise metrics."""
    return sample_customers(
        load_features(spark, data_dir, RFM, snapshot_date), size, seed
    )
