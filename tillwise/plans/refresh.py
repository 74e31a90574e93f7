"""Monthly refresh jobs: merge the incremental feeds, rescore customers and monitor drift.

These jobs start from an earlier month's customers, orders or features if the output folder
contains them, and otherwise fall back to the customer export and the order log.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwise.clustering.model import Model, model_file, train_by_kmeans
from tillwise.clustering.scaling import CLUSTERING_FEATURES
from tillwise.defaults import (
    FEED_PERIOD,
    NEXT_SNAPSHOT_DATE,
    SEED,
    SEGMENT_COUNT,
    Period,
)
from tillwise.operators import merging
from tillwise.operators.cleaning import CleanedInputs, CustomerBook, OrderBook
from tillwise.operators.drift import measure_drift
from tillwise.operators.features import build_features_from_inputs
from tillwise.plans.inputs import load_features, read_raw
from tillwise.plans.scoring import load_or_train_scoring_model
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.small_tables import materialise
from tillwise.runtime.staging import stage, tidy
from tillwise.schemas import ORDER_COLUMNS
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.stores import Stores
from tillwise.sources.tables import read_table

FEATURE_SNAPSHOTS = "feature_snapshots"


@tidy
def customer_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the customer feed into the stored customer table, initialised from the export."""
    stores = Stores(OutputFolder.at(spark, output_dir))
    stores.start_customers(data_dir)
    stores.merge_customers(read_table(spark, data_dir, "customer_feed"))
    return stores.customers.read()


@tidy
def transaction_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the order feed to the stored history, skipping duplicates, and reconcile by month."""
    stores = Stores(OutputFolder.at(spark, output_dir))
    stores.start_orders(data_dir)
    history = stores.orders

    feed = read_table(spark, data_dir, "transaction_feed")
    before = materialise(
        history.read().groupBy("order_month").agg(count("*").alias("rows_before"))
    )
    history.add(feed)

    feed_by_month = merging.with_order_month(feed).groupBy("order_month")
    feed_counts = feed_by_month.agg(count("*").alias("feed_rows"))
    after = (
        history.read()
        .groupBy("order_month")
        .agg(count("*").alias("rows_after"), F.sum("order_value").alias("value_after"))
    )
    return (
        after.join(before, "order_month", "left")
        .join(feed_counts, "order_month", "left")
        .fillna(0)
        .selectExpr(
            "order_month",
            "rows_before",
            "feed_rows",
            "rows_after - rows_before AS rows_added",
            "rows_after",
            "value_after",
        )
    )


@tidy
def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = NEXT_SNAPSHOT_DATE,
) -> DataFrame:
    """Re-clean the inputs with both feeds merged in and write the new feature snapshot."""
    output = OutputFolder.at(spark, output_dir)
    inputs = _load_inputs_with_feeds(output, data_dir)
    features = build_features_from_inputs(inputs, snapshot_date)
    stored = output.write_snapshot("feature_snapshots", snapshot_date, features)
    inputs.release()
    return stored


@tidy
def feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = FEED_PERIOD,
) -> DataFrame:
    """Measure month-over-month drift in each clustering feature to decide when to refit."""
    snapshots = load_before_after_features(
        OutputFolder.at(spark, output_dir), data_dir, period
    )
    return measure_drift(*snapshots, CLUSTERING_FEATURES)


@tidy
def score_new_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = FEED_PERIOD,
) -> DataFrame:
    """Score next month's customers with the saved scoring model and write the score snapshot."""
    output = OutputFolder.at(spark, output_dir)
    model, before, after = _load_model_and_features(
        output, data_dir, period, ids_suffice=True
    )
    existing_customers = before.select("customer_id", lit(False).alias("is_new"))
    scores = model.score(after).select("customer_id", "segment", "distance")
    flagged = scores.join(existing_customers, "customer_id", "left").fillna(
        {"is_new": True}
    )
    return output.write_snapshot("scores", period.end, flagged)


@tidy
def segment_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = FEED_PERIOD,
) -> DataFrame:
    """Summarise month-over-month migration of customers and spend between segments."""
    output = OutputFolder.at(spark, output_dir)
    model, before, after = _load_model_and_features(output, data_dir, period)
    columns = ["customer_id", "monetary_total"]
    return merging.summarise_migrations(
        model.score(before, columns), model.score(after, columns)
    )


@tidy
def segment_label_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = FEED_PERIOD,
) -> DataFrame:
    """Upsert next month's scores into the stored label table and report each label's outcome."""
    output = OutputFolder.at(spark, output_dir)
    model, _, after = _load_model_and_features(
        output, data_dir, period, ids_suffice=True
    )
    stores = Stores(output)
    stores.start_labels(data_dir)
    return stores.merge_scores(model.score(after), period.end)


@tidy
def kmeans_model_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    period: Period = FEED_PERIOD,
) -> DataFrame:
    """Fit and save a k-means model on this month's data, then reload it and score both months."""
    output = OutputFolder.at(spark, output_dir)
    before, after = load_before_after_features(output, data_dir, period)
    train_by_kmeans(before, k, seed).save(output, "kmeans")

    snapshots = before.withColumn("snapshot_date", lit(period.start)).unionByName(
        after.withColumn("snapshot_date", lit(period.end))
    )
    scored = Model.load(output, "kmeans").score(
        snapshots, keep=["snapshot_date", "customer_id"]
    )
    return scored.select("snapshot_date", "customer_id", "segment", "pca_1", "pca_2")


def load_before_after_features(
    output: OutputFolder, data_dir: str, period: Period, ids_suffice: bool = False
) -> list[DataFrame]:
    """Return materialised clustering features from before and after the feeds are applied.

    With ``ids_suffice``, the first DataFrame is only guaranteed to contain customer IDs.
    """
    spark = output.spark

    def load_before() -> DataFrame:
        if output.has_snapshot(FEATURE_SNAPSHOTS, period.start):
            stored = output.read_snapshot(FEATURE_SNAPSHOTS, period.start)
            return stored.select("customer_id", *CLUSTERING_FEATURES)
        if ids_suffice:
            return CustomerBook.from_export(
                read_table(spark, data_dir, "customer_master")
            ).clean
        return load_features(spark, data_dir, CLUSTERING_FEATURES, period.start)

    def load_after() -> DataFrame:
        inputs = _load_inputs_with_feeds(output, data_dir)
        features = stage(
            build_features_from_inputs(inputs, period.end, CLUSTERING_FEATURES),
            "features",
        )
        inputs.release()
        return features

    return run_concurrently(spark, load_before, load_after)


def build_before_after_features(
    output: OutputFolder, data_dir: str, period: Period
) -> list[DataFrame]:
    """Build period-start features from the raw inputs and period-end features with the feeds.

    The period-end result matches :func:`feature_refresh`. Unless the refresh starts from stored
    tables, the inputs are deduplicated once for both snapshots.
    """
    spark = output.spark
    if Stores(output).has_inputs():
        return run_concurrently(
            spark,
            lambda: load_features(spark, data_dir, snapshot_date=period.start),
            lambda: feature_refresh(spark, data_dir, output.root, period.end),
        )
    export, order_log = read_raw(spark, data_dir)

    def load_customers() -> tuple[CustomerBook, CustomerBook]:
        base = CustomerBook.from_export(export)
        feed = read_table(spark, data_dir, "customer_feed")
        merged = merging.merge_customer_changes(
            merging.to_initial_customer_table(base.records), feed
        )
        return base, CustomerBook.from_records(merged)

    def load_orders() -> tuple[OrderBook, OrderBook]:
        return OrderBook.before_and_after(
            order_log, read_table(spark, data_dir, "transaction_feed")
        )

    start_inputs, end_inputs = map(
        CleanedInputs, *run_concurrently(spark, load_customers, load_orders)
    )
    features = run_concurrently(
        spark,
        lambda: stage(
            build_features_from_inputs(start_inputs, period.start), "features"
        ),
        lambda: output.write_snapshot(
            FEATURE_SNAPSHOTS,
            period.end,
            build_features_from_inputs(end_inputs, period.end),
        ),
    )
    start_inputs.release()
    end_inputs.release()
    return features


def _load_inputs_with_feeds(output: OutputFolder, data_dir: str) -> CleanedInputs:
    spark, stores = output.spark, Stores(output)

    def load_customers() -> CustomerBook:
        feed = read_table(spark, data_dir, "customer_feed")
        return CustomerBook.from_records(
            merging.merge_customer_changes(stores.known_customers(data_dir), feed)
        )

    def load_orders() -> OrderBook:
        feed = read_table(spark, data_dir, "transaction_feed").select(*ORDER_COLUMNS)
        return OrderBook.from_log(stores.known_orders(data_dir).unionByName(feed))

    return CleanedInputs(*run_concurrently(spark, load_customers, load_orders))


def _load_model_and_features(
    output: OutputFolder, data_dir: str, period: Period, ids_suffice: bool = False
) -> tuple[Model, DataFrame, DataFrame]:
    is_trained = output.has(model_file("scoring"))
    before, after = load_before_after_features(
        output, data_dir, period, ids_suffice and is_trained
    )

    def load_labelled() -> DataFrame:
        return before.join(
            read_table(output.spark, data_dir, "segment_labels"), "customer_id", "left"
        )

    return load_or_train_scoring_model(output, load_labelled), before, after
