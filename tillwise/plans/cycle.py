"""Recurring jobs: incremental refresh and periodic model refit."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)

from tillwise import defaults
from tillwise.clustering.matching import solve_max_assignment
from tillwise.clustering.model import Model, train_by_kmeans
from tillwise.clustering.partitions import MAX_SEGMENTS
from tillwise.clustering.quality import adjusted_rand, cross_tabulate
from tillwise.clustering.scaling import CLUSTERING_FEATURES
from tillwise.operators.cleaning import CleanedInputs, CustomerBook, OrderBook
from tillwise.operators.exploration import summarise_exploration
from tillwise.operators.features import RFM, build_features_from_inputs
from tillwise.operators.profiling import attach_names, profile_segments
from tillwise.operators.significance import validate_segments
from tillwise.plans.inputs import load_labelled_features
from tillwise.plans.refresh import (
    FEATURE_SNAPSHOTS,
    feature_refresh,
    build_before_after_features,
)
from tillwise.plans.scoring import load_or_train_scoring_model
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.small_tables import collect_at_most, materialise
from tillwise.runtime.staging import release, stage, tidy
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.stores import Stores
from tillwise.sources.tables import read_table

_LABEL_CHANGES = "label_changes"


def refresh(
    stores: Stores,
    model: Model,
    changes: DataFrame,
    orders: DataFrame,
    snapshot_date: date,
) -> DataFrame:
    """Ingest one period's feed rows, rescore all customers and report label changes.

    Features, scores and the report are written under ``snapshot_date``. A date that already has a
    report is not recomputed; any new rows are still ingested and take effect from the next date.
    """
    output = stores.folder
    run_concurrently(
        output.spark,
        lambda: stores.merge_customers(changes),
        lambda: stores.orders.add(orders),
    )
    if output.has_snapshot(_LABEL_CHANGES, snapshot_date):
        return output.read_snapshot(_LABEL_CHANGES, snapshot_date)

    customers, order_history = run_concurrently(
        output.spark,
        lambda: CustomerBook.from_records(stores.customers.read()),
        lambda: OrderBook.from_distinct(stores.orders.read()),
    )
    inputs = CleanedInputs(customers, order_history)
    features = output.write_snapshot(
        FEATURE_SNAPSHOTS,
        snapshot_date,
        build_features_from_inputs(inputs, snapshot_date),
    )
    inputs.release()

    scored = model.score(features, keep=["customer_id", *RFM])
    scored = scored.select("customer_id", "segment", *RFM, "distance")
    scores = output.write_snapshot("refresh_scores", snapshot_date, scored)
    label_changes = stores.merge_scores(scores, snapshot_date).drop("alt_segment")
    report = label_changes.join(scores.drop("segment"), "customer_id", "left")
    return output.write_snapshot(_LABEL_CHANGES, snapshot_date, report)


@tidy
def refresh_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_dates: Sequence[date] = defaults.REFRESH_DATES,
    model_date: date = defaults.SNAPSHOT_DATE,
) -> DataFrame:
    """Run :func:`refresh` for each date in order, on the feed rows received by that date.

    The last date also includes any later rows. Tables missing from ``output_dir`` are initialised
    from the inputs. A missing scoring model is trained on the existing labels at ``model_date``.
    """
    stores = Stores(OutputFolder.at(spark, output_dir))

    def load_training_data() -> DataFrame:
        return load_labelled_features(spark, data_dir, CLUSTERING_FEATURES, model_date)

    model, *_ = run_concurrently(
        spark,
        lambda: load_or_train_scoring_model(stores.folder, load_training_data),
        lambda: stores.start_customers(data_dir),
        lambda: stores.start_orders(data_dir),
        lambda: stores.start_labels(data_dir),
    )
    dates, reports = sorted(set(snapshot_dates)), []
    changes, orders = (
        read_table(spark, data_dir, name)
        for name in ("customer_feed", "transaction_feed")
    )
    for run_date in dates:
        batches = changes.where(
            _run_date("changed_at", dates) == run_date
        ), orders.where(_run_date("received_at", dates) == run_date)
        reports.append(
            _with_snapshot_date(refresh(stores, model, *batches, run_date), run_date)
        )
    return reduce(DataFrame.unionByName, reports)


def refit(
    features: DataFrame,
    output: OutputFolder,
    snapshot_date: date,
    previous_date: date | None = None,
    k: int = defaults.SEGMENT_COUNT,
    starts: int = defaults.KMEANS_STARTS,
    seed: int = defaults.SEED,
    model: Model | None = None,
) -> DataFrame:
    """Refit the segmentation on a stored feature table and return the labels.

    Segments are renumbered so that as many customers as possible keep their segment id from
    ``previous_date``. The labels, exploration summary, profile, significance tests and model are
    written under ``snapshot_date``; other dates are not modified. Pass ``model`` to reuse an
    existing fit on these features.
    """
    model = model or train_by_kmeans(features, k, seed, starts)
    if previous_date is not None:
        old_labels = _refit_folder(output, previous_date).read_table("labels")
        migrations = _count_segment_migrations(model.score(features), old_labels).where(
            col("second") < k
        )
        overlap_counts = np.zeros((k, k), np.int64)
        for _, new, old, customer_count in collect_at_most(
            migrations, MAX_SEGMENTS**2, "moves"
        ):
            overlap_counts[new, old] = customer_count
        model = model.renumbered(solve_max_assignment(overlap_counts).tolist())

    folder = _refit_folder(output, snapshot_date)
    model.save(folder, "kmeans")
    customers = stage(model.score(features, keep=features.columns), "segments")
    profile, *_ = run_concurrently(
        output.spark,
        lambda: folder.write_table("segment_profile", profile_segments(customers)),
        lambda: folder.write_table(
            "statistical_validation", validate_segments(customers)
        ),
        lambda: folder.write_table("eda_summary", summarise_exploration(features)),
    )
    assignments = customers.select("customer_id", *RFM, "segment", "distance")
    labels = folder.write_table("labels", attach_names(assignments, profile))
    release(customers)
    return labels


@tidy
def segment_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: defaults.Period = defaults.FEED_PERIOD,
    k: int = defaults.SEGMENT_COUNT,
    starts: int = defaults.KMEANS_STARTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Fit segments at the start and end of a period; return both label sets and their agreement.

    An existing :func:`refit` in ``output_dir`` for the start of the period is reused.
    """
    output = OutputFolder.at(spark, output_dir)
    if (folder := _refit_folder(output, period.start)).has_table("labels"):
        before, model = folder.read_table("labels"), None
        end_features = feature_refresh(spark, data_dir, output.root, period.end)
    else:
        start_features, end_features = build_before_after_features(
            output, data_dir, period
        )
        before, model = run_concurrently(
            spark,
            lambda: refit(start_features, output, period.start, None, k, starts, seed),
            lambda: train_by_kmeans(end_features, k, seed, starts),
        )
    after = refit(
        end_features, output, period.end, period.start, k, starts, seed, model
    )
    agreement = (
        materialise(adjusted_rand(_count_segment_migrations(after, before)))
        .select("ari")
        .scalar()
    )
    labels = _with_snapshot_date(before, period.start).unionByName(
        _with_snapshot_date(after, period.end)
    )
    return labels.withColumn("agreement_ari", agreement)


def _refit_folder(output: OutputFolder, snapshot_date: date) -> OutputFolder:
    return OutputFolder(
        output.spark, output.claim(f"refits/snapshot_date={snapshot_date}")
    )


def _count_segment_migrations(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Count customers per (new, old) segment pair, for customers present in both tables."""
    joined = new_df.join(
        old_df.selectExpr("customer_id", "segment AS old_segment"), "customer_id"
    )
    return cross_tabulate(joined, {"refit": (col("segment"), col("old_segment"))})


def _run_date(timestamp_col: str, dates: Sequence[date]) -> Column:
    """Return the first run date on or after the timestamp's UTC date, defaulting to the last."""
    utc_date = date_from_unix_date(
        floor(unix_seconds(timestamp_col) / 86_400).cast("int")
    )
    return coalesce(
        *(when(utc_date <= cutoff, cutoff) for cutoff in dates), lit(dates[-1])
    )


def _with_snapshot_date(df: DataFrame, snapshot_date: date) -> DataFrame:
    return df.select(lit(snapshot_date).alias("snapshot_date"), "*")
