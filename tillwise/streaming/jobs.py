"""Factories that build the order feed jobs from the last batch run's input tables.

The customer export and the order log are only read the first time a job's directory is used.
"""

from tillwise.clustering.model import Model
from tillwise.clustering.scaling import CLUSTERING_FEATURES
from tillwise.defaults import FEED_PERIOD, Period
from tillwise.plans.inputs import load_cleaned_inputs, stage_labelled_features
from tillwise.plans.scoring import load_or_train_scoring_model
from tillwise.runtime.staging import release
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import read_table
from tillwise.streaming.baseline import Baseline
from tillwise.streaming.customers import PurchaseTotals, RfmState, SegmentScoring
from tillwise.streaming.orders import OrderCleaning, WeeklySegmentSpend
from tillwise.streaming.state import write_sorted

_BATCH_SCORES = "baseline/scores"
_LABELS = "baseline/labels"


def order_cleaning(folder: OutputFolder, data_dir: str) -> OrderCleaning:
    return OrderCleaning(folder, _load_baseline(folder, data_dir))


def rfm_state(
    folder: OutputFolder, data_dir: str, period: Period = FEED_PERIOD
) -> RfmState:
    return RfmState(
        folder, _load_baseline(folder, data_dir, with_totals=True), period.end
    )


def weekly_segment_spend(folder: OutputFolder, data_dir: str) -> WeeklySegmentSpend:
    if not folder.has_table(_LABELS):
        write_sorted(
            folder,
            _LABELS,
            read_table(folder.spark, data_dir, "segment_labels"),
            "customer_id",
        )
    return WeeklySegmentSpend(
        folder, _load_baseline(folder, data_dir), folder.read_table(_LABELS)
    )


def segment_scoring(
    folder: OutputFolder, data_dir: str, period: Period = FEED_PERIOD
) -> SegmentScoring:
    """Build a scoring job from the model in ``folder``, training on existing labels if missing."""
    if not Baseline.is_saved(folder):
        inputs = load_cleaned_inputs(folder.spark, data_dir)
        labels = read_table(folder.spark, data_dir, "segment_labels")
        features = stage_labelled_features(
            inputs, labels, CLUSTERING_FEATURES, period.start
        )
        scores = load_or_train_scoring_model(folder, lambda: features).score(features)
        write_sorted(
            folder,
            _BATCH_SCORES,
            scores.select("customer_id", "segment"),
            "customer_id",
        )
        PurchaseTotals.save_history(folder, inputs)
        Baseline.save(folder, inputs)
        release(features)
        inputs.release()
    model = Model.load(folder, "scoring")
    previous_segments = folder.read_table(_BATCH_SCORES)
    return SegmentScoring(
        folder, Baseline.load(folder), model, previous_segments, period.end
    )


def _load_baseline(
    folder: OutputFolder, data_dir: str, with_totals: bool = False
) -> Baseline:
    if not Baseline.is_saved(folder):
        inputs = load_cleaned_inputs(folder.spark, data_dir)
        if with_totals:
            PurchaseTotals.save_history(folder, inputs)
        Baseline.save(folder, inputs)
        inputs.release()
    return Baseline.load(folder)
