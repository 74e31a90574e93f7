"""A batch that is too large to broadcast must not trigger a shuffle of the full history."""

import pytest

from tests.support import assert_same_rows
from tests.test_buckets import make_order_log
from tillwise.operators import merging
from tillwise.runtime import sieve
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import read_table
from tillwise.streaming import jobs
from tillwise.streaming.customers import SegmentScoring


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(merging, "SMALL_TABLE_ROWS", 100)
    df = make_order_log(spark, 40_000)
    filtered_df = merging.prefilter_by_keys(
        df.where("order_value < 2000"), df, *df.columns
    )
    assert filtered_df.where("order_value < 2000").count() == 2000
    assert filtered_df.where("order_value >= 2000").count() < 38_000 * 0.05


@pytest.mark.parametrize("kind", ["double", "float"])
def test_prefilter_matches_nulls_nans_and_signed_zeros_across_types(spark, kind):
    table_df = spark.createDataFrame(
        [(None,), (0.0,), (float("nan"),), (1.5,)], "value double"
    )
    keys_df = spark.createDataFrame(
        [(None,), (-0.0,), (float("nan"),), (1.5,)], f"value {kind}"
    )
    assert sieve.sift(table_df, keys_df, 4).count() == 4


def test_prefilter_false_positives_do_not_affect_scores(
    spark, awkward_shop, output, tmp_path, monkeypatch
):
    feed_df = read_table(spark, awkward_shop, "transaction_feed")
    reference_job = jobs.segment_scoring(output, awkward_shop)

    def run_scoring(job: SegmentScoring):
        for batch_id in range(2):
            job.process(feed_df.where(f"feed_no % 2 = {batch_id}"), batch_id)
        return job.scores.read().toArrow()

    expected = run_scoring(reference_job)
    previous_df = reference_job.previous.withColumnRenamed(
        "previous_segment", "segment"
    )
    monkeypatch.setattr(merging, "SMALL_TABLE_ROWS", 0)
    for name, prefilter in {
        "sifted": sieve.sift,
        "unsifted": lambda df, *_: df,
    }.items():
        monkeypatch.setattr(merging, "sift", prefilter)
        folder = OutputFolder.at(spark, str(tmp_path / name))
        job = SegmentScoring(
            folder, reference_job.baseline, reference_job.model, previous_df
        )
        assert_same_rows(run_scoring(job), expected)
    assert expected.num_rows
