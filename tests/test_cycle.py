"""Tests for the recurring refresh and the periodic model refit."""

import shutil
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx
from tests import shops
from tests.support import assert_same_rows, get_file_mtimes
from tillwise.defaults import FEED_PERIOD, NEXT_SNAPSHOT_DATE, REFRESH_DATES, Period
from tillwise.plans import cycle, refresh
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.stores import Stores

MID_FEBRUARY = date(2025, 2, 14)
MARCH = date(2025, 3, 31)


@pytest.fixture(scope="module")
def cycled(spark, awkward_shop, tmp_path_factory):
    output = OutputFolder.at(spark, str(tmp_path_factory.mktemp("cycle")))
    return output, cycle.refresh_cycle(spark, awkward_shop, output.root).toArrow()


def write_feed_before(source_dir, target_dir, cutoff) -> str:
    shutil.copytree(source_dir, target_dir)
    for table_name, timestamp_col in (
        ("customer_feed", "changed_at"),
        ("transaction_feed", "received_at"),
    ):
        feed = pq.read_table(f"{source_dir}/{table_name}.parquet")
        pq.write_table(
            feed.filter(pc.field(timestamp_col) < cutoff),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


@pytest.mark.parametrize("day", [MID_FEBRUARY, MARCH])
def test_incremental_refresh_matches_full_recompute(
    spark, awkward_shop, cycled, tmp_path, day
):
    output, report = cycled
    cutoff = datetime.fromordinal(day.toordinal() + 1).replace(tzinfo=UTC)
    data_dir = write_feed_before(awkward_shop, tmp_path / "shop", cutoff)
    expected_features = refresh.feature_refresh(
        spark, data_dir, snapshot_date=day
    ).toArrow()
    assert_same_rows(
        output.read_snapshot(refresh.FEATURE_SNAPSHOTS, day).toArrow(),
        expected_features,
    )

    scores_df = refresh.score_new_snapshot(
        spark, data_dir, period=Period(FEED_PERIOD.start, day)
    ).drop("is_new")
    reported_scores = report.filter(
        (pc.field("snapshot_date") == day) & pc.field("segment").is_valid()
    )
    assert_same_rows(reported_scores.select(scores_df.columns), scores_df.toArrow())


def test_old_segments_match_previous_snapshot_labels(awkward_shop, cycled):
    initial_labels = pq.read_table(f"{awkward_shop}/segment_labels.parquet").to_pylist()
    previous_labels = {row["customer_id"]: row["segment"] for row in initial_labels}
    for snapshot_date in REFRESH_DATES:
        rows = [
            row
            for row in cycled[1].to_pylist()
            if row["snapshot_date"] == snapshot_date
        ]
        assert previous_labels == {
            row["customer_id"]: row["old_segment"]
            for row in rows
            if row["change_kind"] != "inserted"
        }
        assert all(
            (row["frequency"] is None) == (row["change_kind"] == "deleted")
            for row in rows
        )
        previous_labels = {
            row["customer_id"]: row["segment"]
            for row in rows
            if row["change_kind"] != "deleted"
        }


def test_rerun_returns_same_report_without_writing(spark, awkward_shop, cycled):
    output, report = cycled
    mtimes_before = get_file_mtimes(output.root, "*.parquet")
    assert_same_rows(
        cycle.refresh_cycle(spark, awkward_shop, output.root).toArrow(), report
    )
    assert get_file_mtimes(output.root, "*.parquet") == mtimes_before


def test_recovers_full_report_from_crash_after_label_merge(
    spark, awkward_shop, cycled, output, monkeypatch
):
    original_merge_scores = Stores.merge_scores

    def merge_then_fail(*args):
        original_merge_scores(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Stores, "merge_scores", merge_then_fail)
        cycle.refresh_cycle(spark, awkward_shop, output.root)
    assert_same_rows(
        cycle.refresh_cycle(spark, awkward_shop, output.root).toArrow(), cycled[1]
    )


def test_later_period_reuses_persisted_tables(spark, awkward_shop, cycled, tmp_path):
    output, report = cycled
    output_dir = str(shutil.copytree(output.root, tmp_path / "copy"))
    empty_data_dir = shops.write_shop_tables(tmp_path / "empty")
    scores_df = refresh.score_new_snapshot(
        spark, empty_data_dir, output_dir, Period(NEXT_SNAPSHOT_DATE, MARCH)
    )
    expected = report.filter(pc.field("snapshot_date") == MARCH).select(
        scores_df.columns[:3]
    )
    assert_same_rows(scores_df.where("NOT is_new").drop("is_new").toArrow(), expected)
