"""Test streaming jobs on small inputs, with a restart after each batch and one simulated crash."""

from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pytest import approx

from tests import shops
from tests.shops import NAN, customer, february_timestamp, make_order
from tests.support import session_settings
from tillwise.clustering.model import Centroid, Model
from tillwise.clustering.scaling import Scaler
from tillwise.streaming import jobs
from tillwise.streaming.conversion import SignupConversion, union_signups_and_orders
from tillwise.streaming.feeds import FeedJob, stream_feed
from tillwise.streaming.monitoring import QualityCounters

LOGGED = date(2025, 1, 10)
MONDAY = date(2025, 2, 3)
SUNDAY = date(2025, 2, 9)
OLD_DATE = date(2024, 6, 3)

# Q1 = 10 and Q3 = 20, so the upper outlier fence is 50.
ORDER_LOG = [
    make_order(1, 10.0),
    make_order(1, 20.0),
    make_order(2, 10.0),
    make_order(2, 20.0),
]

MICRO_BATCHES = [
    [
        make_order(1, -30.0, order_date=MONDAY, channel=" web"),
        make_order(1, 10.0),
        make_order(1, NAN, order_date=MONDAY),
        make_order(None, 5.0, order_date=MONDAY),
    ],
    [
        make_order(1, -30.0, order_date=MONDAY, channel=" web"),
        make_order(1, None, order_date=MONDAY),
        make_order(
            1, 900.0, order_date=OLD_DATE, product_category="Jam", is_return=True
        ),
        make_order(3, 10.0, order_date=SUNDAY),
        make_order(3, 10.0, order_date=SUNDAY),
        make_order(4, 5.0, order_date=SUNDAY),
    ],
    [],
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return shops.write_shop_tables(
        tmp_path_factory.mktemp("baseline"),
        customer_master=shops.add_row_ids(
            [*map(customer, (1, 2, 3)), customer(4, age=0.0)]
        ),
        transaction_log=ORDER_LOG,
        segment_labels=[(1, 5, None), (2, 6, None)],
    )


def crash_after_writing(job: FeedJob, stream_df: DataFrame) -> None:
    """Simulate a crash after a batch writes its tables but before the checkpoint commit."""
    original_process = job.process

    def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        original_process(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(stream_df)


@pytest.fixture
def follow(spark, tmp_path: Path) -> Callable[[Callable[[], FeedJob]], FeedJob]:
    def run_batches(build_job: Callable[[], FeedJob]) -> FeedJob:
        job = build_job()
        for batch_id, orders in enumerate(MICRO_BATCHES):
            rows = shops.add_row_ids(
                [(february_timestamp(9, hour=23), *row) for row in orders]
            )
            shops.write_table(
                tmp_path / "feed" / f"{batch_id}.parquet", "transaction_feed", rows
            )
            stream_df = stream_feed(spark, str(tmp_path / "feed"), "transaction_feed")
            if batch_id == 1:
                crash_after_writing(job, stream_df)
                job = build_job()
            job.catch_up(stream_df)
        return job

    return run_batches


def test_each_new_order_is_cleaned_or_quarantined_once(follow, shop, output):
    job = follow(lambda: jobs.order_cleaning(output, shop))
    assert sorted(job.result().collect()) == [
        (1, OLD_DATE, 900.0, "Jam", True, "Web", 50.0),
        (1, MONDAY, 30.0, "Tea", False, "Web", 30.0),
        (3, SUNDAY, 10.0, "Tea", False, "Web", 10.0),
    ]
    reasons = sorted(row.reject_reason for row in job.quarantine.read().collect())
    assert reasons == ["missing_value", "no_id", "unknown_customer"]


def test_restart_reuses_baseline_without_input_tables(shop, output):
    jobs.order_cleaning(output, shop)
    restarted_job = jobs.order_cleaning(output, "no/such/folder")
    assert restarted_job.baseline.fences.upper == 50
    assert restarted_job.baseline.logged_orders.count() == len(ORDER_LOG)


def test_late_order_is_counted_without_changing_last_order_date(follow, shop, output):
    job = follow(lambda: jobs.rfm_state(output, shop))
    assert sorted(job.result().collect()) == [
        (1, 25, 4, 110.0, OLD_DATE, MONDAY, 2, 0.25),
        (2, 49, 2, 30.0, LOGGED, LOGGED, 1, 0.0),
        (3, 19, 1, 10.0, SUNDAY, SUNDAY, 1, 0.0),
    ]


def test_weekly_aggregates_are_updated_by_later_batches(follow, shop, output):
    job = follow(lambda: jobs.weekly_segment_spend(output, shop))
    assert set(job.result().collect()) == {
        (OLD_DATE, 5, 1, 1, 50.0, 100.0),
        (MONDAY, 5, 1, 1, 30.0, 75.0),
        (MONDAY, None, 1, 1, 10.0, 25.0),
    }


def test_customers_with_new_orders_are_scored_with_saved_model(follow, shop, output):
    spend_scaler = Scaler({}, {"monetary_total": 0.0}, {"monetary_total": 10.0})
    Model(spend_scaler, [Centroid(0, 1, [0.0]), Centroid(1, 1, [10.0])]).save(
        output, "scoring"
    )
    job = follow(lambda: jobs.segment_scoring(output, shop))
    assert sorted(job.result().collect()) == [
        (1, 2, 0, 1, approx(1)),
        (3, 1, 0, 0, approx(1)),
    ]


def test_quality_counters_group_by_utc_day_in_any_session_time_zone(
    spark, follow, output
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        daily_counts = follow(lambda: QualityCounters(output)).result().collect()
    assert daily_counts == [(SUNDAY, 10, 2, 2, 1, 2, 7, (SUNDAY - OLD_DATE).days)]


def test_signup_conversion_handles_out_of_order_events(spark, tmp_path, output):
    signup = date(2025, 2, 2)
    window_end = date(2025, 2, 15)
    after_window = date(2025, 2, 16)
    batches = [
        (
            [customer(1, signup_date=signup), customer(9)],
            [make_order(2, order_date=window_end)],
        ),
        (
            [customer(key, signup_date=signup) for key in (2, 2, 3)],
            [
                make_order(1, order_date=signup),
                make_order(1, 7.0, order_date=MONDAY),
                make_order(2, order_date=window_end),
                make_order(3, order_date=after_window),
                make_order(3, NAN, order_date=signup),
                make_order(3, order_date=date(2025, 2, 1)),
            ],
        ),
    ]
    for batch_id, batch in enumerate(batches):
        feeds = []
        for table, rows in zip(
            ("customer_feed", "transaction_feed"), batch, strict=True
        ):
            feed_rows = shops.add_row_ids(
                [(february_timestamp(20), *row) for row in rows]
            )
            shops.write_table(
                tmp_path / table / f"{batch_id}.parquet", table, feed_rows
            )
            feeds.append(stream_feed(spark, str(tmp_path / table), table))
        crash_after_writing(SignupConversion(output), union_signups_and_orders(*feeds))
        SignupConversion(output).catch_up(union_signups_and_orders(*feeds))
    assert sorted(SignupConversion(output).result().collect()) == [
        (1, signup, 2, signup, True),
        (2, signup, 1, window_end, True),
        (3, signup, 0, None, False),
    ]
