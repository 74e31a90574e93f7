"""Check results against hand-calculated values for a synthetic five-customer dataset."""

from datetime import date

import pytest
from pytest import approx

from tests import shops
from tests.shops import NAN, customer, february_timestamp, make_order
from tillwise.clustering.model import Centroid, Model
from tillwise.clustering.scaling import Scaler
from tillwise.plans import cleaning, refresh, scoring, segments

JUNE, JANUARY = date(2024, 6, 1), date(2025, 1, 1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a dataset with cleaned spend of 10, 20 and 0 in segment 0, and 30 and 90 in segment 1.

    The nine deduplicated values are 5, 10, 10, 10, 20, 20, 20, 20 and 500, so the upper fence is 50.
    """
    orders = [
        make_order(1, -10.0, order_date=JUNE),
        make_order(2, 20.0, order_date=JUNE),
        make_order(2, 20.0, order_date=JUNE),
        make_order(2, NAN, order_date=JUNE),
        make_order(99, 5.0, order_date=JUNE),
        make_order(None, 10.0),
        make_order(4, 10.0),
        make_order(4, 20.0),
        make_order(5, 20.0),
        make_order(5, 20.0, channel="Store"),
        make_order(5, 500.0),
    ]
    regions = ["North", "north ", "South", "South", "South"]
    return shops.write_shop_tables(
        tmp_path_factory.mktemp("worked"),
        customer_master=shops.add_row_ids(
            [customer(key, region=region) for key, region in enumerate(regions, 1)]
        ),
        transaction_log=orders,
        customer_feed=shops.add_row_ids(
            [
                (february_timestamp(2), *customer(3, age=0.0)),
                (february_timestamp(2), *customer(6)),
            ]
        ),
        transaction_feed=shops.add_row_ids(
            [(february_timestamp(3), *make_order(2, 15.0))]
        ),
        segment_labels=[(key, int(key > 3), None) for key in range(1, 6)],
        segment_actions=[("Dormant Long-Tenure", "**Write once.** Then stop.")],
    )


def test_reconciles_raw_and_cleaned_spend(spark, shop):
    assert sorted(map(tuple, cleaning.spend_reconciliation(spark, shop).collect())) == [
        (JUNE, 5, 1, 1, 1, 2, 35, 20, 20, 5, 0, 30),
        (JANUARY, 6, 0, 0, 1, 5, 580, 0, 0, 10, 450, 120),
    ]


def test_box_plot_statistics(spark, shop):
    stats_df = (
        segments.segment_box_stats(spark, shop)
        .where("metric = 'monetary_total'")
        .drop("metric")
    )
    assert sorted(stats_df.collect()) == [
        (0, 3, 0, 5, 10, 15, 20, 0),
        (1, 2, 30, 45, 60, 75, 90, 0),
    ]


def test_composition_and_lift(spark, shop):
    regions_df = (
        segments.segment_composition(spark, shop)
        .where("attribute_name = 'region'")
        .drop("attribute_name")
    )
    assert sorted(map(tuple, regions_df.collect())) == [
        (0, "North", 2, approx(200 / 3), approx(5 / 3), 30),
        (0, "South", 1, approx(100 / 3), approx(5 / 9), 0),
        (1, "South", 2, 100, approx(5 / 3), 120),
    ]


def test_dashboard_kpis(spark, shop):
    dormant = "Dormant Long-Tenure"
    assert segments.dashboard_kpis(spark, shop).collect() == [
        (5, 2, dormant, 60, "High-Value Loyal", 80, dormant, 3, 60)
    ]


@pytest.mark.parametrize("per_segment", [1, 5000])
def test_win_back_list_returns_longest_inactive_buyers(spark, shop, per_segment):
    expected = [
        (2, 0, "Dormant Long-Tenure", 1, 244, 20, 20, "Tea", "Write once"),
        (1, 0, "Dormant Long-Tenure", 2, 244, 10, 10, "Tea", "Write once"),
    ]
    win_back_df = segments.win_back_list(spark, shop, per_segment).orderBy(
        "list_position"
    )
    assert win_back_df.collect() == expected[:per_segment]


def test_migration_counts_removed_and_new_customers(spark, shop, output):
    spend_scaler = Scaler({}, {"monetary_total": 0.0}, {"monetary_total": 1.0})
    Model(spend_scaler, [Centroid(0, 3, [0.0]), Centroid(1, 2, [50.0])]).save(
        output, "scoring"
    )
    transitions = {
        row[:2]: row[2:]
        for row in refresh.segment_migration(spark, shop, output.root).collect()
    }
    one_third_pct = approx(100 / 3)
    assert transitions == {
        (0, 0): (1, one_third_pct, 10, 10),
        (0, 1): (1, one_third_pct, 20, 35),
        (0, None): (1, one_third_pct, 0, 0),
        (1, 1): (2, 100, 120, 120),
        (None, 0): (1, 100, 0, 0),
    }


def test_scores_include_row_for_all_null_label_column(spark, shop):
    scores = {
        row.labelling: row[1:]
        for row in scoring.calinski_harabasz_scores(spark, shop).collect()
    }
    assert scores["alt_segment"] == (0, 0, 0, 0, None)
    assert scores["segment"][:2] == (5, 2)
