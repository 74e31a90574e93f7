"""Task size must depend on data volume, not on the session's shuffle partition count."""

from collections.abc import Iterator
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, session_settings
from tillwise.defaults import SNAPSHOT_DATE
from tillwise.operators import audit, cleaning, hot_keys
from tillwise.operators.cleaning import CleanedInputs
from tillwise.operators.estimates import estimate_effect_sizes
from tillwise.operators.features import RFM, build_features_from_inputs
from tillwise.operators.purchases import channel_counts
from tillwise.plans import inputs
from tillwise.plans.inputs import load_cleaned_inputs
from tillwise.sources.tables import read_table


@pytest.fixture
def narrow(spark) -> Iterator[None]:
    """Use a single partition for every shuffle without an explicit partition count."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


@pytest.fixture(scope="module")
def books(spark, awkward_shop) -> CleanedInputs:
    """Return cleaned inputs with a hot key and several buckets."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hot_keys, "_ALWAYS_HOT", 100)
        patch.setattr(cleaning, "_SMALLEST_BUCKET_ROWS", 100)
        return load_cleaned_inputs(spark, awkward_shop)


def bucket_local_operators(df: DataFrame) -> list[str]:
    """Return the operators between the bucketed scan and the first shuffle or broadcast."""

    def find_scan_paths(node) -> list[list[str]]:
        if "tillwise_" in node.nodeName():
            return [[]]
        children = map(node.children().apply, range(node.children().size()))
        return [
            [*path, node.nodeName()]
            for child in children
            for path in find_scan_paths(child)
        ]

    [path] = find_scan_paths(df._jdf.queryExecution().executedPlan().initialPlan())
    return list(takewhile(lambda operator: not operator.endswith("Exchange"), path))


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_orphan_removal_and_audit_use_bucketed_joins(books):
    assert "SortMergeJoin" in bucket_local_operators(books.clean_orders())
    assert "SortMergeJoin" in bucket_local_operators(
        audit.order_log(books.orders, books.customers.clean)
    )


def test_channel_count_pivot_uses_bucketed_join(books):
    orders = books.orders.uncapped_parts
    pivoted_df = channel_counts(books.customers.clean, orders.whole)
    assert "SortMergeJoin" in bucket_local_operators(pivoted_df)
    assert_same_rows(
        channel_counts(books.customers.clean, orders).toArrow(), pivoted_df.toArrow()
    )


def test_customer_purchase_join_is_bucketed(books, uncoalesced):
    assert "SortMergeJoin" in bucket_local_operators(
        build_features_from_inputs(books, SNAPSHOT_DATE)
    )


def test_labels_are_not_broadcast(spark, awkward_shop, books, monkeypatch):
    monkeypatch.setattr(inputs, "stage", lambda df, purpose: df)
    labels_df = read_table(spark, awkward_shop, "segment_labels")
    labelled_df = inputs.stage_labelled_features(books, labels_df, RFM)
    assert (
        "SortMergeJoin" in labelled_df._jdf.queryExecution().executedPlan().toString()
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        labelled_df = inputs.stage_labelled_features(books, labels_df, RFM)
        assert bucket_local_operators(labelled_df).count("SortMergeJoin") == 2
