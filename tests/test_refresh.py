"""Merges and stored tables must be unaffected by repeated, reordered or interrupted loads."""

import pytest

from tests.support import assert_same_rows, run_reference_query
from tillwise.operators.cleaning import deduplicate_customers
from tillwise.operators.merging import merge_customer_changes, to_initial_customer_table
from tillwise.plans import features, refresh
from tillwise.sources.stores import OrderHistory, VersionedTable
from tillwise.sources.tables import read_table


def test_uncommitted_version_is_ignored_and_overwritten(spark, output):
    table = VersionedTable(output, "numbers")
    table.commit(spark.range(3))
    spark.range(100).write.parquet(output.path("numbers/version=2"))
    assert table.read().count() == 3
    assert table.commit(spark.range(5)).count() == 5
    assert table.versions() == [1, 2]


def test_append_is_idempotent_after_partial_load(spark, awkward_shop, output):
    OrderHistory(output).add(
        read_table(spark, awkward_shop, "transaction_log").where("is_return")
    )
    first_run = refresh.transaction_append(spark, awkward_shop, output.root).toArrow()
    assert_same_rows(first_run, run_reference_query("transaction_append", awkward_shop))
    second_run = refresh.transaction_append(spark, awkward_shop, output.root).toArrow()
    assert set(second_run["rows_added"].to_pylist()) == {0}
    total_columns = ["order_month", "rows_after", "value_after"]
    assert_same_rows(second_run.select(total_columns), first_run.select(total_columns))


def test_changes_are_stored_as_deltas_and_periodically_compacted(spark, output):
    table = VersionedTable(output, "customers")
    table.commit(spark.range(20).selectExpr("id AS customer_id", "-1 AS change"))
    for change in range(9):
        table.commit_changes(
            spark.range(change, change + 2).selectExpr(
                "id AS customer_id", f"{change} AS change"
            )
        )
    row_counts = [
        output.read_table(f"customers/version={version}").count()
        for version in table.versions()
    ]
    assert row_counts == [20, *[2] * 8, 20, 2]
    assert [row.change for row in sorted(table.read().collect())] == [
        *range(9),
        8,
        *[-1] * 10,
    ]
