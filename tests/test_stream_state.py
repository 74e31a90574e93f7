"""Micro-batch cost must scale with the batch size, not with the accumulated state."""

from datetime import date
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrame

from tests import shops
from tests.shops import customer, make_order
from tests.support import session_settings
from tillwise.runtime.small_tables import local_table
from tillwise.schemas import ORDER
from tillwise.sources.outputs import OutputFolder
from tillwise.streaming import jobs, state
from tillwise.streaming.state import StateTable, key_range_filter

CUSTOMER_COUNT = 40_000

# A batch writes from several threads, which must not set and restore session config concurrently.
_CONF_LOCK = Lock()


def rows_scanned(df: DataFrame) -> int:
    """Run the query and return the total number of rows output by its Parquet scans."""
    with _CONF_LOCK, session_settings(
        df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        (query := df.select("*")).collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_rows_scanned_and_file_counts_stay_bounded(
    spark, tmp_path, output, monkeypatch
):
    shop = shops.write_shop_tables(
        tmp_path / "shop",
        customer_master=shops.add_row_ids(list(map(customer, range(CUSTOMER_COUNT)))),
        transaction_log=[
            make_order(key, value)
            for key in range(CUSTOMER_COUNT)
            for value in (10.0, 20.0)
        ],
    )
    scanned_row_counts = []
    original_write_table = OutputFolder.write_table

    def write_table_spy(
        folder: OutputFolder, name: str, df: DataFrame, *options
    ) -> DataFrame:
        scanned_row_counts.append(rows_scanned(df))
        return original_write_table(folder, name, df, *options)

    job = jobs.rfm_state(output, shop)
    history_file_count = len(job.totals.table.before(0).inputFiles())
    for batch_id in range(21):
        if batch_id == 6:
            job = jobs.rfm_state(output, shop)
        if batch_id == 20:
            monkeypatch.setattr(OutputFolder, "write_table", write_table_spy)
        day = date(2025, 2, 1 + batch_id)
        replays = [make_order(9, 10.0), make_order(7, order_date=date(2025, 2, 1))]
        orders = [
            make_order(7, order_date=day),
            make_order(1000 + 1900 * batch_id, order_date=day),
            *replays,
        ]
        job.process(local_table(spark, orders, ORDER), batch_id)

    assert 0 < sum(scanned_row_counts) < CUSTOMER_COUNT / 20
    assert len(job.received.before(21).inputFiles()) <= 3
    assert len(job.totals.table.before(21).inputFiles()) <= history_file_count + 3
    assert len(list(Path(output.path("state/received_orders")).iterdir())) <= 6
    frequencies = dict(job.result().groupBy("frequency").count().collect())
    assert frequencies == {2: CUSTOMER_COUNT - 22, 3: 21, 23: 1}


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, output):
    def open_table() -> StateTable:
        return StateTable(output, "numbers", "id long", "id")

    for batch_id in range(5):
        open_table().write(batch_id, spark.range(batch_id, batch_id + 1))
    spark.range(2).write.parquet(output.path("state/numbers/batches_0_3"))
    for batch_id in (4, 4, 5):
        assert sorted(
            row.id for row in open_table().before(batch_id).collect()
        ) == list(range(batch_id))


@pytest.mark.parametrize("listed_keys", [50_000, 300])
def test_key_range_filter_matches_all_non_null_batch_keys(
    spark, monkeypatch, listed_keys
):
    monkeypatch.setattr(state, "SMALL_TABLE_ROWS", listed_keys)
    edge_cases_df = local_table(spark, [(-(2**63),), (2**63 - 1,), (None,)], "id long")
    keys_df = spark.range(2000).selectExpr("xxhash64(id) AS id").union(edge_cases_df)
    assert keys_df.where(key_range_filter(keys_df, "id")).count() == 2002
    assert keys_df.where(key_range_filter(keys_df.limit(0), "id")).count() == 0
