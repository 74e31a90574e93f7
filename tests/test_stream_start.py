"""Test bootstrapping a streaming job from the batch history."""

import pytest
from pyspark.sql import DataFrame

from tillwise.operators import cleaning
from tillwise.sources.outputs import OutputFolder
from tillwise.streaming import jobs


@pytest.mark.parametrize("start", [jobs.rfm_state, jobs.segment_scoring])
def test_bootstrap_does_not_reshuffle_history(
    spark, awkward_shop, output, monkeypatch, uncoalesced, start
):
    monkeypatch.setattr(cleaning, "_SMALLEST_BUCKET_ROWS", 100)
    operators_by_table = {}
    original_write_table = OutputFolder.write_table

    def write_table_spy(
        folder: OutputFolder, name: str, df: DataFrame, *options
    ) -> DataFrame:
        node = df._jdf.queryExecution().executedPlan()
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        while node.children().size():
            operators_by_table.setdefault(name, []).append(node.nodeName())
            node = node.children().apply(0)
        return original_write_table(folder, name, df, *options)

    monkeypatch.setattr(OutputFolder, "write_table", write_table_spy)
    start(output, awkward_shop)
    for name in ("baseline/orders", "state/purchase_totals/batches_-1_-1"):
        assert (
            "Sort" in operators_by_table[name]
            and "Exchange" not in operators_by_table[name]
        )
