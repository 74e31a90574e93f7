"""Hot key detection on a large table must avoid computing a count for every key."""

import pytest
from pyspark.sql import DataFrame

from tillwise.operators import hot_keys
from tillwise.operators.hot_keys import HotKeys
from tillwise.runtime.staging import stage


@pytest.mark.parametrize(
    ("threshold", "hot"), [(None, {None, 7}), (11_000, {7}), (12_000, None)]
)
def test_counts_keys_only_in_candidate_groups(spark, monkeypatch, threshold, hot):
    key_expr = (
        "CASE WHEN id < 11000 THEN NULL WHEN id < 23000 THEN 7 ELSE id END AS key"
    )
    keys_df = stage(spark.range(80_000).selectExpr(key_expr), "keys")
    candidate_row_counts = []
    original_lookup = hot_keys.lookup

    def lookup_spy(groups_df: DataFrame) -> DataFrame:
        candidate_row_counts.append(
            sum(group["count"] for group in groups_df.collect())
        )
        return original_lookup(groups_df)

    monkeypatch.setattr(hot_keys, "input_bytes", lambda df: 64 << 20)
    monkeypatch.setattr(hot_keys, "lookup", lookup_spy)
    result = HotKeys.find(keys_df, "key", threshold)
    assert (result.values and {row.hot_key for row in result.values.collect()}) == hot
    assert result.table_rows == 80_000
    assert len(candidate_row_counts) == 1 and candidate_row_counts[0] < 23_100
