from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import with_read_counter
from tillwise.plans.catalogue import discover_jobs
from tillwise.runtime import small_tables
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.staging import release, shared_root, stage, tidy
from tillwise.schemas import ORDER
from tillwise.sources.tables import read_parquet


def test_staged_tables_stay_in_checkpoint_dir_until_released(spark):
    staged_df = stage(spark.range(10), "numbers")
    staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
    assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    release(staged_df)
    assert not staging_dir.exists()


def test_job_cleanup_keeps_only_staged_tables_referenced_by_result(spark):
    @tidy
    def job():
        _, df, subquery_df = run_concurrently(
            spark, *[lambda: stage(spark.range(3), "tidied")] * 3
        )
        return df.select("id", subquery_df.groupBy().count().scalar())

    assert sorted(job().collect()) == [(0, 3), (1, 3), (2, 3)]
    assert len(list(Path(shared_root(spark)).glob("*-tidied-*"))) == 2


@pytest.mark.parametrize("name", ["statistical_validation", "ward_merge_table"])
def test_stored_or_local_result_leaves_no_staged_tables(spark, awkward_shop, name):
    before = set(Path(shared_root(spark)).iterdir())
    discover_jobs()[name](spark, awkward_shop)
    assert all(
        "-output-" in path.name
        for path in set(Path(shared_root(spark)).iterdir()) - before
    )
    assert spark.catalog.listTables() == []


def test_release_ignores_non_staged_tables(spark, output):
    published_df = output.write_table("numbers", spark.range(10))
    release(published_df)
    assert published_df.count() == 10


def test_write_table_does_not_overwrite_unmanaged_files(spark, output):
    export_path = Path(output.path("raw_customers/export.csv"))
    export_path.parent.mkdir(parents=True)
    export_path.write_text("kept")
    with pytest.raises(FileExistsError, match="raw_customers"):
        output.write_table("raw_customers", spark.range(1))
    assert export_path.read_text() == "kept"


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("rows", "is_broadcast"), [(5, True), (6, False)])
def test_lookup_is_broadcast_only_within_row_threshold(
    spark, monkeypatch, capsys, uncoalesced, rows, is_broadcast
):
    monkeypatch.setattr(small_tables, "SMALL_TABLE_ROWS", 5)
    joined_df = spark.range(100).join(small_tables.lookup(spark.range(rows)), "id")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == rows


@pytest.mark.parametrize(("rows", "stays_staged"), [(5, False), (20, True)])
def test_materialise_scans_large_input_once(
    spark, output, monkeypatch, rows, stays_staged
):
    monkeypatch.setattr(small_tables, "SMALL_TABLE_ROWS", 5)
    monkeypatch.setattr(small_tables, "_CHEAP_INPUT_BYTES", 0)
    df, rows_read = with_read_counter(output.write_table("numbers", spark.range(rows)))
    before = set(Path(shared_root(spark)).iterdir())
    assert sorted(small_tables.materialise(df).collect()) == [
        (number,) for number in range(rows)
    ]
    assert rows_read.value == rows
    assert bool(set(Path(shared_root(spark)).iterdir()) - before) == stays_staged


def test_collect_at_most_raises_above_limit(spark):
    with pytest.raises(ValueError, match="at most 3 numbers"):
        small_tables.collect_at_most(spark.range(4), 3, "numbers")


def test_read_parquet_rejects_input_with_missing_columns(spark, output):
    output.write_table("orders", spark.range(1).toDF("customer_id"))
    with pytest.raises(ValueError, match="lacks the columns order_date, order_value"):
        read_parquet(spark, output.path("orders"), ORDER)
