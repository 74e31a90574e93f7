"""Tests for single-job and streaming CLI commands. The batch job tests cover the full pipeline."""

from datetime import date

import numpy as np
import pytest
from tests import shops
from tests.shops import customer, february_timestamp, make_order
from tillwise import cli


@pytest.fixture
def feeds(tmp_path) -> None:
    """Write one-row ``orders``, ``changes`` and ``csv`` feeds, plus input tables in ``tables``."""
    event_date = date(2025, 2, 3)
    new_order = make_order(1, order_date=event_date)
    signup = customer(1, signup_date=event_date)
    for feed_dir, table_name, row in (
        ("orders", "transaction_feed", new_order),
        ("changes", "customer_feed", signup),
    ):
        shops.write_table(
            tmp_path / feed_dir / "1.parquet",
            table_name,
            [(1, february_timestamp(3), *row)],
        )
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "1.csv").write_text(shops.csv_line(new_order))
    shops.write_shop_tables(
        tmp_path / "tables", customer_master=shops.add_row_ids([customer(1)])
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (
            "stream-orders clean --data {root}/tables --orders {root}/orders",
            "clean_orders",
        ),
        ("stream-quality --orders {root}/orders", "daily_counters"),
        ("stream-csv --orders {root}/csv", "raw_transactions"),
        (
            "stream-signups --customers {root}/changes --orders {root}/orders",
            "conversions",
        ),
    ],
)
def test_stream_processes_backlog_and_restart_is_idempotent(
    feeds, tmp_path, output, command, table
):
    args = [arg.format(root=tmp_path) for arg in command.split()]
    for _ in range(2):
        cli.main([*args, "--output", output.root])
    assert output.read_table(table).count() == 1


def test_unknown_job_exits_and_lists_available_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "nonsense", "--data", "tables", "--output", "out"])
    assert "customer_features" in capsys.readouterr().err


@pytest.fixture
def job(awkward_shop, output):
    def run_job(command: str):
        job_name, *options = command.split()
        cli.main(
            ["job", job_name, "--data", awkward_shop, "--output", output.root, *options]
        )
        return sorted(output.read_table(f"results/{job_name}").collect())

    return run_job
