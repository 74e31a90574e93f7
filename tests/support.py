"""Helpers for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.sql import build_statement
from tillwise.schemas import TABLES
from tillwise.sources.tables import table_path


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def get_file_mtimes(root_dir: str, pattern: str = "*") -> dict[Path, int]:
    """Return the mtime of each matching file under a directory, to detect unexpected writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob(pattern)
        if path.is_file()
    }


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``.

    Tables are materialised first: with a view, DuckDB relies on Parquet statistics that omit NaN.
    """
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's reference SQL queries by name."""
    return run_sql(build_statement(name), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    is_float = [pa.types.is_floating(field.type) for field in actual.schema]
    row_pairs = zip(
        _sorted_rows(actual, is_float), _sorted_rows(expected, is_float), strict=True
    )
    for actual_row, expected_row in row_pairs:
        for name, left, right in zip(
            actual.column_names, actual_row, expected_row, strict=True
        ):
            assert _values_match(
                name, left, right
            ), f"{name}: {left!r} is not {right!r} in {actual_row}"


def _sorted_rows(table: pa.Table, is_float: list[bool]) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error does not affect the order."""
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list[tuple]:
        values = (
            round(row[i], 5) if is_float[i] and row[i] else row[i] for i in column_order
        )
        return [(value is None, 0 if value is None else value) for value in values]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(column_name: str, left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        if column_name.startswith("p_value"):
            return math.isclose(left, right, rel_tol=1e-6)
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right and (type(left) is type(right) or isinstance(left, datetime))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the shared SparkSession's configuration, restoring it on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented on every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
