"""Helpers for building small test corpora."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.runtime.small_tables import local_table
from tillwise.sources.tables import table_path

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    row block bucket size digest shared set_id copies spread_salt start end cuts text_key blob place
    spans rules score measures token_ids decoded row_key source_key words weight target version
    n_words key curve page task rank query_id
""".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if f" {name} " not in f" {schema}"
    }
    return local_table(spark, rows, schema).repartition(3).withColumns(extra_columns)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "vec_id long, embedding array<float>")


def random_words(rng: Random, count: int, vocabulary: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()
