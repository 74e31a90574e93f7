"""Corpus table reader, shared column expressions and sampling helpers."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwise.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def sample_by_hash(df: DataFrame, size: int, seed: int) -> pa.Table:
    """Return up to ``size`` rows with the lowest hashes, regardless of partitioning.

    Hashes more than ten standard deviations above the expected cutoff are filtered out first, so
    that tasks do not each return ``size`` rows.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 11) / 2**53
    cutoff = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash < cutoff)
        .orderBy(normalized_hash)
        .limit(size)
        .toArrow()
    )
