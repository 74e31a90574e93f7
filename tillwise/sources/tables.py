"""Parquet input readers. NaN is converted to null so missing values have one representation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.schemas import TABLES, nan_as_null, require_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the declared tables from ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema.

    Columns are validated first because Spark would fill a missing column with nulls, which
    cleaning would then silently impute or drop.
    """
    require_columns(spark.read.parquet(path), schema.names, path)
    return nan_as_null(spark.read.schema(schema).parquet(path).select(*schema.names))
