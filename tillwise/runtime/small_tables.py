"""Size-checked helpers for collecting, materialising and broadcasting small tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.runtime.staging import input_bytes, release, stage

SMALL_TABLE_ROWS = 50_000

# Up to this input size, staging every result costs more than recomputing the occasional large one.
_CHEAP_INPUT_BYTES = 256 << 20


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` if there are more than ``limit``."""
    head = rows.take(limit + 1)
    if len(head) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return head


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame into driver memory if small, or stage it to shared storage."""
    return _materialise_by_size(rows, "summary")[0]


def lookup(rows: DataFrame) -> DataFrame:
    """Like :func:`materialise`, but add a broadcast join hint if the result is small."""
    materialised, is_small = _materialise_by_size(rows, "lookup")
    return broadcast(materialised) if is_small else materialised


def _materialise_by_size(rows: DataFrame, purpose: str) -> tuple[DataFrame, bool]:
    """Return the materialised rows and whether they are small. A large input is read only once."""
    is_small_input = input_bytes(rows) <= _CHEAP_INPUT_BYTES
    source = rows if is_small_input else stage(rows, purpose)
    head = source.take(SMALL_TABLE_ROWS + 1)
    if len(head) > SMALL_TABLE_ROWS:
        return stage(rows, purpose) if is_small_input else source, False
    if not is_small_input:
        release(source)
    return local_table(rows.sparkSession, head, rows.schema), True
