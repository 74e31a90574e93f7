"""Compute document lengths in flat token files, which store contiguous token ids with no index.

Files are split into blocks, and each task finds the end-of-document id in its blocks with one
vectorised comparison. A document can start in an earlier block, so a prefix scan over one summary
row per block forward-fills the last separator offset, including across blocks with no separator.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    try_element_at,
    when,
    zeroifnull,
)

from tillwise.llm.batches import RaggedArray, map_slices
from tillwise.runtime.staging import stage

BLOCK_TOKENS = 1 << 22

# File systems that support byte-range reads from a task.
_RANGE_READ_SCHEME_PATTERN = "^(file|hdfs|s3|gs|abfss?):"
_BLOCKS_PER_TASK = 16
_SCAN_SCHEMA = "file string, first long, file_tokens long, separators array<long>"


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: ids of NumPy type ``dtype``, with ``separator`` after each document."""

    separator: int
    dtype: str = "<u2"


def write_tokens(tokens: DataFrame, output_dir: str, token_format: TokenFormat) -> None:
    """Write ``token_ids`` to a new directory, one file per partition, preserving row order.

    A null list is written as an empty document. The write fails if an id is null, out of range
    for the dtype or equal to the separator, as it would corrupt the file.
    """
    limits = np.iinfo(token_format.dtype)

    def serialise_ids(id_lists: pa.Array) -> list[pa.Array]:
        ids = RaggedArray.of_lists(id_lists)
        in_range = (ids.values >= limits.min) & (ids.values <= limits.max)
        if not (in_range & (ids.values != token_format.separator)).all():
            raise ValueError(
                f"token ids must fit {token_format.dtype} and differ from the separator"
            )
        return [
            RaggedArray(ids.values.astype(token_format.dtype), ids.bounds).to_bytes()
        ]

    # The text writer copies bytes unchanged, and commits its files safely on any file system.
    serialised = map_slices(tokens, [], ["token_ids"], serialise_ids, "ids binary")
    line_sep = (
        np.array(token_format.separator, token_format.dtype).tobytes().decode("latin-1")
    )
    writer = serialised.select(col("ids").cast("string")).write
    writer.options(encoding="ISO-8859-1", lineSep=line_sep, compression="none").text(
        output_dir
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in the files at ``path``, a directory or glob pattern.

    The columns are ``file``, ``doc_index`` (zero-based within each file), ``token_offset``,
    ``n_tokens`` (excluding the separator) and ``terminated``. Two consecutive separators delimit
    an empty document. Tokens after the last separator form an unterminated document. Empty
    files produce no rows, and trailing bytes after a file's last complete id are ignored.
    """
    blocks = stage(_scan(spark, path, token_format, block_tokens), "separators")

    preceding = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_separator = try_element_at("separators", lit(-1))
    block_summaries = blocks.select(
        "file", "first", size("separators").alias("found"), last_separator.alias("last")
    )
    block_summaries = block_summaries.select(
        "file",
        "first",
        zeroifnull(F.sum("found").over(preceding)).alias("docs_before"),
        coalesce(F.max("last").over(preceding), lit(-1)).alias("previous"),
    )

    file_end = col("file_tokens")
    boundaries = array_prepend("separators", col("previous"))
    is_last_block = col("first") + block_tokens >= file_end
    unterminated = is_last_block & (element_at(boundaries, -1) + 1 < file_end)
    ends = when(unterminated, array_append("separators", file_end)).otherwise(
        col("separators")
    )
    spans = arrays_zip(
        F.slice(boundaries, 1, size(ends)).alias("after"), ends.alias("end")
    )
    docs = blocks.join(block_summaries, ["file", "first"]).select(
        "file", "file_tokens", "docs_before", posexplode(spans).alias("place", "span")
    )
    return docs.select(
        "file",
        (col("docs_before") + col("place")).alias("doc_index"),
        (col("span.after") + 1).alias("token_offset"),
        (col("span.end") - col("span.after") - 1).alias("n_tokens"),
        (col("span.end") < file_end).alias("terminated"),
    )


def _scan(
    spark: SparkSession, path: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return the separator offsets in each block.

    Without range-read support, Spark reads each file in full, which limits file size to 2 GB.
    """
    itemsize = np.dtype(token_format.dtype).itemsize
    files = spark.read.format("binaryFile").load(path)
    files = files.withColumn("file_tokens", expr(f"length div {itemsize}")).where(
        "file_tokens > 0"
    )
    is_seekable = col("path").rlike(_RANGE_READ_SCHEME_PATTERN)

    def find_separators(file: dict, offset: int, data: pa.Buffer) -> pa.RecordBatch:
        ids = np.frombuffer(
            data, token_format.dtype, min(block_tokens, file["file_tokens"] - offset)
        )
        separator_offsets = offset + np.flatnonzero(ids == token_format.separator)
        columns = [file["path"]], [offset], [file["file_tokens"]], [separator_offsets]
        return pa.record_batch(
            list(map(pa.array, columns)), ["file", "first", "file_tokens", "separators"]
        )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            with _open(block["path"]) as file:
                data = file.read_at(block_tokens * itemsize, block["first"] * itemsize)
            yield find_separators(block, block["first"], data)

    def scan_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                for offset in range(0, file["file_tokens"], block_tokens):
                    yield find_separators(
                        file, offset, content.as_buffer()[offset * itemsize :]
                    )

    offsets = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks = files.where(is_seekable).select(
        "path", "file_tokens", explode(offsets).alias("first")
    )
    num_tasks = max(
        math.ceil(blocks.count() / _BLOCKS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    whole_files = files.where(~is_seekable).select("path", "file_tokens", "content")
    range_results = blocks.repartition(num_tasks).mapInArrow(scan_ranges, _SCAN_SCHEMA)
    return range_results.union(whole_files.mapInArrow(scan_whole_files, _SCAN_SCHEMA))


def _open(path: str) -> pa.NativeFile:
    """Open a Hadoop path string, which is a URI without percent-encoding."""
    file_system, file_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return file_system.open_input_file(file_path)
