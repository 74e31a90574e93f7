"""Stage intermediate DataFrames in the cluster's shared checkpoint directory.

A result that is read more than once is written as Parquet instead of being cached. The staged
data survives executor loss, later reads benefit from column pruning, and the planner has
accurate size statistics when it chooses a join strategy.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AUTO_BUCKETED_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_folders: ContextVar[list[str]] = ContextVar("job_folders")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    fs, hadoop_path = files.resolve_hadoop_path(
        spark, folder := tempfile.mkdtemp(prefix="tillwise-")
    )
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder under the shared root that is deleted when the application exits."""
    folder = f"{shared_root(spark)}/tillwise-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when a write ends instead of waiting for GC."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP, "true")


def force_bucketed_scan(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily force one scan task per bucket, even if no join or aggregation requires it."""
    return _temporary_conf(spark, _AUTO_BUCKETED_SCAN, "false")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in a scratch folder and return a DataFrame that reads it."""
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    with eager_shuffle_cleanup(spark):
        df.write.mode("append").parquet(folder)
    return _register_staged(spark.read.schema(df.schema).parquet(folder), folder)


def stage_bucketed(
    df: DataFrame, purpose: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Like :func:`stage`, but bucketed so joins and aggregations on ``bucket_key`` avoid a shuffle.

    ``df`` should come from ``repartition(num_buckets, bucket_key)``, so that each task writes one
    file. Bucketing requires a catalog table. The table is external, so it can be dropped
    immediately without deleting the data files.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    name = f"tillwise_{uuid.uuid4().hex}"
    writer = (
        df.write.format("parquet")
        .bucketBy(num_buckets, bucket_key)
        .sortBy(bucket_key)
        .option("path", folder)
    )
    with eager_shuffle_cleanup(spark):
        writer.saveAsTable(name)
    staged_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return _register_staged(staged_df, folder)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing the given DataFrames, ignoring any that were not staged."""
    for df in dfs:
        if (folder := _staged_folders.pop(df, None)) is not None:
            _remove_staged_folder(df.sparkSession, folder)


def tidy[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to delete its staged folders on return, except those its result reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        token = _job_folders.set(staged_folders := [])
        try:
            result_df = job(*args, **kwargs)
        finally:
            _job_folders.reset(token)
        source_names = _source_names(result_df)
        for folder in staged_folders:
            if folder.rpartition("/")[2] in source_names:
                _job_folders.get([]).append(folder)
            else:
                _remove_staged_folder(result_df.sparkSession, folder)
        return result_df

    return wrapper


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df`` without running a Spark job."""
    return sum(file_index.sizeInBytes() for file_index in _file_sources(df))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    if original_value != value:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value != value:
            spark.conf.set(name, original_value)


def _register_staged(staged_df: DataFrame, folder: str) -> DataFrame:
    _staged_folders[staged_df] = folder
    _job_folders.get([]).append(folder)
    return staged_df


def _remove_staged_folder(spark: SparkSession, staged_folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, staged_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _source_names(df: DataFrame) -> set[str]:
    """Return the base names of the root paths that ``df`` reads."""
    return {
        path.getName()
        for file_index in _file_sources(df)
        for path in _seq_to_list(file_index.rootPaths())
    }


def _file_sources(df: DataFrame) -> list:
    """Return the plan's file indexes, including those in subqueries, which ``inputFiles`` omits."""
    analyzed_plan = df._jdf.queryExecution().analyzed()
    return [
        leaf.relation().location()
        for plan in (analyzed_plan, *_seq_to_list(analyzed_plan.subqueriesAll()))
        for leaf in _seq_to_list(plan.collectLeaves())
        if leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ]


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
