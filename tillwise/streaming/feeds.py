"""Streaming feed reader and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.schemas import TABLES, nan_as_null
from tillwise.sources.outputs import OutputFolder


def stream_feed(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return nan_as_null(reader.parquet(source_dir))


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory.

    A job that reuses an earlier job's directory resumes from its checkpoint.
    """

    def __init__(self, folder: OutputFolder):
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The same batch may be replayed after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's results from its tables, as of the latest batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before :meth:`process`."""
        return stream

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` if given, else with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", self.folder.claim("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
