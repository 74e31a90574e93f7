"""Streaming ingestion of order CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.runtime.concurrency import run_concurrently
from tillwise.schemas import ORDER
from tillwise.sources.csv_exports import parse_lines
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.stores import BatchTable
from tillwise.streaming.feeds import FeedJob


class OrderFileIngest(FeedJob):
    """Append valid records from ``stream_lines`` to a table and quarantine invalid ones."""

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.orders = BatchTable(
            folder,
            "raw_transactions",
            StructType([StructField("file_name", StringType()), *ORDER]),
        )
        self.quarantine = BatchTable(
            folder,
            "quarantine",
            "file_name string, reason string, column_name string, line_text string",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch_df, ORDER)
        run_concurrently(
            self.folder.spark,
            lambda: self.orders.write(batch_id, parsed.accepted),
            lambda: self.quarantine.write(batch_id, parsed.rejected),
        )
        parsed.release()

    def result(self) -> DataFrame:
        """Return ingestion statistics for each file that contained at least one record."""
        accepted = self.orders.read().withColumn("is_accepted", lit(True))
        rejected = self.quarantine.read().select(
            "file_name", lit(False).alias("is_accepted")
        )
        return (
            accepted.unionByName(rejected, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                expr("count_if(is_accepted) AS accepted_rows"),
                expr("count_if(NOT is_accepted) AS rejected_rows"),
                expr("zeroifnull(sum(order_value)) AS order_value_sum"),
                expr("min(order_date) AS first_order_date"),
                expr("max(order_date) AS last_order_date"),
            )
        )
