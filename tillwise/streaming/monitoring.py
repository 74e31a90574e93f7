"""Daily data quality metrics on the order feed, for early detection of upstream issues."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from tillwise.functions.text import needs_normalisation
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.stores import BatchTable
from tillwise.streaming.feeds import FeedJob


def daily_fault_counts(feed: DataFrame) -> DataFrame:
    """Count data quality issues per UTC received date, regardless of the session time zone.

    Rows are not deduplicated before counting.
    """
    utc_date = expr(
        "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))"
    )
    return (
        feed.withColumn("received_date", utc_date)
        .groupBy("received_date")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(order_value IS NULL) AS missing_value_rows"),
            expr("count_if(order_value < 0) AS negative_rows"),
            expr("count_if(customer_id IS NULL) AS missing_customer_rows"),
            count_if(needs_normalisation(col("channel"))).alias("untidy_channel_rows"),
            expr("count_if(order_date < received_date) AS late_rows"),
            expr("max(datediff(received_date, order_date)) AS max_delay_days"),
        )
    )


class QualityCounters(FeedJob):
    """Run :func:`daily_fault_counts` as a streaming aggregation with one state row per day."""

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.days = BatchTable(
            folder,
            "daily_counters",
            "received_date date, row_count long, missing_value_rows long, negative_rows long, "
            "missing_customer_rows long, untidy_channel_rows long, late_rows long, "
            "max_delay_days int",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return daily_fault_counts(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.days.latest(["received_date"])
