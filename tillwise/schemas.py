"""Input table schemas. Non-nullable fields are required in CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMER = StructType(
    [
        StructField("customer_id", LongType(), False),
        StructField("signup_date", DateType(), False),
        StructField("region", StringType()),
        StructField("acquisition_channel", StringType()),
        StructField("age", DoubleType()),
        StructField("newsletter_opt_in", BooleanType(), False),
        StructField("loyalty_member", BooleanType(), False),
        StructField("support_tickets_12m", IntegerType()),
        StructField("avg_satisfaction_score", DoubleType()),
    ]
)

ORDER = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("order_date", DateType(), False),
        StructField("order_value", DoubleType()),
        StructField("product_category", StringType()),
        StructField("is_return", BooleanType(), False),
        StructField("channel", StringType()),
    ]
)

CUSTOMER_COLUMNS = tuple(CUSTOMER.names)
ORDER_COLUMNS = tuple(ORDER.names)

# The channels with the most orders, keyed by their column name in the feature table.
MAIN_CHANNELS = {
    "orders_via_mobile_app": "Mobile App",
    "orders_via_store": "Store",
    "orders_via_web": "Web",
}

_FEED_NO = StructField("feed_no", LongType(), False)

_CSV_LINES = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("line_text", StringType(), False),
    ]
)

TABLES = {
    "customer_master": StructType(
        [StructField("row_no", LongType(), False), *CUSTOMER]
    ),
    "transaction_log": ORDER,
    "customer_feed": StructType(
        [_FEED_NO, StructField("changed_at", TimestampType(), False), *CUSTOMER]
    ),
    "transaction_feed": StructType(
        [_FEED_NO, StructField("received_at", TimestampType(), False), *ORDER]
    ),
    "customer_csv": _CSV_LINES,
    "transaction_csv": _CSV_LINES,
    "segment_labels": StructType(
        [
            StructField("customer_id", LongType(), False),
            StructField("segment", IntegerType(), False),
            StructField("alt_segment", IntegerType()),
        ]
    ),
    "segment_actions": StructType(
        [
            StructField("segment_name", StringType(), False),
            StructField("action_text", StringType()),
        ]
    ),
}


def require_columns(
    df: DataFrame, required_columns: Sequence[str], source_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, so missing values have a single representation."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    return df.withColumns({name: nanvl(name, lit(None)) for name in double_columns})
