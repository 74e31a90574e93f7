"""Data dictionary for the feature table: column order and descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.numeric import quoted
from tillwise.runtime.small_tables import local_table

FEATURE_DESCRIPTIONS = {
    "customer_id": "Account number; the table has one row for each",
    "signup_date": "Day on which the account was opened",
    "region": "Home region in title case, or Unknown",
    "acquisition_channel": "Marketing source that brought the customer in, as exported",
    "age": "Years of age; a gap takes the median of all customers",
    "newsletter_opt_in": "True for customers who take the newsletter",
    "loyalty_member": "True for members of the loyalty scheme",
    "support_tickets_12m": "Support tickets opened over the past year",
    "avg_satisfaction_score": "Satisfaction from 1 to 5; a gap takes the median of all customers",
    "age_missing_flag": "1 where the export gave no age, else 0",
    "satisfaction_missing_flag": "1 where the export gave no satisfaction score, else 0",
    "recency_days": "Days from the latest order, or from signup without one, to the snapshot",
    "frequency": "Clean orders on record, returns included",
    "monetary_total": "Sum of capped order values in pounds; returns are not subtracted",
    "avg_order_value": "Mean of the capped order values",
    "median_order_value": "Exact median of the capped order values",
    "order_value_std": "Sample standard deviation of the capped order values; 0 below two orders",
    "active_span_days": "Days from the earliest to the latest order",
    "distinct_categories_purchased": "How many different product categories were ordered",
    "return_rate": "Share of the orders that came back, from 0 to 1",
    "favourite_category": "Category ordered most often, ties to the first by code point, or None",
    "orders_via_mobile_app": "Orders placed in the mobile app",
    "orders_via_store": "Orders placed in a store",
    "orders_via_web": "Orders placed on the web site",
    "never_purchased_flag": "1 for customers without a clean order, else 0",
    "tenure_days": "Days from signup to the snapshot",
    "tenure_months": "Tenure in months of 30.44 days, to one decimal",
    "orders_per_tenure_month": "Orders per month of tenure, counting at least one month",
    "spend_per_tenure_month": "Pounds spent per month of tenure, counting at least one month",
    "engagement_score": "One point each for the newsletter and the loyalty scheme",
    "support_tickets_per_order": "Support tickets per order, counting at least one order",
}

FEATURE_COLUMNS = tuple(FEATURE_DESCRIPTIONS)


def with_descriptions(features: DataFrame) -> DataFrame:
    """Attach each description as a column comment, which Parquet stores with the table."""
    return features.select(
        *(
            col(name).alias(name, metadata={"comment": FEATURE_DESCRIPTIONS[name]})
            for name in features.columns
        )
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, null count and stored comment."""
    null_counts = df.selectExpr(
        *(f"count_if({quoted(name)} IS NULL)" for name in df.columns)
    )
    field_null_counts = zip(df.schema, null_counts.first(), strict=True)
    entries = [
        (
            field.name,
            position,
            field.dataType.simpleString(),
            count,
            field.metadata.get("comment"),
        )
        for position, (field, count) in enumerate(field_null_counts, start=1)
    ]
    return local_table(
        df.sparkSession,
        entries,
        "column_name string, column_position int, data_type string, null_count long, "
        "description string",
    )
