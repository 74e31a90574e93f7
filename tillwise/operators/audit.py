"""Audit log and detail reports of what cleaning removed or changed, and why."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    trunc,
    when,
)

from tillwise.functions.numeric import double, round_for_display, percentage
from tillwise.functions.text import is_blank, needs_normalisation, tidy_label
from tillwise.operators.cleaning import (
    CleanedInputs,
    CustomerBook,
    Fences,
    OrderBook,
    bucket_by_customer,
    clean_order_values,
)
from tillwise.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS

# Manually entered columns, where blank strings also count as missing.
_LABEL_COLUMNS = ("region", "channel")


def customer_log(raw_customers: DataFrame, book: CustomerBook) -> DataFrame:
    """Return log entries that reconcile the raw and final customer counts."""
    bucketed = bucket_by_customer(raw_customers)
    versions = bucketed.map(lambda part: part.groupBy(*CUSTOMER_COLUMNS).count()).whole
    counts = versions.agg(
        _sum_where("count").alias("raw"), count("*").alias("versions")
    )
    counts = counts.withColumns(
        {"ids": _row_count(book.records), "valid": _row_count(book.clean)}
    )
    return _to_log_entries(
        counts.selectExpr(
            "raw AS raw_customer_count",
            "raw - versions AS duplicate_customer_rows_removed",
            "versions - ids AS duplicate_customer_ids_collapsed",
            "ids - valid AS invalid_age_rows_removed",
            "valid AS final_customer_count",
        )
    )


def order_log(book: OrderBook, customers: DataFrame) -> DataFrame:
    """Return log entries that reconcile the raw and final order counts, plus the outlier fences."""
    outcomes = _aggregate_cleaning_outcomes(book, customers)
    return _to_log_entries(
        outcomes.agg(
            _sum_where("raw_rows").alias("raw_transaction_count"),
            _sum_where("duplicate_rows").alias("duplicate_transaction_rows_removed"),
            _sum_where("missing_value_rows").alias(
                "transaction_rows_dropped_missing_value"
            ),
            _sum_where("negative_rows").alias("negative_order_values_corrected"),
            double(book.fences.lower).alias("order_value_iqr_lower"),
            double(book.fences.upper).alias("order_value_iqr_upper"),
            _sum_where("extreme_rows").alias("extreme_order_value_outliers_flagged"),
            _sum_where("valued_rows", "is_orphan").alias("orphan_transactions_removed"),
            _sum_where("valued_rows", "NOT is_orphan").alias("final_transaction_count"),
        )
    )


def audit_customer_repairs(book: CustomerBook) -> DataFrame:
    """Return additional log entries counting normalised and imputed customer values."""
    return _to_log_entries(
        book.records.agg(
            count_if(needs_normalisation(col("region"))).alias("regions_normalised"),
            expr("count_if(age IS NULL) AS ages_imputed"),
            expr(
                "count_if(avg_satisfaction_score IS NULL) AS satisfaction_scores_imputed"
            ),
        )
    )


def audit_channel_repairs(book: OrderBook) -> DataFrame:
    """Return an additional log entry counting orders whose channel is normalised."""
    channel_counts = clean_order_values(book.distinct).groupBy("channel").count()
    flagged = channel_counts.withColumn(
        "is_untidy", needs_normalisation(col("channel"))
    )
    return _to_log_entries(
        flagged.agg(_sum_where("count", "is_untidy").alias("channels_normalised"))
    )


def build_cleaning_log(raw_customers: DataFrame, cleaned: CleanedInputs) -> DataFrame:
    """Return the reconciliation entries for both inputs, as ``entry_name`` and ``entry_value``."""
    return customer_log(raw_customers, cleaned.customers).unionByName(
        order_log(cleaned.orders, cleaned.customers.clean)
    )


def reconcile_spend(cleaned: CleanedInputs) -> DataFrame:
    """Reconcile raw and clean orders for each month, by row count and order value."""
    month = trunc("order_date", "month").alias("order_month")
    outcomes = _aggregate_cleaning_outcomes(
        cleaned.orders, cleaned.customers.clean, month
    )
    return outcomes.groupBy("order_month").agg(
        _sum_where("raw_rows").alias("raw_rows"),
        _sum_where("duplicate_rows").alias("duplicate_rows"),
        _sum_where("missing_value_rows").alias("missing_value_rows"),
        _sum_where("valued_rows", "is_orphan").alias("orphan_rows"),
        _sum_where("valued_rows", "NOT is_orphan").alias("clean_rows"),
        _sum_where("raw_value").alias("raw_value"),
        _sum_where("duplicate_value").alias("duplicate_value"),
        _sum_where("sign_correction").alias("sign_correction"),
        _sum_where("absolute_value", "is_orphan").alias("orphan_value"),
        _sum_where("excess_value", "NOT is_orphan").alias("capped_value"),
        _sum_where("kept_value", "NOT is_orphan").alias("clean_value"),
    )


def count_missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""

    def count_missing(name: str) -> Column:
        value = col(name)
        return count_if(
            is_blank(value) if name in _LABEL_COLUMNS else value.isNull()
        ).alias(name)

    missing_pct = percentage(col("missing_count"), col("row_count"))
    return (
        df.agg(count("*").alias("row_count"), *map(count_missing, df.columns))
        .unpivot("row_count", df.columns, "column_name", "missing_count")
        .where("missing_count > 0")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "missing_count",
            round_for_display(missing_pct, 2).alias("missing_pct"),
        )
    )


def count_missing_customer_values(records: DataFrame) -> DataFrame:
    return count_missing_values(records.select(*CUSTOMER_COLUMNS), "customer_master")


def count_missing_order_values(deduped_orders: DataFrame) -> DataFrame:
    return count_missing_values(
        deduped_orders.select(*ORDER_COLUMNS), "transaction_log"
    )


def find_duplicate_orders(deduped_orders: DataFrame) -> DataFrame:
    """Return orders logged more than once, with the value their duplicates would add."""
    duplicates = deduped_orders.where("copies > 1")
    return duplicates.withColumn("excess_value", expr("(copies - 1) * order_value"))


def find_conflicting_records(raw_customers: DataFrame) -> DataFrame:
    """Return customer ids with conflicting records, the row kept and the columns that differ."""

    def name_if_conflicting(name: str) -> Column:
        partly_null = f"count({name}) BETWEEN 1 AND count(*) - 1"
        return expr(f"if(min({name}) < max({name}) OR {partly_null}, '{name}', NULL)")

    attribute_cols = [name for name in CUSTOMER_COLUMNS if name != "customer_id"]
    versions = raw_customers.groupBy(*CUSTOMER_COLUMNS).agg(
        count("*").alias("copies"), F.min("row_no").alias("row_no")
    )
    per_customer = versions.groupBy("customer_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min("row_no").alias("kept_row_no"),
        concat_ws(",", *map(name_if_conflicting, attribute_cols)).alias(
            "differing_columns"
        ),
    )
    return per_customer.where("version_count > 1")


def spellings(df: DataFrame, column_name: str) -> DataFrame:
    """Return each distinct raw value of a label column with its normalised form and row count."""
    raw_labels = df.select(col(column_name).alias("raw_text")).where(
        "raw_text IS NOT NULL"
    )
    counts = raw_labels.groupBy("raw_text").agg(count("*").alias("row_count"))
    return counts.select(
        lit(column_name).alias("column_name"),
        "raw_text",
        tidy_label(col("raw_text")).alias("clean_text"),
        "row_count",
    )


def summarise_outliers(deduped_orders: DataFrame, fences: Fences) -> DataFrame:
    """Return one row with the fences, the upper outlier count and the amount removed by capping."""
    upper = double(fences.upper)
    outliers = clean_order_values(deduped_orders).where(col("order_value") > upper)
    return outliers.withColumn("excess", col("order_value") - upper).agg(
        lit(fences.value_count).cast("long").alias("value_count"),
        double(fences.q1).alias("q1"),
        double(fences.q3).alias("q3"),
        double(fences.lower).alias("lower_fence"),
        upper.alias("upper_fence"),
        count("*").alias("outlier_count"),
        _sum_where("excess").alias("capped_amount"),
    )


def find_orphan_accounts(deduped_orders: DataFrame, book: CustomerBook) -> DataFrame:
    """Return ids whose orders match no valid customer, with the drop reason and value lost."""
    accounts = (
        clean_order_values(deduped_orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("order_value").alias("lost_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    known_ids = book.records.select("customer_id", lit(True).alias("on_file"))
    reason = (
        when(col("customer_id").isNull(), "no_id")
        .when(col("on_file"), "invalid_age")
        .otherwise("unknown_customer")
    )
    # Avoid an anti join: Spark would push it down to the order log and broadcast all customer ids.
    valid_ids = book.clean.select("customer_id", lit(True).alias("is_valid"))
    orphans = accounts.join(valid_ids.hint("merge"), "customer_id", "left").where(
        "is_valid IS NULL"
    )
    return orphans.join(known_ids, "customer_id", "left").select(
        "customer_id", reason.alias("reason"), *accounts.columns[1:]
    )


def _aggregate_cleaning_outcomes(
    book: OrderBook, customers: DataFrame, *by: Column
) -> DataFrame:
    """Sum the rows and order value affected by each cleaning step per account, before any join.

    Non-hot accounts are aggregated and joined to the customers bucket by bucket.
    """
    upper_fence = double(book.fences.upper)
    aggs = (
        expr("sum(copies) AS raw_rows"),
        expr("sum(copies - 1) AS duplicate_rows"),
        expr("count_if(order_value IS NULL) AS missing_value_rows"),
        expr("count(order_value) AS valued_rows"),
        expr("count_if(order_value < 0) AS negative_rows"),
        expr("count_if(abs(order_value) > fence) AS extreme_rows"),
        expr("sum(copies * order_value) AS raw_value"),
        expr("sum((copies - 1) * order_value) AS duplicate_value"),
        expr("sum(abs(order_value) - order_value) AS sign_correction"),
        expr("sum(abs(order_value)) AS absolute_value"),
        expr("sum(greatest(abs(order_value) - fence, 0)) AS excess_value"),
        expr(
            "sum(if(abs(order_value) > fence, fence, abs(order_value))) AS kept_value"
        ),
    )
    accounts = book.bucketed_parts.map(
        lambda part: part.withColumn("fence", upper_fence)
        .groupBy("customer_id", *by)
        .agg(*aggs)
    )
    valid_ids = customers.select("customer_id", lit(False).alias("is_orphan"))
    return accounts.join(valid_ids, "left", "merge").fillna({"is_orphan": True})


def _sum_where(column_name: str, condition: str = "true") -> Column:
    return expr(f"coalesce(sum({column_name}) FILTER (WHERE {condition}), 0)")


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def _to_log_entries(metrics: DataFrame) -> DataFrame:
    doubles = metrics.select(*(col(name).cast("double") for name in metrics.columns))
    return doubles.unpivot([], metrics.columns, "entry_name", "entry_value")
