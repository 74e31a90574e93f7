"""Data cleaning jobs and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audit
from tillwise.operators.cleaning import (
    CustomerBook,
    clean,
    deduplicate_order_log,
    compute_exact_fences,
    deduplicate_customers,
)
from tillwise.plans.inputs import load_cleaned_inputs, read_raw
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.small_tables import materialise
from tillwise.runtime.staging import release, stage, tidy
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import read_table


@tidy
def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one valid, normalised and imputed record per customer, plus per-step audit counts."""
    output = OutputFolder.at(spark, output_dir)
    raw = read_table(spark, data_dir, "customer_master")
    customer_data = CustomerBook.from_export(raw)
    log = audit.customer_log(raw, customer_data).union(
        audit.audit_customer_repairs(customer_data)
    )
    customers, _ = run_concurrently(
        spark,
        lambda: output.write_table("clean_customers", customer_data.clean),
        lambda: output.write_table("customer_log", log),
    )
    release(customer_data.records)
    return customers


@tidy
def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders free of duplicates, nulls, sign errors and orphans, plus per-step counts."""
    output = OutputFolder.at(spark, output_dir)
    inputs = load_cleaned_inputs(spark, data_dir)
    log = audit.order_log(inputs.orders, inputs.customers.clean)
    log = log.union(audit.audit_channel_repairs(inputs.orders))
    orders, _ = run_concurrently(
        spark,
        lambda: output.write_table("clean_transactions", inputs.clean_orders()),
        lambda: output.write_table("order_log", log),
    )
    inputs.release()
    return orders


@tidy
def cleaning_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both cleaned inputs, missing-value counts and the audit log, and return the log."""
    output = OutputFolder.at(spark, output_dir)
    raw_customers, raw_orders = read_raw(spark, data_dir)
    inputs = clean(raw_customers, raw_orders)
    missing_counts = _count_missing_values(
        inputs.customers.records, inputs.orders.distinct
    )
    log, *_ = run_concurrently(
        spark,
        lambda: output.write_table(
            "cleaning_log", audit.build_cleaning_log(raw_customers, inputs)
        ),
        lambda: output.write_table("missing_values", missing_counts),
        lambda: output.write_table("clean_customers", inputs.customers.clean),
        lambda: output.write_table("clean_transactions", inputs.clean_orders()),
    )
    inputs.release()
    return log


@tidy
def preview_customers(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first records of the raw customer export, in file order."""
    return read_table(spark, data_dir, "customer_master").orderBy("row_no").limit(rows)


@tidy
def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate orders and how much they would inflate the totals."""
    return audit.find_duplicate_orders(
        deduplicate_order_log(read_table(spark, data_dir, "transaction_log"))
    )


@tidy
def conflicting_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer ids with conflicting records and the fields that differ."""
    return audit.find_conflicting_records(
        read_table(spark, data_dir, "customer_master")
    )


@tidy
def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per input column, after deduplication and before imputation."""
    return _count_missing_values(
        deduplicate_customers(read_table(spark, data_dir, "customer_master")),
        deduplicate_order_log(read_table(spark, data_dir, "transaction_log")),
    )


@tidy
def text_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw spelling of region and channel with its normalised value and frequency."""
    regions = audit.spellings(read_table(spark, data_dir, "customer_master"), "region")
    channels = audit.spellings(
        read_table(spark, data_dir, "transaction_log"), "channel"
    )
    return regions.unionByName(channels)


@tidy
def order_value_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact outlier fences for order value and the effect of capping at the upper fence."""
    deduplicated = deduplicate_order_log(read_table(spark, data_dir, "transaction_log"))
    orders = stage(deduplicated.select("order_value"), "values")
    report = materialise(audit.summarise_outliers(orders, compute_exact_fences(orders)))
    release(orders)
    return report


@tidy
def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer ids whose orders match no valid customer, with the cause and value lost."""
    return audit.find_orphan_accounts(
        deduplicate_order_log(read_table(spark, data_dir, "transaction_log")),
        CustomerBook.from_export(read_table(spark, data_dir, "customer_master")),
    )


@tidy
def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and cleaned row counts and spend by month and cleaning step."""
    return audit.reconcile_spend(load_cleaned_inputs(spark, data_dir))


def _count_missing_values(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return audit.count_missing_customer_values(customers).unionByName(
        audit.count_missing_order_values(orders)
    )
