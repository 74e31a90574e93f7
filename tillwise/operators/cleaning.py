"""Clean the raw customer export and the raw order log.

:func:`clean` is the entry point. The individual steps expect missing values to be null, never NaN,
as returned by the readers in :mod:`tillwise.sources`.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    struct,
)

from tillwise.functions.numeric import double
from tillwise.functions.text import tidy_label
from tillwise.operators.hot_keys import HotKeys, Split
from tillwise.operators.quantiles import exact_quantiles
from tillwise.runtime.concurrency import run_concurrently
from tillwise.runtime.staging import release, stage, stage_bucketed
from tillwise.schemas import (
    CUSTOMER_COLUMNS,
    MAIN_CHANNELS,
    ORDER_COLUMNS,
    nan_as_null,
    require_columns,
)

# Outlier fences are three IQRs beyond the quartiles, so large but plausible orders are not capped.
FENCE_IQR_MULTIPLIER = 3

# Orders per bucket: the target for a large log and the minimum for a small one.
# A task holds its bucket in memory, at about 500 bytes per order.
_BUCKET_ROWS = 1_000_000
_SMALLEST_BUCKET_ROWS = 5_000
_MAX_BUCKETS = 100_000

# Median-imputed columns, mapped to their missing-value flags.
_IMPUTATION_FLAGS = {
    "age": "age_missing_flag",
    "avg_satisfaction_score": "satisfaction_missing_flag",
}


def deduplicate_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the first record for each customer in the export, without cleaning it.

    Duplicate ids are rare, so records are bucketed first instead of being sorted per file.
    """
    require_columns(raw_customers, ("row_no", *CUSTOMER_COLUMNS), "the customer export")
    attributes = struct(*(name for name in CUSTOMER_COLUMNS if name != "customer_id"))
    record = min_by(attributes, "row_no").alias("record")
    deduped = bucket_by_customer(raw_customers).map(
        lambda part: part.groupBy("customer_id").agg(record)
    )
    return deduped.whole.select("customer_id", "record.*")


def clean_customer_records(records: DataFrame) -> DataFrame:
    """Normalise regions, impute missing age and satisfaction, then drop records with invalid ages.

    ``records`` has one row per customer. Records with invalid ages are included in both medians.
    """
    quantiles = exact_quantiles(records, list(_IMPUTATION_FLAGS), {"median": 0.5})
    medians = {row.measure: row.value for row in quantiles.collect()}
    cleaned_cols = {"region": tidy_label(col("region"))}
    for name, flag in _IMPUTATION_FLAGS.items():
        cleaned_cols[flag] = col(name).isNull().cast("int")
        cleaned_cols[name] = coalesce(name, double(medians.get(name)))
    return records.select(*CUSTOMER_COLUMNS).withColumns(cleaned_cols).where("age > 0")


def distinct_orders(raw_orders: DataFrame, *tallies: Column) -> DataFrame:
    """Deduplicate raw orders, adding a ``copies`` count and any extra aggregates in ``tallies``.

    Orders have no id, so rows are duplicates only if all six raw columns match.
    """
    require_columns(raw_orders, ORDER_COLUMNS, "the order log")
    return raw_orders.groupBy(*ORDER_COLUMNS).agg(count("*").alias("copies"), *tallies)


def deduplicate_order_log(raw_orders: DataFrame) -> DataFrame:
    """Apply :func:`distinct_orders` to a full log, for callers that read the result only once.

    Duplicates are rare, so map-side aggregation would only fill memory and spill. Non-hot
    accounts are first repartitioned into buckets of bounded size, as in :class:`OrderBook`.
    """
    require_columns(raw_orders, ORDER_COLUMNS, "the order log")
    return bucket_by_customer(raw_orders).map(distinct_orders).whole


def clean_order_values(orders: DataFrame) -> DataFrame:
    """Drop orders with a null value, as revenue must not be imputed, and correct sign errors."""
    return orders.where("order_value IS NOT NULL").withColumn(
        "order_value", F.abs("order_value")
    )


@dataclass(frozen=True)
class Fences:
    """Order value quartiles and IQR outlier fences, which are None if there are no values."""

    value_count: int = 0
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, value_count: int, q1: float, q3: float) -> "Fences":
        margin = FENCE_IQR_MULTIPLIER * (q3 - q1)
        return cls(
            value_count, q1, q3, round(max(0.0, q1 - margin), 6), round(q3 + margin, 6)
        )


def compute_exact_fences(orders: DataFrame) -> Fences:
    """Compute fences from the exact quartiles of deduplicated orders, including orphan orders."""
    quartiles = exact_quantiles(
        clean_order_values(orders), ["order_value"], {"q1": 0.25, "q3": 0.75}
    )
    stats = {row.statistic: row for row in quartiles.collect()}
    if not stats:
        return Fences()
    return Fences.around(stats["q1"].value_count, stats["q1"].value, stats["q3"].value)


def repair_orders(orders: DataFrame, fences: Fences) -> DataFrame:
    """Orders with a value, with tidy channels and ``order_value_capped`` at the upper fence."""
    return clean_order_values(orders.select(*ORDER_COLUMNS)).withColumns(
        {
            "channel": tidy_label(col("channel"), usual=list(MAIN_CHANNELS.values())),
            "order_value_capped": least("order_value", double(fences.upper)),
        }
    )


@dataclass(frozen=True)
class OrderBook:
    """Deduplicated orders, split into hot (skewed) and non-hot accounts."""

    parts: Split
    is_bucketed: bool = True

    @classmethod
    def from_log(cls, raw_orders: DataFrame, *tallies: Column) -> "OrderBook":
        """Deduplicate the log in a shuffle that also partitions it for per-customer processing.

        Non-hot accounts are staged in buckets by customer, so later per-customer joins and
        aggregations do not shuffle them again. Hot accounts, which cover any heavily duplicated
        order, are aggregated map-side and then partitioned by all order columns.
        """
        spark = raw_orders.sparkSession
        hot_accounts = HotKeys.find(raw_orders, "customer_id")
        raw = hot_accounts.split(raw_orders)
        num_buckets = bucket_count(raw)

        def stage_non_hot() -> DataFrame:
            deduped = distinct_orders(
                raw.ordinary.repartition(num_buckets, "customer_id"), *tallies
            )
            return stage_bucketed(deduped, "orders", "customer_id", num_buckets)

        def stage_hot() -> DataFrame | None:
            if raw.hot is None:
                return None
            return stage(distinct_orders(raw.hot, *tallies), "hot-orders")

        return cls(
            Split(hot_accounts, *run_concurrently(spark, stage_non_hot, stage_hot))
        )

    @classmethod
    def before_and_after(
        cls, log: DataFrame, feed: DataFrame
    ) -> tuple["OrderBook", "OrderBook"]:
        """Return the orders before and after merging a feed, using one shuffle and staged copy.

        Each result has its own fences. Releasing the second frees the staged copy they share.
        """
        existing, incoming = (
            df.select(*ORDER_COLUMNS, lit(is_logged).alias("is_logged"))
            for df, is_logged in ((log, True), (feed, False))
        )
        after = cls.from_log(
            existing.unionByName(incoming), count_if("is_logged").alias("logged")
        )
        before = after.parts.map(
            lambda part: part.where("logged > 0").selectExpr(
                *ORDER_COLUMNS, "logged AS copies"
            )
        )
        return cls(before), after

    @classmethod
    def from_distinct(cls, orders: DataFrame) -> "OrderBook":
        """Wrap stored orders that are already deduplicated.

        Per-customer operations bucket them first. Each customer's orders are spread across
        files, so per-file partial aggregates would be larger than the orders themselves.
        """
        return cls(HotKeys.find(orders, "customer_id").split(orders), is_bucketed=False)

    @property
    def hot_accounts(self) -> HotKeys:
        return self.parts.keys

    @property
    def bucketed_parts(self) -> Split:
        """The split with non-hot accounts bucketed for per-customer processing."""
        return self.parts if self.is_bucketed else _repartition_by_customer(self.parts)

    @cached_property
    def distinct(self) -> DataFrame:
        return self.parts.whole

    @cached_property
    def fences(self) -> Fences:
        return compute_exact_fences(self.distinct)

    @cached_property
    def repaired_parts(self) -> Split:
        """Repaired orders with a non-null customer id, including unknown ids.

        Per-customer jobs start here and drop orphans after aggregating, which avoids joining
        the full log.
        """
        return self._repaired(self.fences)

    @property
    def repaired(self) -> DataFrame:
        return self.repaired_parts.whole

    @property
    def uncapped_parts(self) -> Split:
        """:attr:`repaired_parts` without capping, so count-only jobs skip computing the fences."""
        return self._repaired(Fences())

    def placed_by(self, customers: DataFrame) -> DataFrame:
        """Return the repaired orders that match ``customers``, dropping orphans."""
        # Force a sort-merge join: ids compress so well that Spark would broadcast millions of them.
        return self.repaired_parts.join(
            customers.select("customer_id"), "left_semi", "merge"
        )

    def release(self) -> None:
        release(*self.parts.tables)

    def _repaired(self, fences: Fences) -> Split:
        return self.bucketed_parts.map(
            lambda part: repair_orders(part, fences).where("customer_id IS NOT NULL")
        )


@dataclass(frozen=True)
class CustomerBook:
    """One record per customer, in both raw and cleaned form."""

    records: DataFrame
    clean: DataFrame

    @classmethod
    def from_export(cls, raw_customers: DataFrame) -> "CustomerBook":
        return cls.from_records(deduplicate_customers(raw_customers))

    @classmethod
    def from_records(cls, records: DataFrame) -> "CustomerBook":
        staged = stage(records.select(*CUSTOMER_COLUMNS), "customers")
        return cls(staged, clean_customer_records(staged))


@dataclass(frozen=True)
class CleanedInputs:
    """Customers and orders after cleaning."""

    customers: CustomerBook
    orders: OrderBook

    def clean_orders(self) -> DataFrame:
        return self.orders.placed_by(self.customers.clean)

    def release(self) -> None:
        """Release the staged data. Call only after all derived outputs have been written."""
        release(self.customers.records)
        self.orders.release()


def clean(raw_customers: DataFrame, raw_orders: DataFrame) -> CleanedInputs:
    """Validate and clean a customer export and an order log."""
    customers, orders = run_concurrently(
        raw_customers.sparkSession,
        lambda: CustomerBook.from_export(nan_as_null(raw_customers)),
        lambda: OrderBook.from_log(nan_as_null(raw_orders)),
    )
    return CleanedInputs(customers, orders)


def bucket_by_customer(df: DataFrame) -> Split:
    """Split off hot accounts and repartition the rest by customer into buckets of bounded size."""
    return _repartition_by_customer(HotKeys.find(df, "customer_id").split(df))


def bucket_count(orders: Split) -> int:
    """Return the number of buckets needed to bound bucket size and use the available cores."""
    row_count = orders.keys.table_rows
    sc = orders.ordinary.sparkSession.sparkContext
    parallelism = min(sc.defaultParallelism, 1 + row_count // _SMALLEST_BUCKET_ROWS)
    return min(max(parallelism, math.ceil(row_count / _BUCKET_ROWS)), _MAX_BUCKETS)


def _repartition_by_customer(orders: Split) -> Split:
    num_buckets = bucket_count(orders)
    return replace(
        orders, ordinary=orders.ordinary.repartition(num_buckets, "customer_id")
    )
