"""Baseline data from the last batch run, used to initialize the streaming jobs."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tillwise.operators.cleaning import CleanedInputs, Fences
from tillwise.runtime.concurrency import run_concurrently
from tillwise.sources.outputs import OutputFolder
from tillwise.streaming.state import with_order_key, write_sorted

_CUSTOMERS = "baseline/customers"
_ORDERS = "baseline/orders"

# Written last, so that it also marks the baseline as complete.
_FENCES = "baseline/fences.json"


@dataclass(frozen=True)
class Baseline:
    """Cleaned customers, deduplicated raw orders and the order log's outlier fences.

    Customers are sorted by ID and orders by order key. The baseline is persisted in the job's
    directory, so a restart skips cleaning the log and uses the same customers and fences even if
    the input tables have changed.
    """

    customers: DataFrame
    logged_orders: DataFrame
    fences: Fences

    @staticmethod
    def is_saved(folder: OutputFolder) -> bool:
        return folder.has(_FENCES)

    @staticmethod
    def save(folder: OutputFolder, inputs: CleanedInputs) -> None:
        orders = inputs.orders.parts.map(with_order_key)
        *_, fences = run_concurrently(
            folder.spark,
            lambda: write_sorted(
                folder, _CUSTOMERS, inputs.customers.clean, "customer_id"
            ),
            lambda: write_sorted(folder, _ORDERS, orders, "order_key"),
            lambda: inputs.orders.fences,
        )
        folder.write_text(_FENCES, json.dumps(asdict(fences)))

    @classmethod
    def load(cls, folder: OutputFolder) -> "Baseline":
        fences = Fences(**json.loads(folder.read_text(_FENCES)))
        return cls(folder.read_table(_CUSTOMERS), folder.read_table(_ORDERS), fences)
