"""Parquet tables persisted across runs, laid out so that a failed write cannot corrupt them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tillwise.operators import merging
from tillwise.operators.cleaning import deduplicate_order_log, deduplicate_customers
from tillwise.runtime import files
from tillwise.runtime.staging import release, stage
from tillwise.schemas import ORDER, ORDER_COLUMNS
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import read_table

_CHANGES_ONLY = "changes"
_MAX_CHANGE_VERSIONS = 8


@dataclass(frozen=True)
class VersionedTable:
    """A table keyed by customer, where each update is written as a new version.

    Readers only see committed versions, so a merge can read the table while writing to it and can
    be retried after a crash. Old versions are retained until the table's owner deletes them.
    """

    folder: OutputFolder
    name: str

    def versions(self) -> list[int]:
        entries = files.list_names(self.folder.spark, self.folder.path(self.name))
        all_versions = (
            int(name.partition("=")[2])
            for name in entries
            if name.startswith("version=")
        )
        return sorted(v for v in all_versions if self.folder.has_table(self._part(v)))

    def note(self, version: int) -> str:
        """Return the note passed to :meth:`commit` for a version, or an empty string."""
        return (
            self.folder.read_text(name)
            if self.folder.has(name := self._note(version))
            else ""
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        base_version, *delta_versions = self._chain(version)
        base_df = self.folder.read_table(self._part(base_version))
        if not delta_versions:
            return base_df
        delta_dfs = (
            self.folder.read_table(self._part(v)).withColumn("version", lit(v))
            for v in delta_versions
        )
        latest_record = max_by(struct(*base_df.columns), "version").alias("record")
        changes = reduce(DataFrame.unionByName, delta_dfs)
        latest_changes = (
            changes.groupBy("customer_id").agg(latest_record).select("record.*")
        )
        return base_df.join(latest_changes, "customer_id", "left_anti").unionByName(
            latest_changes
        )

    def commit(self, df: DataFrame, note: str = "") -> DataFrame:
        version = max(self.versions(), default=0) + 1
        self.folder.write_text(self._note(version), note)
        return self.folder.write_table(self._part(version), df)

    def commit_changes(self, changes: DataFrame) -> None:
        """Commit upserted rows as a delta, periodically compacting deltas into a full version."""
        self.commit(changes, _CHANGES_ONLY)
        if len(self._chain()) > _MAX_CHANGE_VERSIONS:
            self.commit(self.read())

    def _chain(self, version: int | None = None) -> list[int]:
        """Return the latest full version and its subsequent deltas, as of ``version``."""
        chain = []
        for candidate_version in reversed(self.versions()):
            if version is None or candidate_version <= version:
                chain.insert(0, candidate_version)
                if self.note(candidate_version) != _CHANGES_ONLY:
                    return chain
        raise FileNotFoundError(
            f"{self.folder.path(self.name)} has no complete version"
        )

    def _part(self, version: int) -> str:
        return f"{self.name}/version={version}"

    def _note(self, version: int) -> str:
        return f"{self.name}/_note_{version}"


@dataclass(frozen=True)
class OrderHistory:
    """Deduplicated raw orders, partitioned by month so a load scans only the months it affects."""

    folder: OutputFolder
    name: str = "order_history"

    def read(self) -> DataFrame:
        """Return a snapshot of the current history that is unaffected by later loads."""
        files.make_folder(self.folder.spark, self.folder.claim(self.name))
        schema = StructType([*ORDER, StructField("order_month", DateType())])
        return self.folder.read_table(self.name, schema)

    def add(self, orders: DataFrame) -> None:
        """Append orders that are not already stored. Safe to retry after a partial load."""
        existing_orders = self.read()
        is_initial_load = not existing_orders.inputFiles()
        new_orders = (
            deduplicate_order_log(orders)
            if is_initial_load
            else merging.find_new_orders(orders, existing_orders)
        )
        writer = (
            merging.with_order_month(new_orders)
            .write.mode("append")
            .partitionBy("order_month")
        )
        writer.parquet(self.folder.claim(self.name))


class Stores:
    """The customer, order and label tables that persist between refreshes.

    The ``start_*`` methods initialize a store from the input directory unless it is already loaded.
    """

    def __init__(self, folder: OutputFolder):
        self.folder = folder
        self.customers = VersionedTable(folder, "customers")
        self.orders = OrderHistory(folder)
        self.labels = VersionedTable(folder, "segment_labels")
        self._log_marker = f"{self.orders.name}/_LOG_LOADED"

    def has_inputs(self) -> bool:
        """Return whether stored data supersedes the customer export or the order log."""
        return bool(self.customers.versions()) or self.folder.has(self._log_marker)

    def known_customers(self, data_dir: str) -> DataFrame:
        """Return the stored customers, falling back to the deduplicated customer export."""
        if self.customers.versions():
            return self.customers.read()
        exported_customers = deduplicate_customers(
            read_table(self.folder.spark, data_dir, "customer_master")
        )
        return merging.to_initial_customer_table(exported_customers)

    def known_orders(self, data_dir: str) -> DataFrame:
        """Return the stored orders, falling back to the order log."""
        if self.folder.has(self._log_marker):
            return self.orders.read().select(*ORDER_COLUMNS)
        return read_table(self.folder.spark, data_dir, "transaction_log")

    def start_customers(self, data_dir: str) -> None:
        if not self.customers.versions():
            self.customers.commit(self.known_customers(data_dir))

    def start_orders(self, data_dir: str) -> None:
        if not self.folder.has(self._log_marker):
            self.orders.add(self.known_orders(data_dir))
            self.folder.write_text(self._log_marker, "")

    def start_labels(self, data_dir: str) -> None:
        if not self.labels.versions():
            self.labels.commit(
                read_table(self.folder.spark, data_dir, "segment_labels")
            )

    def merge_customers(self, feed: DataFrame) -> None:
        """Upsert feed rows newer than the stored records; skip the commit if there are none."""
        changes = stage(
            merging.get_latest_changes(self.customers.read(), feed), "changes"
        )
        if not changes.isEmpty():
            self.customers.commit_changes(changes)
        release(changes)

    def merge_scores(self, scores: DataFrame, snapshot_date: date) -> DataFrame:
        """Merge a snapshot's scores into the stored labels and return a label change report.

        Versions are tagged with their snapshot date. The report compares against the last version
        before that date, so rerunning the merge gives the same report. Once a later date has been
        merged, the labels for earlier dates are immutable.
        """
        notes = {
            version: self.labels.note(version) for version in self.labels.versions()
        }
        target_date = snapshot_date.isoformat()
        latest_date = notes[max(notes)]
        old_labels = self.labels.read(
            max(version for version, note in notes.items() if note < target_date)
        )
        target_versions = [
            version for version, note in notes.items() if note == target_date
        ]
        if latest_date > target_date and not target_versions:
            raise ValueError(
                f"the labels are those of {latest_date} and cannot go back to {target_date}"
            )
        new_labels = self.labels.read(target_versions[-1]) if target_versions else None
        if (
            new_labels is None
            or latest_date == target_date
            and not merging.labels_unchanged(new_labels, scores)
        ):
            new_labels = self.labels.commit(
                merging.merge_labels(old_labels, scores), target_date
            )
        return merging.label_changes(old_labels, new_labels)


class BatchTable:
    """A streaming sink table with one partition per micro-batch. Batches never read from it.

    A batch replayed after a crash overwrites its own partition, giving exactly-once output.
    """

    def __init__(self, folder: OutputFolder, name: str, schema: StructType | str):
        self.folder = folder
        self.name = name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        files.make_folder(folder.spark, folder.claim(name))

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        return self.folder.write_table(
            self._part(batch_id), df.select(*self.schema.names)
        )

    def has_batch(self, batch_id: int) -> bool:
        return self.folder.has_table(self._part(batch_id))

    def read(self) -> DataFrame:
        """Return the rows from all batches (append semantics)."""
        return self._batches().drop("batch_id")

    def latest(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the most recently written row for each key (upsert semantics)."""
        latest_record = max_by(struct(*self.schema.names), "batch_id").alias("record")
        return (
            self._batches().groupBy(*key_columns).agg(latest_record).select("record.*")
        )

    def _batches(self) -> DataFrame:
        partitioned_schema = StructType(
            [*self.schema, StructField("batch_id", LongType())]
        )
        return self.folder.read_table(self.name, partitioned_schema)

    def _part(self, batch_id: int) -> str:
        return f"{self.name}/batch_id={batch_id}"
