"""Read and write results in a job's output directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.runtime import files
from tillwise.runtime.staging import scratch_folder

# RFC 4180 quoting with whitespace preserved. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads "" as null by default, so set nullValue to a Unicode noncharacter.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\uffff",
}

# Holds an ownership marker (an empty directory) for each top-level entry the library manages.
_CLAIMS = "_tillwise"

# Written to a table's directory after its data, to mark the write as complete.
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under one root directory.

    Rewriting an output overwrites it. Other entries in the root are never modified: writing to an
    existing path that the library does not own raises an error. Every table writer returns a
    DataFrame that reads the written files, so downstream steps avoid recomputing it.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "OutputFolder":
        """Use ``root`` if given, otherwise a temporary directory deleted on application exit."""
        return cls(spark, root.rstrip("/") if root else scratch_folder(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def claim(self, name: str) -> str:
        """Reserve ``name`` and return its path; raise if it exists without an ownership marker."""
        root_entry = name.partition("/")[0]
        if self.has(root_entry) and not self.has(f"{_CLAIMS}/{root_entry}"):
            raise FileExistsError(
                f"{self.path(root_entry)} exists and is not an earlier result"
            )
        files.make_folder(self.spark, self.path(f"{_CLAIMS}/{root_entry}"))
        return self.path(name)

    def write_table(
        self, name: str, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        df.write.mode("overwrite").options(**options or {}).parquet(self.claim(name))
        files.write_text(self.spark, self.path(f"{name}/{_COMPLETE_MARKER}"), "")
        return self.read_table(name, df.schema)

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write_snapshot(
        self, name: str, snapshot_date: date, df: DataFrame
    ) -> DataFrame:
        """Overwrite a single ``snapshot_date`` partition of a table."""
        return self.write_table(_snapshot_path(name, snapshot_date), df)

    def read_snapshot(self, name: str, snapshot_date: date) -> DataFrame:
        return self.read_table(_snapshot_path(name, snapshot_date))

    def write_snapshots(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the ``snapshot_date`` partitions present in ``df``; return the full table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("snapshot_date").parquet(self.claim(name))
        return self.read_table(name, df.schema).select(*df.columns)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write the directory ``<name>.csv`` in parallel, with a header in each part file."""
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
            self.claim(f"{name}.csv")
        )
        return self.read_csv(name, df.schema)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**_CSV_READ_OPTIONS)
        return reader.csv(self.path(f"{name}.csv"))

    def write_text(self, name: str, text: str) -> None:
        files.write_text(self.spark, self.claim(name), text)

    def read_text(self, name: str) -> str:
        return files.read_text(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def has_table(self, name: str) -> bool:
        """Return whether ``name`` has the completion marker written by :meth:`write_table`."""
        return self.has(f"{name}/{_COMPLETE_MARKER}")

    def has_snapshot(self, name: str, snapshot_date: date) -> bool:
        return self.has_table(_snapshot_path(name, snapshot_date))


def _snapshot_path(name: str, snapshot_date: date) -> str:
    return f"{name}/snapshot_date={snapshot_date.isoformat()}"
