"""Mitigate data skew by detecting hot keys, such as a walk-in account, and isolating their rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tillwise.runtime.small_tables import lookup, materialise
from tillwise.runtime.staging import input_bytes

# Lower and upper bounds on the default hot key threshold, in rows per key.
_MIN_HOT_KEY_ROWS = 10_000
_ALWAYS_HOT = 100_000

# Minimum partition count for the threshold, so a key with over 1/8 of the rows is hot even
# when there are fewer shuffle partitions.
_MIN_SHARES = 8

# Maximum number of hot keys to inline in a filter, which lets Parquet skip row groups.
_MAX_LISTED = 10

# Inputs above _SMALL_INPUT_BYTES are first counted by hash bucket, each about _GROUP_BYTES.
_SMALL_INPUT_BYTES = 32 << 20
_GROUP_BYTES = 16 << 10

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Values of the ``key`` column, possibly including null, with too many rows for one task.

    ``table_rows`` is the total row count of the source table.
    """

    key: str
    values: DataFrame | None = None
    table_rows: int = 0

    @classmethod
    def find(cls, df: DataFrame, key: str, threshold: int | None = None) -> "HotKeys":
        """Detect hot keys by row count; by default, those that would fill a shuffle partition.

        Keys too rare to be hot are summed into one row, so the same scan gives the total row count.
        Large tables are counted by hash bucket first, then by key only in buckets large enough to
        contain a hot key. This avoids holding or shuffling a count for every key.
        """
        candidates, table_rows = df, None
        if (num_bytes := input_bytes(df)) > _SMALL_INPUT_BYTES:
            bucket = pmod(xxhash64(key), lit(1 + num_bytes // _GROUP_BYTES)).alias(
                "key_group"
            )
            bucketed_keys = df.select(key, bucket)
            buckets = materialise(bucketed_keys.groupBy("key_group").count())
            table_rows = buckets.agg(F.sum("count")).first()[0] or 0
            hot_buckets = buckets.where(
                col("count") > _hot_key_threshold(df, table_rows, threshold)
            )
            candidates = bucketed_keys.join(
                lookup(hot_buckets), "key_group", "left_semi"
            )
        min_rows = (
            min(_MIN_HOT_KEY_ROWS, _ALWAYS_HOT) if threshold is None else threshold
        )
        key_counts = candidates.groupBy(col(key).alias("hot_key")).count()
        frequent = col("count") > min_rows
        group_cols = frequent.alias("frequent"), when(frequent, col("hot_key")).alias(
            "hot_key"
        )
        key_stats = materialise(
            key_counts.groupBy(*group_cols).agg(F.sum("count").alias("rows"))
        )
        if table_rows is None:
            table_rows = key_stats.agg(F.sum("rows")).first()[0] or 0
        is_hot = f"frequent AND rows > {_hot_key_threshold(df, table_rows, threshold)}"
        values = key_stats.where(is_hot).select("hot_key")
        return cls(key, None if values.isEmpty() else values, table_rows)

    def split(self, df: DataFrame) -> "Split":
        return Split(self, df) if self.values is None else Split(self, *self._split(df))

    def join(self, df: DataFrame, right_df: DataFrame, how: str = "inner") -> DataFrame:
        return self.split(df).join(right_df, how)

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        key = col(self.key)
        collected_keys = [row.hot_key for row in self.values.take(_MAX_LISTED + 1)]
        if len(collected_keys) <= _MAX_LISTED:
            is_hot = reduce(or_, map(key.eqNullSafe, collected_keys))
            return df.where(~is_hot), df.where(is_hot)
        values = lookup(self.values)
        is_hot = key.eqNullSafe(col("hot_key"))
        return df.join(values, is_hot, "anti"), df.join(values, is_hot, "semi")


@dataclass(frozen=True)
class Split:
    """A DataFrame split into ordinary-key rows and hot-key rows, if there are any."""

    keys: HotKeys
    ordinary: DataFrame
    hot: DataFrame | None = None

    @property
    def tables(self) -> list[DataFrame]:
        return [self.ordinary] if self.hot is None else [self.ordinary, self.hot]

    @property
    def whole(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.tables)

    def map(self, ordinary_fn: Step, hot_fn: Step | None = None) -> "Split":
        """Apply a transformation to each part; ``hot_fn`` defaults to ``ordinary_fn``."""
        transforms = ordinary_fn, hot_fn or ordinary_fn
        return Split(self.keys, *(fn(df) for fn, df in zip(transforms, self.tables)))

    def join(
        self, right_df: DataFrame, how: str = "inner", hint: str | None = None
    ) -> DataFrame:
        """Join to a table with one row per key without shuffling the hot-key rows.

        ``how`` must be a join type that handles left rows independently: inner, left, semi or anti.
        ``hint`` sets the join strategy for the ordinary keys.
        """
        return self.joined(right_df, how, hint).whole

    def joined(
        self, right_df: DataFrame, how: str = "inner", hint: str | None = None
    ) -> "Split":
        """Join as in :meth:`join`, but return the parts as a ``Split`` instead of their union."""
        key = self.keys.key
        return self.map(
            lambda ordinary: ordinary.join(
                right_df.hint(hint) if hint else right_df, key, how
            ),
            lambda hot: hot.join(lookup(self.keys.split(right_df).hot), key, how),
        )


def _hot_key_threshold(df: DataFrame, table_rows: int, threshold: int | None) -> int:
    """Return the row count above which a key is considered hot."""
    if threshold is not None:
        return threshold
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(table_rows // max(num_partitions, _MIN_SHARES), _MIN_HOT_KEY_ROWS),
        _ALWAYS_HOT,
    )
