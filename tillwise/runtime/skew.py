"""Salted join for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per ``join_key``, salting by a hash of ``salt_by``.

    Each lookup row is replicated only for the salts its key uses: once for a rare key, and at
    most once per shuffle partition for a hot key. Adaptive query execution cannot split the
    skewed partitions by itself when ``lookup_df`` is an aggregate.
    """
    salt_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("spread_salt", pmod(xxhash64(salt_by), lit(salt_count)))
    salted_lookup = (
        salted.select(join_key, "spread_salt").distinct().join(lookup_df, join_key)
    )
    return salted.join(salted_lookup, [join_key, "spread_salt"], how).drop(
        "spread_salt"
    )
