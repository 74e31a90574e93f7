"""Bloom filter that drops non-matching rows before a join shuffles them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# One byte per key gives a false positive rate of about 3%, rising once _MAX_SLOTS is reached.
_WORDS = [f"sieve_word_{index}" for index in range(4)]
_KEYS_PER_SLOT = 32
_MAX_SLOTS = 1 << 20


def sift(table: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the rows of ``table`` that match ``keys`` on its columns, plus false positives.

    Matching is null-safe. The keys are aggregated into a blocked Bloom filter of bounded size,
    where each key sets one bit in every word of its slot. Only the filter is broadcast, and the
    table is scanned without a shuffle.
    """
    if table.select(*keys.columns).dtypes != keys.dtypes:
        # Skip filtering: equal values of different types have different hashes.
        return table
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    slot = f"pmod({hash_expr}, {min(1 + key_count // _KEYS_PER_SLOT, _MAX_SLOTS)})"
    masks = {
        word: f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, {58 - 6 * index}) & 63))"
        for index, word in enumerate(_WORDS)
    }
    bloom_filter = keys.groupBy(expr(f"{slot} AS sieve_slot")).agg(
        *(expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in masks.items()
    )
    return table.join(
        broadcast(bloom_filter),
        expr(f"{slot} = sieve_slot AND {all_bits_set}"),
        "left_semi",
    )
