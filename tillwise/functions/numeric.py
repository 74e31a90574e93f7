"""Numeric column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, expr, lit, rint, when

_COMPARISON_SCALE = 1e8


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> Column:
    """Return a double literal that keeps its type even when the value is null."""
    return lit(value).cast("double")


def round_for_comparison(value: Column) -> Column:
    """Round to 8 decimals so that sums differing only by floating-point error compare equal."""
    return rint(value * _COMPARISON_SCALE) / _COMPARISON_SCALE


def round_for_display(value: Column, decimals: int) -> Column:
    """Round half to even, after removing floating-point error that could hide an exact half."""
    return bround(F.round(value, 8), decimals)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return when(total > 0, 100.0 * part / total)


def unit_hash(key_col: str, *seeds: int) -> Column:
    """Hash each key to a deterministic uniform value in [0, 1), for any order or partitioning."""
    salt = ", ".join(f"{int(seed)}L" for seed in seeds)
    return expr(
        f"shiftrightunsigned(xxhash64({salt}, {quoted(key_col)}), 11) / {2**53}D"
    )


def yeo_johnson(name: str, exponent: float) -> Column:
    """Apply the Yeo-Johnson power transform to a column (Yeo and Johnson, 2000)."""
    value = f"double({quoted(name)})"
    positive = _box_cox(f"log1p({value})", exponent)
    negative = _box_cox(f"log1p(-{value})", 2 - exponent)
    return expr(f"if({value} >= 0, {positive}, -{negative})")


def distance_to(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Return the Euclidean distance from the given columns to a fixed point."""
    squared_diffs = (
        f"pow({quoted(name)} - {_literal(coordinate)}, 2)"
        for name, coordinate in zip(columns, point, strict=True)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns named in ``weights``."""
    terms = (f"{quoted(name)} * {_literal(weight)}" for name, weight in weights.items())
    return expr(" + ".join(terms))


def _box_cox(log_expr: str, exponent: float) -> str:
    if exponent == 0:
        return log_expr
    return f"(expm1({_literal(exponent)} * {log_expr}) / {_literal(exponent)})"


def _literal(value: float) -> str:
    return f"({float(value)!r}D)"
