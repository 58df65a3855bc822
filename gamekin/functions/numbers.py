"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, rint, sqrt

# Distances and similarities are rounded to this many decimals before they are compared.
DECIMALS = 6


def round_fast(value: Column) -> Column:
    """Round to `DECIMALS` places in floating point, avoiding the decimal conversion in `round`."""
    return rint(value * 10**DECIMALS) / 10**DECIMALS + 0.0


def l2_norm(weights: str | Column = "weights") -> Column:
    """Return the L2 norm of an array of weights."""
    return sqrt(aggregate(weights, lit(0.0), lambda acc, x: acc + x * x))
