"""Exact decimal ratios, rounded half away from zero.

Doubles round wrongly (23/160 as a percentage gives 14.37, not 14.38), so
numerators are cast to ``decimal(20,0)``; the quotient is ``decimal(38,18)``
and rounding to two places gives ``decimal(23,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = T.DecimalType(20, 0)
RESULT = T.DecimalType(23, 2)


def ratio(numerator: Column, divisor: Column, scale: int = 2) -> Column:
    """round(numerator / divisor, scale); NULL if either side is NULL or the divisor is 0."""
    quotient = F.try_divide(numerator.cast(WHOLE), divisor.cast(WHOLE))
    return F.round(quotient, scale).cast(RESULT)


def percentage(passing: Column, total: Column) -> Column:
    """round(100 * passing / total, 2) with the same rules as :func:`ratio`."""
    return ratio(passing * F.lit(100), total)
