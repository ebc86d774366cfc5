"""Exact aggregate measures shared by the marts and reports.

Averages are truncated toward zero at six decimal places, never rounded, and
rates are percentages rounded half up to two places; both are computed in
decimal or integer arithmetic so that no binary float enters a money figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVG_TYPE = T.DecimalType(38, 6)
SUM_TYPE = T.DecimalType(22, 2)
RATE_TYPE = T.DecimalType(10, 2)



def _micro() -> Column:
    return F.lit(0.000001).cast(T.DecimalType(7, 6))


def truncated_avg(c: Column | str) -> Column:
    """Average skipping NULLs, truncated toward zero at 6 places; NULL when empty."""
    c = F.col(c) if isinstance(c, str) else c
    q = F.sum(c) / F.nullif(F.count(c), F.lit(0))
    # Spark's remainder keeps the sign of the dividend, so this truncates toward zero.
    return (q - q % _micro()).cast(AVG_TYPE)


def money_sum(c: Column | str) -> Column:
    """Sum of a decimal(12,2) column as decimal(22,2); NULL when all are NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(SUM_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator rounded half up to 2 places, as decimal(10,2).

    Integer arithmetic: round(10000 n / d) = floor((20000 n + d) / (2 d)) for
    non-negative counts, with the floor taken exactly through the remainder.  NULL when the denominator is 0 or NULL.
    """
    d = F.nullif(denominator.cast("long"), F.lit(0))
    a = F.lit(20000) * numerator.cast("long") + d
    b = F.lit(2) * d
    hundredths = ((a - a % b) / b).cast("long")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(RATE_TYPE)


def count_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true, 0 when none (grouped queries only)."""
    return F.count_if(predicate)


def sum_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true, NULL on an empty input (global reports)."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("long")
