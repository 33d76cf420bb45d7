"""Exact decimal ratios."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

REJECT_RATE_TYPE = T.DecimalType(5, 4)


def safe_rate(n: Column | str, d: Column | str, scale: int = 4,
              result_type: T.DecimalType = REJECT_RATE_TYPE) -> Column:
    """``n / d`` as an exact decimal rounded half up to ``scale`` places; NULL when d is 0.

    Integer counts are cast to decimals so the division is exact (never a double),
    and ``round`` rounds half up (1 of 32 gives 0.0313, 3 of 20000 gives 0.0002).
    """
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    ratio = n.cast(T.DecimalType(20, 0)) / F.nullif(d, F.lit(0)).cast(T.DecimalType(20, 0))
    return F.round(ratio, scale).cast(result_type)
