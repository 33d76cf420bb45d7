"""Pick one whole row per key by an ordering, without a window over the key.

A window partitioned by the key puts every row of a hot key into one task; one
placeholder NPI can hold a tenth of a feed. Taking the maximum of a comparable
struct is an ordinary aggregate instead, so Spark combines it map-side and ships
at most one row per key and input partition through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def order_struct(order: Sequence[str], nulls_first: bool = True) -> list[Column]:
    """Fields whose struct maximum is the first row in ``order`` descending.

    Each column contributes (null flag, value): with ``nulls_first`` a NULL counts
    as larger than any value, as in descending order with NULLs first.
    """
    parts: list[Column] = []
    for c in order:
        flag = F.col(c).isNull() if nulls_first else F.col(c).isNotNull()
        parts += [flag.alias(f"_o{len(parts)}"), F.col(c).alias(f"_o{len(parts) + 1}")]
    return parts


def ranking_key(order: Sequence[str], nulls_first: bool = True, payload: Sequence[str] | None = None,
                name: str = "_rank") -> Column:
    """One struct column that sorts like ``order`` descending; optional payload rides along."""
    fields = order_struct(order, nulls_first)
    if payload is not None:
        fields.append(F.struct(*payload).alias("row"))
    return F.struct(*fields).alias(name)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   nulls_first: bool = True) -> DataFrame:
    """Keep one whole row per key: the first by ``order``, all descending.

    Rows that tie on every order column are broken by the remaining columns, so the
    pick is deterministic. Output has the input's columns and order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    best = df.groupBy(*keys).agg(F.max(ranking_key(order, nulls_first, payload=cols)).alias("_best"))
    return best.select(*[F.col("_best.row." + c).alias(c) for c in cols])
