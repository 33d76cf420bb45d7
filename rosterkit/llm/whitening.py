"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Vectors are first put on a grid of whole numbers. Their sums are then exact, so the mean
doesn't depend on how Spark deals the rows out, and equal vectors are known for certain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import free_name, written

#: Grid numbers beyond this aren't exact as doubles.
FURTHEST = 2.0**53
LOW_BITS = 26


def on_grid(vector: Column, steps: int = 64, origin: int = 1_000_000) -> Column:
    """Each entry as a whole number of 1/``steps``, from ``origin`` on.

    Null if the vector is null or has a null or non-finite entry, or one too large for the grid.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * steps < FURTHEST - abs(origin), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + origin))


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """L with L L' = ``scatter``, by Cholesky steps that take the largest remaining diagonal entry first.

    It has a column for each step, and ends where only rounding is left; rows keep their order.
    """
    rest, columns = scatter.astype("float64"), []
    least = len(scatter) * np.finfo("float64").eps * max(rest.diagonal(), default=0)
    left = np.ones(len(rest), bool)
    while left.any():
        pivot = int(np.argmax(np.where(left, rest.diagonal(), -np.inf)))
        if rest[pivot, pivot] <= least:
            break
        column = np.where(left, rest[:, pivot], 0) / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        left[pivot] = False
        columns.append(column)
    return np.array(columns).T.reshape(len(rest), -1)


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal: Jacobi's method on the columns themselves.

    Each turn rotates disjoint pairs; a sweep of turns meets every pair once.
    """
    a = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    count = a.shape[1]
    for _ in range(most_sweeps if count else 0):
        order, turned = np.arange(count), False
        for _ in range(count - 1):
            i, j = order[:count // 2], order[count // 2:][::-1]
            p, q = a[:, i], a[:, j]
            pp, qq, pq = (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
            crossed = np.abs(pq) > 1e-15 * np.sqrt(pp * qq)
            turned |= bool(crossed.any())
            slope = np.where(crossed, (qq - pp) / np.where(crossed, 2 * pq, 1), 0)
            t = np.where(crossed, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.sqrt(1 + slope**2)), 0)
            cos = 1 / np.sqrt(1 + t * t)
            a[:, i], a[:, j] = cos * (p - t * q), cos * (t * p + q)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return a


@dataclass
class Whitening:
    """The fitted mean and components; ``apply`` gives a matrix of grid vectors its whitened coordinates."""

    rows: int
    sums: list[int]
    components: np.ndarray  # dimensions x components, unit columns
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean. Its whole part is taken off before anything is rounded."""
        whole = np.array([s // self.rows for s in self.sums])
        return (x - whole) - np.array([s % self.rows / self.rows for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (rows * x - sums) squared, exactly; None where a long can't hold it."""
        apart = self.rows * np.abs(self.centred(x)).max(initial=0.0) + self.rows
        exact = "int64" if apart**2 * max(1, x.shape[1]) < 2.0**62 else object
        whole = np.array([s // self.rows for s in self.sums], "int64")
        off = (x - whole).astype(exact) * self.rows - np.array([s % self.rows for s in self.sums], exact)
        return [int(d) if d < 2**63 else None for d in (off * off).sum(1)]


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure(matrix of some rows)`` over all rows of the column ``x``.

    Every task sends one small matrix, whatever the number of its rows.
    """
    def partial(batches):
        total = None
        for batch in batches:
            if len(batch):
                found = measure(np.stack(batch["x"]))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    cells = vectors.select("x").mapInPandas(partial, f"i int, j int, value {kind}") \
        .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1), "int64" if kind == "long" else "float64")
    out[cells["i"], cells["j"]] = cells["value"]
    return out


def fit(vectors: DataFrame, grid_col: str, most: int = 16) -> Whitening | None:
    """Components of the distinct grid vectors, ``most`` at most, without those of no variance.

    If vectors differ in length, the commonest length counts, and of two the longer. None if
    there is no vector.
    """
    distinct = written(vectors.select(F.col(f"`{grid_col}`").alias("x")).where("size(x) > 0").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("rows"))
    commonest = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    if commonest is None:
        return None
    same = distinct.where(F.size("x") == commonest.length)
    # High and low bits apart: no sum can leave a long.
    high, low = added_up(same, lambda x: np.stack([(x >> LOW_BITS).sum(0), (x & (2**LOW_BITS - 1)).sum(0)]), "long").tolist()
    sums = [(h << LOW_BITS) + l for h, l in zip(high, low)]
    fitted = Whitening(commonest.rows, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    covariance = added_up(same, lambda x: (c := fitted.centred(x)).T @ c, "double") / fitted.rows
    turned = orthogonal_columns(triangular_factor(covariance))
    variances = (turned**2).sum(0)
    first = [k for k in np.argsort(-variances, kind="stable")[:most] if variances[k] > 0]
    fitted.variances = variances[first]
    fitted.components = turned[:, first] / np.sqrt(fitted.variances)
    # Either sign would do; a rule for it makes reruns agree.
    largest = np.abs(fitted.components).argmax(0)
    fitted.components *= np.sign(fitted.components[largest, np.arange(len(first))])
    fitted.explained = fitted.variances / max(np.trace(covariance), np.finfo("float64").tiny)
    if first:
        def moments(x: np.ndarray) -> np.ndarray:
            w = np.hstack([fitted.apply(x), np.ones((len(x), 1))])
            return w.T @ w

        products = added_up(same, moments, "double") / fitted.rows
        means = products[-1, :-1]
        fitted.identity_error = float(np.abs(products[:-1, :-1] - np.outer(means, means) - np.eye(len(first))).max())
    return fitted


def whiten(vectors: DataFrame, grid_col: str, fitted: Whitening | None) -> DataFrame:
    """One row per vector and component: ``component`` from 1, ``whitened``, ``deviation`` and the fit's own figures.

    All columns of ``vectors`` stay; these must not be named like the new ones. Vectors that are
    null or of another length than the fit's have no rows, and neither has a table of equal vectors.
    """
    length = len(fitted.sums) if fitted else -1

    @F.pandas_udf("deviation long, coordinates array<double>")
    def place(x: pd.Series) -> pd.DataFrame:
        matrix = np.stack(x) if len(x) else np.zeros((0, length), "int64")
        return pd.DataFrame({"deviation": pd.array(fitted.deviations(matrix), "Int64"),
                             "coordinates": list(fitted.apply(matrix))})

    column, placed = F.col(f"`{grid_col}`"), free_name(vectors, "placed")
    usable = vectors.where(column.isNotNull() & (F.size(column) == length))
    if fitted is None:
        nothing = F.lit(None).cast("struct<deviation: bigint, coordinates: array<double>>")
        found, explained = usable.withColumn(placed, nothing), F.lit(None).cast("array<double>")
    else:
        found, explained = usable.withColumn(placed, place(column)), F.lit(fitted.explained.tolist()).cast("array<double>")
    rows, error = (fitted.rows, fitted.identity_error) if fitted else (0, 0.0)
    return (found.select("*", F.posexplode(f"{placed}.coordinates").alias("component", "whitened"))
            .withColumn("component", F.col("component") + 1)
            .withColumns({"deviation": F.col(f"{placed}.deviation"), "n": F.lit(rows).cast("long"),
                          "explained": F.get(explained, F.col("component") - 1), "identity_error": F.lit(error)})
            .drop(placed))
