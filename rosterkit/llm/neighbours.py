"""Approximate nearest neighbours by counting collisions of one-dimensional projections."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
#: Width of a window for radius 1: a neighbour at that distance falls into it 82 times in 100.
WIDTH = 2.7
#: Share of the projections in which a vector must be in the query's window to be verified.
COLLISIONS = 0.72
GROWTH = 1.2


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that aren't all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The nearest vectors found for each query, ties to the smaller id.

    Each projection keeps the vectors in a sorted array. Around a query's own place in
    it lies a window, which widens with the radius. Vectors that are in enough windows
    have their distance computed, and the radius grows until it holds k of those.
    """
    axes = np.random.default_rng(11).normal(size=(vectors.shape[1], PROJECTIONS))
    places = vectors @ axes
    order = np.argsort(places, axis=0, kind="stable").T.copy()
    arrays = np.take_along_axis(places.T, order, 1)
    centres = queries @ axes
    start = max(float(places.std()) / 4, 1e-9)
    windows: list[np.ndarray] = []  # for each radius: first and end place, by query and projection

    def window(step: int, query: int) -> np.ndarray:
        if step == len(windows):
            half = WIDTH * start * GROWTH**step / 2
            windows.append(np.array([[a.searchsorted(c - half), a.searchsorted(c + half, "right")]
                                     for a, c in zip(arrays, centres.T)]).transpose(2, 0, 1))
        return windows[step][query]

    found = []
    for i, (query_id, query) in enumerate(zip(query_ids, queries)):
        candidate = ids != query_id
        others, rows, step = int(candidate.sum()), np.zeros(0, "int64"), 0
        times, distance = np.zeros(len(ids), "int64"), np.full(len(ids), np.nan)
        seen = np.repeat(window(0, i)[:, :1], 2, axis=1)
        while True:
            # Only what the wider windows add is counted.
            now = window(step, i)
            added = [row[x:y] for row, (a, b), (c, d) in zip(order, now.tolist(), seen.tolist()) for x, y in ((a, c), (d, b))]
            times += np.bincount(np.concatenate(added), minlength=len(ids))
            seen = now
            new = np.flatnonzero((times >= COLLISIONS * PROJECTIONS) & candidate)
            candidate[new] = False
            distance[new] = np.sqrt(((vectors[new] - query) ** 2).sum(axis=1))
            rows = np.concatenate([rows, new])
            if len(rows) == others or len(rows) >= k and np.partition(distance[rows], k - 1)[k - 1] <= start * GROWTH**step:
                break
            step += 1
        rows = rows[np.lexsort((ids[rows], distance[rows]))[:k]]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows], "score": distance[rows]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            block: int = 16_384, query_block: int = 4_096) -> DataFrame:
    """query_id, rank from 1, vec_id and score: each query's k nearest by Euclidean distance.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; a query's own id
    is no candidate. The index is the vectors in blocks of about ``block`` rows, every
    one of them, and blocks of queries visit all of it; no task holds more than one
    block of each.

    Vectors that ``usable`` refuses take no part, and only vectors of equal length are
    compared. With k candidates or fewer all are returned.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(usable(F.col("vector"))).withColumn("length", F.size("vector"))
    n, asking = rows.agg(F.count("*"), F.sum(F.col("asks").cast("long"))).first()
    blocks, query_blocks = -(-n // block) or 1, -(-(asking or 0) // query_block) or 1

    def spread(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    keys = ["length", "block", "query_block"]
    held = rows.withColumn("block", dealt(blocks)).withColumn("query_block", spread(query_blocks))
    queries = rows.where("asks").withColumn("query_block", dealt(query_blocks)).withColumn("block", spread(blocks))

    def visit(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if held.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(held["id"].to_numpy(), np.stack(held["vector"]), queries["id"].to_numpy(),
                      np.stack(queries["vector"]), k)

    found = (held.groupBy(keys).cogroup(queries.groupBy(keys))
             .applyInPandas(visit, "query_id long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
