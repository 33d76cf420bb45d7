"""Sharding a corpus into contiguous runs of near-equal size that never split equal texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.common import free_name, written

#: Ranges of groups whose sizes are summed before running totals are made within each.
BLOCK_BITS = 12
#: Parts in which the rows of a shard are numbered.
PARTS = 1024
#: Capacities that one pass over the groups tries at once.
TRIED_AT_ONCE = 32


def running_ends(groups: DataFrame) -> DataFrame:
    """Groups (place, size) with ``end``, the total size up to and with each group, by place."""
    blocked = groups.withColumn("block", F.shiftright("place", 64 - BLOCK_BITS))
    blocks = (blocked.groupBy("block").agg(F.sum("size").alias("block_size"))
              .withColumn("before", F.sum("block_size").over(Window.orderBy("block")) - F.col("block_size")))
    within = Window.partitionBy("block").orderBy("place")
    return (blocked.join(blocks, "block")
            .select("place", "size", (F.col("before") + F.sum("size").over(within)).alias("end"))
            .sortWithinPartitions("end"))


def furthest_ends(ends: DataFrame, limits: list[int], largest: int) -> list[int]:
    """For each limit, the greatest end of a group that doesn't exceed it, else 0.

    No limit may exceed the last end: each then has an end less than ``largest`` below it.
    """
    near = ends.where(F.col("end").between(min(limits) - largest, max(limits)))
    found = near.agg(*(F.max(F.when(F.col("end") <= limit, F.col("end"))).alias(str(i)) for i, limit in enumerate(limits)))
    return [end or 0 for end in found.first()]


def smallest_capacity(ends: DataFrame, shards: int) -> list[int]:
    """Where the shards end if the largest is as small as can be.

    A capacity is feasible if filling shard after shard as far as it allows takes in
    every group. Feasibility is monotone, so the range of capacities is narrowed down
    by search; each step tries several at once.
    """
    total, largest = ends.agg(F.max("end"), F.max("size")).first()
    if not total:
        return [0] * shards
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest  # high always is feasible
    cuts: list[int] = []
    while not cuts or low < high:
        step = max(1, -(-(high - low) // TRIED_AT_ONCE))
        tried = [*range(low, high, step), high]
        filled = [[0] for _ in tried]
        for _ in range(shards):
            reached = furthest_ends(ends, [min(f[-1] + c, total) for f, c in zip(filled, tried)], largest)
            for f, end in zip(filled, reached):
                f.append(max(end, f[-1]))
        best = next(i for i, f in enumerate(filled) if f[-1] == total)
        cuts, high = filled[best][1:], tried[best]
        low = tried[best - 1] + 1 if best else high
    return cuts


def shard_by_size(docs: DataFrame, size: str, place: Column, shards: int, within: Column) -> DataFrame:
    """``docs`` with their shard, from 0, and a gapless slot in it, from 0.

    Rows with equal ``place`` form a group that stays together. Groups are laid out by
    place and cut into contiguous runs so that the largest run is as small as possible.
    A group larger than a fair share has a shard mostly to itself, and shards can stay
    empty. ``within`` spreads the rows of a shard for numbering: rows with an equal
    value are numbered in one task, so it should be nearly unique.

    ``docs`` must be a stored table, for its rows are read several times. Rows that
    repeat get slots of their own. Columns of the same names are replaced.
    """
    placed = docs.drop("shard", "slot")
    at, deal, first_slot = (free_name(placed, name) for name in ("place", "deal", "first_slot"))
    placed = placed.withColumn(at, place)
    ends = written(running_ends(placed.groupBy(F.col(at).alias("place")).agg(F.sum(size).alias("size"))), "shard-ends")
    cuts = smallest_capacity(ends, shards)
    last_places = ends.where(F.col("end").isin(cuts)).groupBy("end").agg(F.max("place").alias("place")).collect()
    place_of = {row.end: row.place for row in last_places}
    starts_later = [F.col(at) > place_of[cut] for cut in cuts[:-1] if cut in place_of]
    shard = sum((after.cast("int") for after in starts_later), F.lit(0))
    dealt = placed.withColumn("shard", shard).withColumn(deal, F.pmod(F.xxhash64(within), F.lit(PARTS)))
    counts = (dealt.groupBy("shard", deal).count()
              .withColumn(first_slot, F.sum("count").over(Window.partitionBy("shard").orderBy(deal)) - F.col("count")))
    number = F.row_number().over(Window.partitionBy("shard", deal).orderBy(within)) - 1
    return (dealt.join(counts.drop("count"), ["shard", deal])
            .withColumn("slot", F.col(first_slot) + number).drop(deal, first_slot, at))
