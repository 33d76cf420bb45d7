"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import free_name, small_batches, written
from rosterkit.llm.tokens import encoder

PLACED = "key long, length long, block long, sequence_id long, offset long, bins long, bound long"


def cut_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text", capacity: int = 2048,
                  end_id: int = 0, id_bytes: int = 4) -> DataFrame:
    """One row for each piece of each document: its columns, and piece, start, length and ids.

    A document is its whole text's token ids and then ``end_id``, so null and empty
    texts have one token. Only documents over ``capacity`` are cut: every piece but
    the first is full. ``ids`` holds little-endian unsigned numbers of ``id_bytes``
    bytes; two are enough for vocabularies of up to 65,536 tokens.
    """
    end = int(end_id).to_bytes(4, "little")

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoder(tokenizer_path)
        for batch in texts:
            whole = (coder.ids(text or "") + end for text in batch)
            if id_bytes != 4:
                whole = (np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes() for ids in whole)
            yield pd.Series(list(whole), dtype=object)

    rows = docs.drop("piece", "start", "length", "ids")
    whole, n_ids = free_name(rows, "whole_ids"), free_name(rows, "n_ids")
    n = F.col(n_ids)
    first = (n - 1) % capacity + 1
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(first + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, first).otherwise(F.lit(capacity))
    return (small_batches(rows).withColumn(whole, ids(F.col(f"`{text_col}`")))
            .withColumn(n_ids, (F.octet_length(whole) / id_bytes).cast("long"))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / capacity).cast("int"))))
            .withColumn("start", start.cast("long")).withColumn("length", length.cast("long"))
            .withColumn("ids", F.substring(F.col(whole), (F.col("start") * id_bytes + 1).cast("int"),
                                           (F.col("length") * id_bytes).cast("int")))
            .drop(whole, n_ids))


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that these lengths need, from dual feasible functions.

    Such a function maps lengths so that whatever fits a bin still fits it; the
    mapped total over the capacity then bounds the number of bins from below.
    """
    size = np.arange(capacity + 1)
    count = np.bincount(lengths, minlength=capacity + 1)
    best = -(-int(count @ size) // capacity)
    # Lengths above capacity - t count as full, those below t as nothing.
    below, weight = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    full = below[-1] - below[capacity - t]
    middle = weight[capacity - t] - weight[t - 1]
    best = max(best, int(np.max(full - (-middle // capacity), initial=0)))
    # Rounding to multiples of capacity / k, exact multiples of 1 / (k + 1) excepted.
    for k in range(1, 20):
        scaled = size * (k + 1)
        mapped = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ mapped) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: each length's bin and offset there, and the number of bins."""
    bins, offsets = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by what is free in them
    free, used = 0, 0  # bit r of free: some bin has r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := free >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - left
        if left > length:
            room[left - length].append(chosen)
            free |= 1 << (left - length)
    return bins, offsets, used


def pack(items: DataFrame, capacity: int = 2048, block_rows: int = 50_000) -> DataFrame:
    """``items`` with a sequence_id and an offset for each row, by its column ``length``.

    Rows are dealt into blocks of about ``block_rows``, and each block is packed by
    best-fit decreasing. A lower bound certifies blocks that no packing could beat.
    Blocks with a gap exchange their rows and are packed again, while that saves
    sequences.

    Every row is placed: lengths are 1 to ``capacity``, and a longer one is an error.
    Repeated rows are packed each by itself. An empty table gives an empty one.
    """
    items = items.drop("sequence_id", "offset")
    key = free_name(items, "packing_key")
    keyed = written(items.withColumn(key, F.monotonically_increasing_id()), "packing-items")
    todo = keyed.select(F.col(key).alias("key"), F.col("length").cast("long").alias("length"))
    n, longest = todo.agg(F.count("*"), F.max("length")).first()
    if (longest or 0) > capacity:
        raise ValueError(f"a length of {longest} exceeds the capacity of {capacity}")

    def packed(rows: DataFrame, blocks: int, first_block: int, turn: int) -> DataFrame:
        def block_of(table: pa.Table) -> pa.Table:
            table = table.sort_by("key")
            lengths = table["length"].to_numpy()
            bins, offsets, used = best_fit(lengths, capacity)
            block = table["block"][0].as_py()
            same = np.ones(len(lengths), "int64")
            return pa.table({"key": table["key"], "length": table["length"], "block": table["block"],
                             "sequence_id": (block << 32) + bins, "offset": offsets,
                             "bins": used * same, "bound": fewest_bins(lengths, capacity) * same})

        block = F.pmod(F.xxhash64(F.lit(turn), "key"), F.lit(blocks)) + first_block
        return written(rows.select("key", "length", block.alias("block")).groupBy("block")
                       .applyInArrow(block_of, PLACED), "packing-blocks")

    def totals(rows: DataFrame) -> tuple[int, int, int]:
        """Blocks, bins used, and rows."""
        each = rows.groupBy("block").agg(F.first("bins").alias("bins"), F.count("*").alias("n"))
        return tuple(x or 0 for x in each.agg(F.count("*"), F.sum("bins"), F.sum("n")).first())

    blocks = max(1, -(-n // block_rows))
    current, next_block = packed(todo, blocks, 0, 0), blocks
    done = []
    for turn in itertools.count(1):
        done.append(current.where("bins <= bound"))
        current = current.where("bins > bound")
        with_gap, bins, rows = totals(current)
        if with_gap < 2:
            break
        again = packed(current, with_gap, next_block, turn)
        next_block += with_gap
        if totals(again)[1] >= bins:
            break
        current = again
    for part in done:
        current = current.unionByName(part)
    return (keyed.join(current.select(F.col("key").alias(key), "sequence_id", "offset"), key).drop(key))
