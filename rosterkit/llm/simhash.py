"""Near-duplicates by SimHash fingerprints a few bits apart."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.common import free_name, small_batches, written
from rosterkit.llm.components import connected_components

SEED = 42
#: Hashes whose bits are counted at once.
AT_ONCE = 1 << 15


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words.

    Letters A to Z count as lower case. A text shorter than a shingle is one shingle.
    A bit is 1 if more than half of the shingles' hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = [xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles]
    ones = np.zeros(64, "int64")
    for i in range(0, len(hashes), AT_ONCE):
        some = np.frombuffer(b"".join(hashes[i:i + AT_ONCE]), "uint8").reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, out: str, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with each whole text's fingerprint in column ``out``; a null text has 0."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) if text else 0 for text in texts], dtype="int64")

    return small_batches(docs).withColumn(out, prints(F.col(f"`{text_col}`")))


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``prints`` (fingerprint) within two bits.

    The index holds each fingerprint under itself and under all values one bit away. Two
    fingerprints are within two bits exactly if they meet under some key. As a key is a
    whole fingerprint, at most 65 share it, however many near copies there are, and
    linking each of them to the least keeps the links linear in the fingerprints. Every
    link's whole distance is verified.
    """
    flips = [F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(64)]
    probe = F.explode(F.array(F.lit(0).cast("long"), *flips)).alias("flip")
    met = (prints.select(F.col("fingerprint").alias("a"), probe)
           .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("key"))
           .select("a", F.min("a").over(Window.partitionBy("key")).alias("b")))
    return (met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
            .distinct())


def groups(docs: DataFrame, fingerprint_col: str, rank: str) -> DataFrame:
    """``docs`` with ``least``: the least ``rank`` of all documents that near links reach.

    Equal fingerprints are linked. ``docs`` must be a stored table. Null ranks come last.
    """
    prints = written(docs.groupBy(F.col(fingerprint_col).alias("fingerprint")).agg(F.min(rank).alias("least")), "prints")
    components = connected_components(near_links(prints.select("fingerprint")))
    named = prints.join(components, F.col("fingerprint") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    linked = named.where("node is not null")
    least = linked.groupBy("component").agg(F.min("least").alias("of_all"))
    known = written(named.join(least, "component", "left")
                    .select(F.col("fingerprint").alias("known_print"), F.coalesce("of_all", "least").alias("least")), "groups")
    return docs.join(known, F.col(fingerprint_col) == F.col("known_print")).drop("known_print")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the least id.

    Texts without words are near-duplicates of each other. Among equal ids, or none,
    the text's hash decides, and of rows with both equal one stays. All columns stay.
    """
    name, key, copy = (free_name(docs, c) for c in ("fingerprint", "row_key", "copy"))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rank = F.struct(F.col(f"`{id_col}`").isNull().alias("none"), F.col(f"`{id_col}`").alias("id"), F.md5(text).alias("text"))
    keyed = docs.withColumn(key, rank)
    prints = written(with_fingerprint(keyed.select(key, F.col(f"`{text_col}`").alias("text")), name, "text", shingle)
                     .select(F.col(key).alias("rank"), F.col(name).alias("fingerprint")), "document-prints")
    first = groups(prints, "fingerprint", "rank").where("rank = least").select(F.to_json("least", {"ignoreNullFields": "false"}).alias("kept")).distinct()
    ranked = docs.withColumn(key, F.to_json(rank, {"ignoreNullFields": "false"}))
    return (ranked.join(first, F.col(key) == F.col("kept"), "left_semi")
            .withColumn(copy, F.row_number().over(Window.partitionBy(key).orderBy(key)))
            .where(F.col(copy) == 1).drop(key, copy))
