"""Phrases that occur together more often than chance would have it, per language.

Texts are first parsed into overlapping chunks that end where the words themselves say so.
Equal passages thus fall into equal chunks wherever they stand, and the corpus shrinks to a
dictionary of chunks and how often each occurs. Phrases are counted within the distinct
chunks alone, weighted by that number.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.common import small_batches, written
from rosterkit.llm.tokens import Memory
from rosterkit.operators.transforms import union_all

#: Between pieces of text; this byte is in no UTF-8 text.
BREAK = b"\xff"
#: A-Z become a-z, tabs blanks, and what ends a piece a break.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
#: Words and breaks from one end of a chunk to the next, on average.
CHUNK_WORDS = 32
#: Bytes of chunks whose phrases a task counts at once.
AT_ONCE = 1 << 23
#: The sieve of frequent phrases takes 16 MB.
SIEVE_BITS = 27
SIEVE_ROWS = 8


def parse(text: bytes, overlap: int, digest: dict) -> Iterator[bytes]:
    """The chunks of a text, of which each shares its last ``overlap`` words and breaks with the next one.

    A chunk ends with every ``overlap`` words whose digests' sum is divisible by ``CHUNK_WORDS``. After
    the text come as many breaks, so every word is before the shared end of exactly one chunk.
    """
    words = re.sub(BREAK + b"+", b" " + BREAK + b" ", text.translate(FOLDED)).split(b" ")
    words = [w for w in words if w] + [BREAK] * overlap
    sums = np.fromiter(map(digest.__getitem__, words), "int64", len(words))
    window = np.convolve(sums, np.arange(1, overlap + 1), "valid")[1:-1]
    at = 0
    for end in (np.flatnonzero(window % CHUNK_WORDS == 0) + 1).tolist():
        yield b" ".join(words[at:end + overlap])
        at = end
    if len(words) > overlap:
        yield b" ".join(words[at:])


def chunk_dictionary(docs: DataFrame, longest: int, lang: Column, text: Column) -> DataFrame:
    """Each distinct chunk of each language (``lang``, ``chunk``) and how often it occurs (``times``)."""
    @F.pandas_udf("array<binary>")
    def chunks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        digest = Memory(zlib.crc32)
        for batch in texts:
            yield pd.Series([list(parse(t, longest - 1, digest)) if t else [] for t in batch], dtype=object)

    return (small_batches(docs).select(lang.alias("lang"), F.explode(chunks(text.cast("binary"))).alias("chunk"))
            .groupBy("lang", "chunk").agg(F.count("*").alias("times")))


class Sieve:
    """Tells apart phrases that may be frequent from those that surely aren't, in ``2**SIEVE_BITS`` bits whatever the corpus.

    It only saves work: the fuller it is, the more rare phrases pass, and these are counted like any other.
    """

    def __init__(self, counts: DataFrame):
        place = F.shiftright(F.crc32(F.concat(F.encode("lang", "UTF-8"), F.lit(BREAK), F.encode("phrase", "UTF-8"))), 32 - SIEVE_BITS)
        slots = 1 << SIEVE_BITS - SIEVE_ROWS

        def pack(places: pd.DataFrame) -> pd.DataFrame:
            bits = np.zeros(slots, bool)
            bits[places["place"] % slots] = True
            return pd.DataFrame({"part": [places["place"].iloc[0] // slots], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        # At most 2**SIEVE_ROWS rows, each of which is made from as many distinct places as it has bits.
        parts = (counts.select(place.alias("place")).distinct().groupBy(F.shiftright("place", SIEVE_BITS - SIEVE_ROWS))
                 .applyInPandas(pack, "part long, bits binary").collect())
        packed = np.zeros((1 << SIEVE_ROWS, slots // 8), "uint8")
        for row in parts:
            packed[row.part] = np.frombuffer(row.bits, "uint8")
        packed = packed.ravel()
        self.packed = counts.sparkSession.sparkContext.broadcast(packed)

    def passes(self, lang: str, phrases: pa.Array) -> np.ndarray:
        so_far = zlib.crc32(lang.encode() + BREAK)
        place = np.fromiter((zlib.crc32(p, so_far) for p in phrases.to_pylist()), "int64", len(phrases)) >> 32 - SIEVE_BITS
        return self.packed.value[place >> 3] >> (place & 7) & 1 == 1


def phrases_within(lang: str, chunks: list[bytes], times: list[int], shortest: int, longest: int, shared: int,
                   sieve: Sieve | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of ``shortest`` to ``longest`` words that start before a chunk's ``shared`` end, and how often they occur.

    The phrase of no words occurs once for each word. With a ``sieve``, phrases of ``longest`` words
    are left out if one without their first or last word doesn't pass.
    """
    split = [chunk.split(b" ") for chunk in chunks]
    lengths = np.array([len(words) for words in split])
    words = np.empty(lengths.sum(), object)
    words[:] = [word for part in split for word in part]
    code, known = pd.factorize(words, sort=True)
    broken = len(known) - int(known[-1] == BREAK)  # it sorts after every word
    weight = np.repeat(np.array(times, "int64"), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    at = np.flatnonzero((np.arange(len(code)) < ends - shared) & (code != broken))
    if shortest == 0:
        yield pa.array([b""], pa.binary()), np.array([weight[at].sum()])
    word = pa.array(known, pa.binary())
    phrase, so_far = None, np.zeros(len(at), "int64")
    for n in range(longest):
        goes_on = code[at + n] != broken
        if sieve and n == longest - 1:
            passes = np.ones(len(code) + 1, bool)  # also where a phrase starts in the shared end
            passes[at] = sieve.passes(lang, phrase)[so_far]
            goes_on &= passes[at] & passes[at + 1]
        at, so_far = at[goes_on], so_far[goes_on]
        found, so_far = np.unique(so_far << 32 | code[at + n], return_inverse=True)
        last = word.take(pa.array(found & 0xFFFFFFFF))
        phrase = last if n == 0 else pc.binary_join_element_wise(phrase.take(pa.array(found >> 32)), last, pa.scalar(b" ", pa.binary()))
        if n + 1 >= shortest:
            yield phrase, np.bincount(so_far, weight[at], len(found)).astype("int64")


def counted(dictionary: DataFrame, shortest: int, longest: int, shared: int, least: int, sieve: Sieve | None = None) -> DataFrame:
    """Phrases of ``shortest`` to ``longest`` words that occur ``least`` times in their language: ``lang``, ``phrase``, ``times``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: ([], [])), 0

        def results() -> Iterator[pa.RecordBatch]:
            for lang, (chunks, times) in held.items():
                for phrase, number in phrases_within(lang, chunks, times, shortest, longest, shared, sieve):
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(phrase)), phrase,
                                                      pa.array(number)], ["lang", "phrase", "times"])
            held.clear()

        for batch in batches:
            for lang, chunk, times in zip(*(column.to_pylist() for column in batch.columns)):
                held[lang][0].append(chunk)
                held[lang][1].append(times)
                size += len(chunk)
                if size >= AT_ONCE:
                    yield from results()
                    size = 0
        yield from results()

    return (dictionary.mapInArrow(count, "lang string, phrase binary, times long")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
            .select("lang", F.col("phrase").cast("string").alias("phrase"), "times"))


def phrase_counts(dictionary: DataFrame, longest: int, least: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in its language, and the empty phrase.

    Words and pairs are counted first. A longer phrase is no more frequent than the phrases in
    it, so each further length needs only the places where those of the length before may be.
    """
    levels = [written(counted(dictionary, 0, min(2, longest), longest - 1, least), "phrases")]
    for size in range(3, longest + 1):
        shorter = levels[-1].where(F.size(F.split("phrase", " ")) == size - 1)
        levels.append(written(counted(dictionary, size, size, longest - 1, least, Sieve(shorter)), "phrases"))
    return union_all(levels)


def part(phrase: Column, first: Column | int, words: Column | int) -> Column:
    """``words`` words of a phrase, from the one at ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 3, least: int = 10,
                 inside: int = 50, most: int = 2000, unknown: str = "und") -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to ``longest`` words that occur ``least`` times or more.

    A phrase is cut in two where the parts predict it worst. With ``a`` its occurrences and ``l``
    and ``r`` those of the parts, its score is the millionths of a*a / (l*r). A phrase is left out if
    one that holds it occurs at least ``inside`` percent as often. ``n`` is the number of words in the
    language. Null languages count as ``unknown``, null texts as empty; without texts there are no rows.
    """
    lang = F.coalesce(F.col(f"`{lang_col}`"), F.lit(unknown))
    dictionary = written(chunk_dictionary(docs, longest, lang, F.col(f"`{text_col}`")), "chunks", compression="zstd")
    counts = phrase_counts(dictionary, longest, least)
    size = F.size(F.split("phrase", " "))
    candidates = counts.where((F.col("phrase") != "") & (size > 1)).select("lang", "phrase", F.col("times").alias("a"), size.alias("size"))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(F.col("phrase"), 1, F.col("k")),
                             "right": part(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, number in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(number)), ["lang", side])
    exact = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    cuts = cuts.withColumns({"over": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact["l"] * exact["r"]})
    cuts = cuts.withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    starts = F.explode(F.sequence(F.lit(1), F.col("size")))
    held = (candidates.where(F.col("size") > 2).withColumn("first", starts)
            .withColumn("words", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("first") + 1)))
            .where((F.col("words") > 1) & (F.col("words") < F.col("size")))
            .groupBy("lang", part(F.col("phrase"), F.col("first"), F.col("words")).alias("phrase"))
            .agg(F.max("a").alias("longer")))
    kept = (scored.join(held, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a"))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    total = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return (kept.withColumn("rank", rank).where(F.col("rank") <= most).join(total, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"),
                    "n", F.col("cut.score").alias("score")))
