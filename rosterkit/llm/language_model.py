"""How likely a text is: context-tree weighting over bytes, and plain word frequencies beside it.

Each byte is foretold bit by bit. For every run of up to ``DEPTH`` bytes before it, and for
every bit decision within it, the model knows how often training texts went either way. A
context's own estimate (Krichevsky and Trofimov's) is mixed with those of the longer contexts
by how well each would have foretold the training texts, so no length has to be chosen.

The model grows with the corpus and is never held in one place. Texts are dealt into blocks,
and each block fetches only what its own texts need: the chances of its distinct runs of
bytes and the frequencies of its distinct words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import lgamma

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import small_batches, written

#: Bytes of context.
DEPTH = 4
#: Contexts that share their last ``ROOT`` bytes are weighed in one task: 2**24 runs of bytes at
#: most. The shorter ones have at most 2**16 bit decisions, whatever the corpus.
ROOT = 2
#: Before and after every text; this byte is in no UTF-8 text.
END = b"\xff"
#: Bytes of texts in a block, besides its last text.
BLOCK_BYTES = 1 << 24
AT_ONCE = 1 << 20

_log_gamma = np.frompyfunc(lgamma, 1, 1)


class Stream:
    """Texts in one buffer, each with ``DEPTH`` end marks before and after it; the first one after it is foretold too."""

    def __init__(self, texts: list[bytes]):
        gap = END * DEPTH
        self.buffer = np.frombuffer(gap + gap.join(texts) + gap, "uint8")
        lengths = np.array([len(t) for t in texts], "int64")
        self.starts = DEPTH + np.concatenate([[0], np.cumsum(lengths + DEPTH)[:-1]]).astype("int64")
        self.ends = self.starts + lengths + 1

    def runs(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each place, slice by slice, the byte there and the ``DEPTH`` before it as one number, the nearest first."""
        for begin in range(DEPTH, len(self.buffer), AT_ONCE):
            end = min(begin + AT_ONCE, len(self.buffer))
            run = np.zeros(end - begin, "int64")
            for back in range(1, DEPTH + 1):
                run = run << 8 | self.buffer[begin - back:end - back]
            yield begin, run << 8 | self.buffer[begin:end]

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct runs that end at a foretold byte, and how often each occurs."""
        foretold = np.ones(len(self.buffer), bool)
        for more in range(DEPTH - 1):
            foretold[self.ends + more] = False
        found, counts = [], []
        for begin, run in self.runs():
            at, known = pd.factorize(run[foretold[begin:begin + len(run)]])
            found.append(known)
            counts.append(np.bincount(at, minlength=len(known)))
        return merged(np.concatenate(found), np.concatenate(counts))

    def summed(self, runs: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of its bytes' values."""
        index, total = pd.Index(runs), np.zeros(len(self.starts))
        for begin, run in self.runs():
            so_far = np.concatenate([[0.0], np.cumsum(values[index.get_indexer(run)])])
            first, last = (np.clip(edge - begin, 0, len(run)) for edge in (self.starts, self.ends))
            total += so_far[last] - so_far[first]
        return total


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype("int64")


def in_blocks(docs: DataFrame, id_col: str, text_col: str, training: Column) -> DataFrame:
    """``id``, ``text`` (as bytes, null as empty), ``training`` and ``block``, written down so that blocks stay as they are."""
    @F.pandas_udf("long")
    def block(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held, task = 0, TaskContext.get().partitionId()
        for batch in sizes:
            before = held + batch.cumsum() - batch
            held += int(batch.sum())
            yield (task << 32) + before // BLOCK_BYTES

    text = F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    return written(rows.withColumn("block", block(F.octet_length("text").cast("long"))), "text-blocks", compression="zstd")


CONTENTS = "block long, run long, word binary, times long"


def contents(texts: list[bytes], training: list[bool]) -> pd.DataFrame:
    """The distinct runs and words (A-Z lower-cased) of some texts, and how often training texts have them."""
    sides = [[t.lower() for t, used in zip(texts, training) if used == side] for side in (True, False)]
    (runs, times), (others, _) = (Stream(side).counted() if side else (np.zeros(0, "int64"),) * 2 for side in sides)
    runs, times = merged(np.concatenate([runs, others]), np.concatenate([times, np.zeros(len(others), "int64")]))
    words = Counter()
    for text in sides[0]:
        words.update(text.split())
    for text in sides[1]:
        words.update(dict.fromkeys(text.split(), 0))
    ordered = sorted(words)  # neighbours begin alike, so they take less room on disk
    return pd.concat([pd.DataFrame({"run": runs, "word": b"", "times": times}),
                      pd.DataFrame({"run": -1, "word": ordered, "times": [words[w] for w in ordered]})])


def block_contents(blocks: DataFrame) -> DataFrame:
    """``contents`` of each block; of a block that several tasks read, once for each of them."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, texts, training = None, [], []
        for batch in batches:
            for block, rows in batch.groupby("block"):
                if block != current and texts:
                    yield contents(texts, training).assign(block=current)
                    texts, training = [], []
                current = block
                texts += rows["text"].tolist()
                training += rows["training"].tolist()
        if texts:
            yield contents(texts, training).assign(block=current)

    return written(small_batches(blocks).select("block", "text", "training").mapInPandas(gather, CONTENTS),
                   "block-contents", compression="zstd")


def own_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky and Trofimov's estimator gives so many zeros and ones, in any order."""
    parts = (_log_gamma(zeros + 0.5), _log_gamma(ones + 0.5), -_log_gamma(zeros + ones + 1.0))
    return sum(p.astype("float64") for p in parts) - np.log(np.pi)


def shorter(node: np.ndarray) -> np.ndarray:
    """A node is a context and the bits decided so far; this is the node without the furthest byte of context."""
    return node >> 16 << 8 | node & 255


def own_share(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """How much a context's own estimate counts against those of longer contexts, from the logs of both."""
    return np.exp(-np.logaddexp(0, longer - own))


WEIGHED = "run long, chances array<double>, node long, zeros long, ones long, weighted double"


def weigh(rows: pd.DataFrame) -> pd.DataFrame:
    """Weighs all contexts of ``ROOT`` to ``DEPTH`` bytes that end in the same ``ROOT`` bytes.

    Returns a row for each run with the chance of each of its last byte's bits, and one for
    each node of the contexts of ``ROOT`` bytes, which the shorter ones need.
    """
    run, times = rows["run"].to_numpy(), rows["times"].to_numpy()
    byte, context = run & 255, run >> 8
    chances, roots = np.zeros((len(run), 8)), []
    for bit in range(8):
        decided, one = byte >> (8 - bit) | 1 << bit, byte >> (7 - bit) & 1
        below = None
        for depth in range(DEPTH, ROOT - 1, -1):
            node, at = np.unique((context >> 8 * (DEPTH - depth)) << 8 | decided, return_inverse=True)
            ones, zeros = (np.bincount(at, times * side, len(node)) for side in (one, 1 - one))
            own = own_estimate(zeros, ones)
            guess = (np.where(one, ones[at], zeros[at]) + 0.5) / ((zeros + ones)[at] + 1)
            if below is None:
                chance, weighted = guess, own
            else:
                longer = np.bincount(np.searchsorted(node, shorter(below[0])), below[1], len(node))
                share = own_share(own, longer)[at]
                chance = share * guess + (1 - share) * chance
                weighted = np.logaddexp(own, longer) - np.log(2)
            below = node, weighted
        chances[:, bit] = chance
        roots.append(pd.DataFrame({"node": node, "zeros": zeros.astype("int64"), "ones": ones.astype("int64"), "weighted": weighted}))
    runs = pd.DataFrame({"run": run, "chances": list(chances)})
    nodes = pd.concat(roots).assign(run=-1, chances=None)
    return pd.concat([runs.assign(node=-1, zeros=0, ones=0, weighted=0.0), nodes])[[f.split()[0] for f in WEIGHED.split(", ")]]


def short_contexts(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each node of one byte of context: the chance of a one by contexts of up to one byte, and what share the longer ones have."""
    node, zeros, ones, longer = (nodes[c].to_numpy() for c in ("node", "zeros", "ones", "weighted"))
    first, at = np.unique(shorter(node), return_inverse=True)
    own = own_estimate(zeros, ones)
    all_zeros, all_ones = (np.bincount(at, n, len(first)) for n in (zeros, ones))
    children = np.bincount(at, np.logaddexp(own, longer) - np.log(2), len(first))
    top = own_share(own_estimate(all_zeros, all_ones), children)[at]
    share = own_share(own, longer)
    one, passed_on = np.zeros(1 << 16), np.zeros(1 << 16)
    one[node] = top * ((all_ones + 0.5) / (all_zeros + all_ones + 1))[at] + (1 - top) * share * (ones + 0.5) / (zeros + ones + 1)
    passed_on[node] = (1 - top) * (1 - share)
    return one, passed_on


def run_chances(runs: DataFrame) -> DataFrame:
    """``run`` and ``chance``, the log10 probability of its last byte after the others, from ``run`` and ``times``."""
    weighed = written(runs.groupBy(F.shiftright("run", 8 * (DEPTH - ROOT + 1)).alias("root")).applyInPandas(weigh, WEIGHED), "contexts")
    nodes = weighed.where("node >= 0").withColumn("node", F.expr("shiftleft(shiftright(node, 16), 8) | (node & 255)"))
    # At most 2**16 rows: one byte of context and up to seven bits.
    one, passed_on = short_contexts(nodes.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).toPandas())

    @F.pandas_udf("double")
    def chance(run: pd.Series, longer: pd.Series) -> pd.Series:
        run, total = run.to_numpy(), np.zeros(len(run))
        for bit, of_longer in enumerate(np.stack(longer).T if len(run) else ()):
            node = run >> 8 * DEPTH << 8 | (run & 255) >> (8 - bit) | 1 << bit
            by_shorter = np.where(run >> (7 - bit) & 1, one[node], 1 - passed_on[node] - one[node])
            total += np.log10(by_shorter + passed_on[node] * of_longer)
        return pd.Series(total)

    return weighed.where("run >= 0").select("run", chance("run", "chances").alias("chance"))


def text_likelihoods(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text, from what the ``training`` rows hold.

    Returns a row for each of ``docs``: ``id_col``; ``score``, of the text's bytes and its end by
    the weighted contexts; ``bits_per_byte``, the same as a code length; ``base_score``, of its
    words and its end by their frequencies, a tenth added to each; ``n_tokens``, these words and
    the end; ``n_known`` of them are in training texts, which have ``train_tokens``. A-Z count as
    a-z. Null texts are empty. Without training rows every bit has a chance of one half.
    """
    blocks = in_blocks(docs, id_col, text_col, training)
    found = block_contents(blocks)
    words = written(found.where("run < 0").groupBy("word").agg(F.sum("times").alias("times")), "words")
    texts = blocks.where("training").count()
    summary = words.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count_if(F.col("times") > 0).alias("distinct")).first()
    tokens, distinct = summary.tokens + texts, summary.distinct + (texts > 0)
    chances = run_chances(found.where("run >= 0").groupBy("run").agg(F.sum("times").alias("times")))
    needed = (found.where("run >= 0").select("block", "run", "word").join(chances, "run").select("block", "run", "word", F.col("chance").alias("value"))
              .union(found.where("run < 0").select("block", "run", "word").join(words, "word")
                     .select("block", "run", "word", F.col("times").cast("double"))))

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        is_run = known["run"] >= 0
        runs = known[is_run].drop_duplicates("run")
        dictionary = known[~is_run].drop_duplicates("word")
        place = {word: i for i, word in enumerate(dictionary["word"])}
        times = np.append(dictionary["value"].to_numpy(), texts)  # the last is the text's end
        chance = np.log10((times + 0.1) / (tokens + 0.1 * (distinct + 1)))
        lower = [t.lower() for t in rows["text"]]
        out = []
        for text in lower:
            own = np.array([*map(place.__getitem__, text.split()), len(place)])
            out.append((len(own), int((times[own] > 0).sum()), float(chance[own].sum())))
        scores = Stream(lower).summed(runs["run"].to_numpy(), runs["value"].to_numpy())
        counts = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score"])
        bits = -scores * np.log2(10) / np.array([len(t) + 1 for t in lower])
        return pd.DataFrame({"id": rows["id"].to_numpy(), "score": scores, "bits_per_byte": bits}).join(counts)

    id_type = blocks.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, score double, bits_per_byte double, n_tokens long, n_known long, base_score double"
    return (blocks.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(score, schema)
            .withColumn("train_tokens", F.lit(tokens).cast("long")).withColumnRenamed("id", id_col))
