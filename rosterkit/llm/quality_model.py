"""A byte-level convolutional classifier of document quality, trained and run in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import small_batches, written

#: A chunk is two strides long, so neighbours overlap by half and cover every byte.
STRIDE = 8
#: Bytes of text that are scored at once.
AT_ONCE = 1 << 17


@dataclass
class ByteNetwork:
    """Filters over chunks of embedded bytes, the maximum of each over the text, then one probability."""

    embedding: np.ndarray  # 256 x width
    filters: np.ndarray  # chunk bytes x width, filters
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def laid_out(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts, zero-padded, in one buffer; each one's first chunk and the one after its last."""
        chunks = np.array([max(1, -(-len(t) // STRIDE)) for t in texts])
        starts = np.concatenate([[0], np.cumsum(chunks + 1)])
        buffer = np.zeros(starts[-1] * STRIDE, "uint8")
        for text, start in zip(texts, starts):
            buffer[start * STRIDE:start * STRIDE + len(text)] = np.frombuffer(text, "uint8")
        return buffer, starts[:-1], starts[:-1] + chunks

    def responses(self, buffer: np.ndarray) -> np.ndarray:
        """Each filter at each chunk; the last half chunk of the buffer starts none."""
        halves = self.embedding[buffer].reshape(-1, STRIDE * self.embedding.shape[1])
        cut = halves.shape[1]
        return halves[:-1] @ self.filters[:cut] + halves[1:] @ self.filters[cut:]

    def pooled(self, texts: list[bytes], goes_on: bool = False) -> np.ndarray:
        """The largest response of each filter; if a text ``goes_on``, its last chunk is only half there and doesn't count."""
        buffer, first, end = self.laid_out(texts)
        end = end - goes_on
        found = np.maximum.reduceat(np.vstack([self.responses(buffer), np.full_like(self.bias, -np.inf)]),
                                    np.stack([first, end], 1).ravel())[::2]
        return np.maximum(found + self.bias, 0)

    def logit(self, text: bytes) -> float:
        parts = [self.pooled([text[i:i + AT_ONCE + STRIDE]], goes_on=i + AT_ONCE + STRIDE < len(text))
                 for i in range(0, max(1, len(text)), AT_ONCE)]
        return float(np.max(parts, axis=0)[0] @ self.weights + self.offset)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of label 1."""
        logits, some, held = np.zeros(len(texts)), [], 0
        for i, text in enumerate(texts):
            if len(text) > AT_ONCE:
                logits[i] = self.logit(text)
                continue
            some.append(i)
            held += len(text)
            if held >= AT_ONCE:
                logits[some] = self.pooled([texts[j] for j in some]) @ self.weights + self.offset
                some, held = [], 0
        if some:
            logits[some] = self.pooled([texts[j] for j in some]) @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, filters: int = 32, width: int = 8, epochs: int = 14,
          batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fits a network by Adam on the logistic loss; the classes weigh the same."""
    random = np.random.default_rng(seed)
    net = ByteNetwork(random.normal(0, 0.5, (256, width)).astype("float32"),
                      random.normal(0, (2 * STRIDE * width) ** -0.5, (2 * STRIDE * width, filters)).astype("float32"),
                      np.zeros(filters, "float32"), random.normal(0, 0.1, filters).astype("float32"), 0.0)
    if len(set(labels.tolist())) < 2:
        return net
    weight = np.where(labels == 1, 0.5 / np.mean(labels == 1), 0.5 / np.mean(labels == 0))
    state = {k: [0.0, 0.0] for k in ("embedding", "filters", "bias", "weights", "offset")}
    step, reach = 0, np.arange(2 * STRIDE)
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            buffer, first, end = net.laid_out([texts[i] for i in rows])
            out = net.responses(buffer)
            best = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(first, end)])  # texts x filters
            peak = np.take_along_axis(out, best, 0) + net.bias
            pool = np.maximum(peak, 0)
            p = 1 / (1 + np.exp(-np.clip(pool @ net.weights + net.offset, -30, 30)))
            error = ((p - labels[rows]) * weight[rows] / len(rows)).astype("float32")
            back = error[:, None] * net.weights * (peak > 0)
            bytes_at = buffer[best[:, :, None] * STRIDE + reach]  # texts x filters x chunk bytes
            seen = net.embedding[bytes_at].reshape(*best.shape, -1)
            to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, width)
            embedded = np.zeros_like(net.embedding)
            np.add.at(embedded, bytes_at.ravel(), to_bytes)
            slopes = {"embedding": embedded, "filters": np.einsum("tf,tfc->cf", back, seen), "bias": back.sum(0),
                      "weights": error @ pool + 1e-4 * net.weights, "offset": error.sum()}
            step += 1
            for name, slope in slopes.items():
                m, v = state[name]
                state[name] = m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
                change = rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                setattr(net, name, getattr(net, name) - change)
    return net


def held_out(id_col: str, folds: int = 5) -> Column:
    """True for the ids kept for testing: one in ``folds``, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % folds == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        rows_per_class: int = 1500, bytes_per_class: int = 8_000_000) -> ByteNetwork:
    """Trains on labelled documents that ``held_out`` doesn't keep for testing.

    Of each label it takes documents in the order of a hash of their ids, whole and of any length,
    up to ``rows_per_class`` of them and ``bytes_per_class`` in all, but one at least. Scores are
    set to the share of each label among all such documents. Without labelled documents every
    score is one half; with a single label all scores are alike and on its side.
    """
    usable = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")) \
        .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~held_out("id"))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    sizes = docs.select(F.col(f"`{id_col}`").alias("id"), F.octet_length(text).alias("size")).join(usable, "id")
    found = written(sizes, "labelled-sizes")
    count = {row.label: row["count"] for row in found.groupBy("label").count().collect()}
    chosen = []
    for label in count:
        held = 0
        for row in found.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(rows_per_class).collect():
            if not held or held + row["size"] <= bytes_per_class:
                chosen.append((row.id, label))
                held += row["size"]
    # rows_per_class ids of each label at most
    sample = F.broadcast(docs.sparkSession.createDataFrame(chosen, found.select("id", "label").schema))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.encode(text, "UTF-8").alias("text")).join(sample, "id").toPandas()
    rows = rows.sort_values(["id", "text"]).drop_duplicates("id")
    net = train(rows["text"].tolist(), rows["label"].to_numpy())
    if len(count) == 2:
        net.offset += float(np.log(count[1] / count[0]))
    elif count:
        net.weights[:], net.offset = 0, 3.0 if 1 in count else -3.0
    else:
        net.weights[:], net.offset = 0, 0.0
    return net


def with_score(docs: DataFrame, net: ByteNetwork, out: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the probability that each whole text's label is 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.scores([t.encode() if t else b"" for t in batch]), dtype="float64")

    return small_batches(docs).withColumn(out, score(F.col(f"`{text_col}`")))
