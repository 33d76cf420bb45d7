"""Exact token counts of every document, without shuffling a single pre-token."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import small_batches
from rosterkit.llm.tokens import TokenCounter, encoder

_counters: dict[str, TokenCounter] = {}


def frequent_lengths(tokenizer_path: str, entries: int) -> dict[str, int]:
    """Token lengths of the tokenizer's own most frequent words: byte-pair vocabularies list those first."""
    coder = encoder(tokenizer_path)
    return {word: len(coder.piece_ids(word)) // 4 for word in coder.frequent_words(entries)}


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", out: str = "n_tokens",
                 frequent_entries: int = 20_000) -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``out`` (replaced if there).

    Lookup has two tiers, both on the map side. The lengths of the ``frequent_entries``
    pre-tokens that the vocabulary ranks as most frequent are broadcast; any other
    pre-token is encoded once by each worker and remembered. The first tier only saves
    time: counts don't depend on what it holds.

    Null and empty texts have no tokens. Rows, repeated ones too, keep all their columns.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(frequent_lengths(tokenizer_path, frequent_entries))
    name = uuid.uuid4().hex

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        counter = _counters.get(name)
        if counter is None:
            _counters.clear()
            counter = _counters[name] = TokenCounter(encoder(tokenizer_path), table.value)
        return pd.Series([counter.count(text) if text else 0 for text in texts], dtype="int64")

    return small_batches(docs).withColumn(out, n_tokens(F.col(f"`{text_col}`")))
