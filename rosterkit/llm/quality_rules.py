"""Rules that a document's text must pass, and verdicts on the hosts that documents come from."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import free_name, small_batches, written

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that the text has twice or more."""
    grams = list(zip(*(words[i:] for i in range(window))))
    if len(grams) == len(set(grams)):
        return 0
    times, covered, end = Counter(grams), 0, 0
    for i, gram in enumerate(grams):
        if times[gram] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def facts(text: str | None) -> tuple[int, ...]:
    """The values of ``FACTS`` for one text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def with_facts(docs: DataFrame, out: str = "facts", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct of what the rules ask about each whole text; null has no words.

    Counts of words, of the characters in words, of symbols, of lines that repeat an
    earlier one, and of words in repeated passages of five words.
    """

    @F.pandas_udf(", ".join(f"{name} long" for name in FACTS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([facts(text) for text in texts], columns=list(FACTS), dtype="int64")

    return small_batches(docs).withColumn(out, measure(F.col(f"`{text_col}`")))


def breaks_rules(facts_col: str = "facts", fewest: int = 10, most_repeated: int = 20):
    """True for texts of under ``fewest`` words or with over ``most_repeated`` % of them in repeated passages."""
    n = F.col(facts_col)
    return (n["n_words"] < fewest) | (100 * n["n_repeat_words"] > most_repeated * n["n_words"])


def host_rates(docs: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """Each host's documents, failures and failure rate, shrunk towards what hosts are like.

    The prior is a beta distribution with the mean and spread of the hosts' own rates,
    so a host with few documents is judged mostly by the others.
    """
    hosts = written(docs.groupBy(F.col(f"`{host_col}`").alias("host"))
                    .agg(F.count("*").alias("documents"), F.sum(F.col(failed_col).cast("long")).alias("failures")), "hosts")
    n, failures, squares, count = hosts.agg(
        F.sum("documents"), F.sum("failures"), F.sum(F.pow("failures", F.lit(2)) / F.col("documents")), F.count("*")).first()
    mean = (failures + 1) / (n + 2) if n else 0.5
    chance = mean * (1 - mean)  # the variance of one document
    # How far hosts lie apart, each document counting once, beyond what chance explains.
    apart = (squares - 2 * mean * failures + mean**2 * n - count * chance) / n if n else 0
    strength = max(1.0, chance / max(apart, 1e-4) - 1)
    rate = (F.col("failures") + F.lit(mean * strength)) / (F.col("documents") + F.lit(strength))
    return hosts.withColumn("failure_rate", rate)


def judge_hosts(docs: DataFrame, host_col: str, failed_col: str, out: str = "kept", most: float = 0.5) -> DataFrame:
    """``docs`` with a verdict: kept unless it failed itself or its host's shrunk rate exceeds ``most``.

    A null host is a host. ``docs`` must be a stored table, for it is read twice.
    """
    host, rate = free_name(docs, "host"), free_name(docs, "failure_rate")
    rates = host_rates(docs, host_col, failed_col).select(F.col("host").alias(host), F.col("failure_rate").alias(rate))
    return (docs.join(rates, F.col(f"`{host_col}`").eqNullSafe(F.col(host)))
            .withColumn(out, ~F.col(failed_col) & (F.col(rate) <= most)).drop(host, rate))
