"""Corpus jobs over a folder of tables: ``job(spark, folder)`` returns one row per document, page or neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm import language_model, neighbours, packing, phrases, quality_model, quality_rules, sharding, simhash, whitening
from rosterkit.llm.common import word_count, written
from rosterkit.llm.mixing import mix, readable_share, sampling_key
from rosterkit.llm.token_counts import count_tokens
from rosterkit.llm.tokens import tokenizer_file
from rosterkit.llm.url_filters import judge_urls

#: Hosts and paths that are always allowed or blocked; the longest one that fits counts.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))
CONTEXT = 512
LEAST_SCORE = 0.3
SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = count_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file())
    return counted.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes."""
    docs = table(spark, folder, "documents")
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                sampling_key(readable_share(F.col("text")), "doc_id", "text").alias("key")), "sizes")
    return mix(sized, "source", "size", "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier trained on the labelled ones that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    net = quality_model.fit(docs, table(spark, folder, "labels"))
    return quality_model.with_score(docs, net).select(
        "doc_id", quality_model.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes in which equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = written(table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "shard-sizes")
    return shard_columns(sharding.shard_by_size(docs, "size", F.col("text_hash"), SHARDS, F.col("doc_id")))


def shard_columns(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                       F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the least id among its near-duplicates."""
    docs = simhash.with_fingerprint(table(spark, folder, "documents").select("doc_id", "text"), "bits").select("doc_id", "bits")
    return simhash.groups(written(docs, "prints"), "bits", "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.cut_documents(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or by the labelled pages under similar paths.

    The number in a page's path is the document it shows, whose quality label is the page's.
    """
    labels = table(spark, folder, "labels").select(F.col("doc_id").alias("shown"), (F.col("quality") == 1).alias("good"))
    shown = F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/(\d{1,18})", 1).try_cast("long")
    pages = table(spark, folder, "pages").select("page_id", "url", shown.alias("shows"))
    labelled = pages.join(labels, F.col("shows") == F.col("shown"), "left").select("page_id", "url", "good")
    return judge_urls(labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules find in every document, and whether it and its source pass."""
    docs = quality_rules.with_facts(table(spark, folder, "documents").select("doc_id", "source", "text"))
    judged = written(docs.select("doc_id", "source", "facts.*", quality_rules.breaks_rules().alias("base_failed")), "rule-facts")
    return quality_rules.judge_hosts(judged, "source", "base_failed").drop("source")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, by a model of the nine tenths that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = quality_model.held_out("doc_id", folds=10)
    return language_model.text_likelihoods(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    points = table(spark, folder, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding")).alias("x"))
    return whitening.whiten(points, "x", whitening.fit(points, "x")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return phrases.collocations(table(spark, folder, "documents").select("lang", "text"))
