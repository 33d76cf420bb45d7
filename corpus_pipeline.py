"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with their
columns as they were; the last returns packed sequences. ``run`` writes each stage's
result as Parquet and reads it back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm import packing, quality_model, quality_rules, simhash
from rosterkit.llm.common import free_name, word_count, written
from rosterkit.llm.mixing import mix, readable_share, sampling_key
from rosterkit.llm.tokens import tokenizer_file

LEAST_SCORE = 0.3


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier, trained on the folder's labels, takes for junk."""
    net = quality_model.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = free_name(docs, "score")
    return quality_model.with_score(docs, net, score).where(F.col(score) >= LEAST_SCORE).drop(score)


def rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops very short and repetitive documents, and all documents of sources where most are."""
    facts, failed, kept = (free_name(docs, name) for name in ("facts", "failed", "kept"))
    judged = quality_rules.with_facts(docs, facts).withColumn(failed, quality_rules.breaks_rules(facts)).drop(facts)
    return quality_rules.judge_hosts(written(judged, "judged"), "source", failed, kept).where(kept).drop(failed, kept)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents so that the sources' shares of the words follow their weights."""
    # The mix replaces columns of these names; the documents' own go by others meanwhile.
    aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in ("source_size", "target", "copies")}
    size, key = free_name(docs, "size"), free_name(docs, "key")
    sized = docs.withColumnsRenamed(aside).withColumn(size, word_count(F.col("text"))) \
        .withColumn(key, sampling_key(readable_share(F.col("text")), "doc_id", "text"))
    mixed = mix(sized, "source", size, key)
    repeated = mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as 16-bit numbers, placed in sequences of 2048 tokens."""
    pieces = packing.cut_documents(docs.select("doc_id", "text"), tokenizer_file(), id_bytes=2)
    return packing.pack(pieces.drop("text"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", rules),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
