"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: each node links its larger neighbours
    to its least one, then its smaller neighbours to that. Links turn into stars around
    the least nodes in a number of rounds that grows with the logarithm of the longest
    path. Each round writes its links, so a lost executor costs at most a round.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = written(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                         .distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        linked = larger.join(least, "a")
        links = written(linked.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                        F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
                        .select("x.a", "x.b").where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select("b", "b").distinct())
        before = now
