"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.common import free_name, uniform, written

#: Characters that mark up or decorate rather than tell.
SYMBOLS = "#*$%&|<>!"
BUCKETS = 4096


def readable_share(text: Column) -> Column:
    """A document's quality weight, 0.05 to 1: the fourth power of its share of characters that aren't symbols.

    Empty texts and nulls weigh 1.
    """
    share = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))  # an empty text has none
    return F.greatest(F.coalesce(F.pow(share, F.lit(4.0)), F.lit(1.0)), F.lit(0.05))


def sampling_key(weight: Column, *identity: Column, seed: int = 0) -> Column:
    """Exponentially distributed with rate ``weight``: rows in this order are a weighted sample."""
    return -F.log(uniform(*identity, seed=seed)) / weight


def source_targets(sizes: DataFrame, source: str, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's target by its weight, none above ``most`` times the source's size.

    Sources by code point, null last, take the weights in turn. What a full source can't
    take goes to the others by weight: all that aren't full have the same target for
    each unit of weight, the level.
    """
    order = Window.orderBy(F.col(source).asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
            .withColumn("most", F.col("source_size") * float(most))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    rising = Window.orderBy("full_at", F.col(source).asc_nulls_last())
    before = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy(F.lit(0))
    wanted = F.sum("source_size").over(everywhere) * float(share)
    level = (wanted - F.col("before")) / F.col("after")
    return (rows.withColumn("before", before).withColumn("after", after).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everywhere))
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .select(source, "source_size", "target"))


def sampling_plan(docs: DataFrame, source: str, size: str, key: str, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                  share: float = 1.5, most: float = 2.0) -> DataFrame:
    """For each source: source_size, target, epochs, and which keys are taken once more.

    Documents up to the key ``last_key``, and the one with ``closing_key``, fill what
    the complete epochs leave of the target. The running total over a source never
    meets in one task: sizes are summed by ranges of keys first, and only the range in
    which the target is reached is sorted.
    """
    facts = written(docs.select(F.col(f"`{source}`").alias("source"), F.col(f"`{size}`").alias("size"),
                                F.col(f"`{key}`").alias("key")), "mix-facts")
    sizes = written(facts.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sizes")
    targets = source_targets(sizes, "source", weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(targets.withColumn("epochs", epochs.cast("long"))
                      .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    ranged = facts.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * BUCKETS))
    by_key = Window.partitionBy("source").orderBy("range")
    reached = (ranged.groupBy("source", "range").agg(F.sum("size").alias("size"))
               .withColumn("up_to", F.sum("size").over(by_key))
               .join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
               .where("up_to >= rest and up_to - size < rest")
               .select(F.col("source").alias("s"), F.col("range").alias("r"), "rest",
                       (F.col("up_to") - F.col("size")).alias("before")))
    inside = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    last = (ranged.join(written(reached, "mix-ranges"), F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("up_to", F.col("before") + F.sum("size").over(inside))
            .groupBy("source")
            .agg(F.max(F.when(F.col("up_to") <= F.col("rest"), F.col("key"))).alias("last_key"),
                 F.first("range").alias("range"), F.first("rest").alias("rest"), F.first("before").alias("before"),
                 F.max(F.when(F.col("up_to") <= F.col("rest"), F.col("up_to"))).alias("filled")))
    last = written(last.select(F.col("source").alias("s"), F.coalesce("last_key", F.lit(0.0)).alias("last_key"),
                               "range", (F.col("rest") - F.coalesce("filled", "before")).alias("missing")), "mix-last")
    taken = (F.col("range") < F.col("last_range")) | (F.col("key") <= F.col("last_key"))
    # The document that comes nearest to what is still missing.
    off = F.abs(F.col("size") - F.col("missing"))
    closing = (ranged.join(last.withColumnRenamed("range", "last_range"), F.col("source").eqNullSafe(F.col("s")))
               .where(~taken & (off < F.col("missing")))
               .groupBy("source").agg(F.min_by("key", F.struct(off, "key")).alias("closing_key"))
               .withColumnRenamed("source", "c"))
    plan = (targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
            .join(closing, F.col("source").eqNullSafe(F.col("c")), "left")
            .select(F.col("source").alias("plan_source"), "source_size", "target", "epochs",
                    F.col("range").alias("last_range"), "last_key", "closing_key"))
    return written(plan, "mix-plan")


def mix(docs: DataFrame, source: str, size: str, key: str, **options) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes each document.

    Sources get targets by weight (see ``source_targets``). A target takes complete
    epochs of its source first; a weighted sample without replacement, in the order
    of ``key``, fills the rest, so no document is taken more than one time oftener
    than another of its source. ``options`` are those of ``sampling_plan``.

    A null source is a source. Documents of size 0 may be taken; they add nothing.
    Rows with equal keys share their fate. Columns of the same names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    plan = sampling_plan(docs, source, size, key, **options)
    renamed = {c: free_name(docs, c) for c in plan.columns if c not in ("source_size", "target")}
    plan = plan.withColumnsRenamed(renamed)
    at = {k: F.col(v) for k, v in renamed.items()}
    k = F.col(f"`{key}`")
    in_range = F.floor((1 - F.exp(-k)) * BUCKETS)
    more = (in_range < at["last_range"]) | (in_range == at["last_range"]) & (k <= at["last_key"]) | (k == at["closing_key"])
    return (docs.join(plan, F.col(f"`{source}`").eqNullSafe(at["plan_source"]))
            .withColumn("copies", at["epochs"] + F.coalesce(more, F.lit(False)).cast("long"))
            .drop(*renamed.values()))
