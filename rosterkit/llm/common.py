"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.session import checkpoint_root

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


#: Rows that a Python worker gets at once: whole texts can be long.
ROWS_AT_ONCE = 1000


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session now hands rows to Python workers in small batches."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder, with Parquet's ``options``, and read back.

    Cuts the lineage: what follows reads files that outlive any executor.
    """
    path = f"{checkpoint_root(df.sparkSession)}/rosterkit-llm/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*keys: Column, seed: int = 0) -> Column:
    """A number between 0 and 1, both excluded, that depends on the keys and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + F.lit(0.5)) / F.lit(float(2**53))
