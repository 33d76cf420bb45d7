"""Writing table state so that readers only ever see what was committed.

A table is a folder of parts, each written once: ``<name>/<number>-<mark>-<attempt>``.
A part counts once its write committed (Spark writes ``_SUCCESS`` last). All paths go
through Hadoop's file system, so a path means the same to the driver and to Spark.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


#: Tables are kept for many runs and read in part, so small files count for more than fast writes.
COMPRESSION = "zstd"


def write_full_refresh(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """First build or rebuild: ignore earlier state and write the whole result."""
    df.write.mode("overwrite").format(fmt).option("parquet.compression", COMPRESSION).save(path)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed_folders(spark: SparkSession, path: str, known: frozenset[str] | set[str] = frozenset()) -> list[str]:
    """Names of the folders directly below ``path`` whose write committed, in order.

    Those whose paths are ``known`` to have committed aren't asked again.
    """
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder))
    return [name for name in names
            if f"{path}/{name}" in known or fs.exists(_file_system(spark, f"{path}/{name}/_SUCCESS")[1])]


def file_stamps(spark: SparkSession, *paths: str) -> tuple:
    """Name, size and time of every file of the given tables; changes whenever their data does."""
    stamps = []
    for path in paths:
        fs, folder = _file_system(spark, path)
        if fs.exists(folder):
            stamps += [(s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(folder)]
    return tuple(sorted(stamps))


@dataclass(frozen=True, order=True)
class Part:
    """A committed part: its number within the table, and up to which load it goes."""

    number: int
    mark: int
    path: str


#: Folders of parts that are known to have committed; unlike other folders, a part never changes after that.
_COMMITTED: set[str] = set()


def parts(spark: SparkSession, table_path: str) -> list[Part]:
    """The committed parts of a table; of several attempts at one number, the first by name."""
    found: dict[int, Part] = {}
    for name in committed_folders(spark, table_path, _COMMITTED):
        _COMMITTED.add(f"{table_path}/{name}")
        number, mark, _ = name.split("-")
        found.setdefault(int(number), Part(int(number), int(mark), f"{table_path}/{name}"))
    return sorted(found.values())


#: Folders of the parts that this process has written, and may therefore remove.
_WRITTEN: set[str] = set()


def write_part(df: DataFrame, table_path: str, number: int, mark: int = 0) -> Part:
    """Write ``df`` as a new part; an attempt that failed before stays unread beside it."""
    path = f"{table_path}/{number:08d}-{mark:08d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path, compression=COMPRESSION)
    _WRITTEN.add(path)
    return Part(number, mark, path)


def remove_written(spark: SparkSession, root: str, needed: set[str]) -> None:
    """Remove the parts below ``root`` that this process has written and that aren't ``needed``."""
    for path in sorted(path for path in _WRITTEN if path.startswith(f"{root}/") and path not in needed):
        fs, folder = _file_system(spark, path)
        fs.delete(folder, True)
        _WRITTEN.discard(path)
        _COMMITTED.discard(path)


def stored_bytes(spark: SparkSession, part: Part) -> int:
    """Size of a part's files."""
    fs, folder = _file_system(spark, part.path)
    return fs.getContentSummary(folder).getLength()
