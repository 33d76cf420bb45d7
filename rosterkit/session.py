"""Session settings and the shared folder that holds written state.

Incremental state, lineage cuts and streaming checkpoints all live below the
folder the cluster names in ``spark.checkpoint.dir``. The library never invents a
machine-local folder on a cluster; only a local-mode session without that setting
gets a fresh temporary folder, which is what tests and notebooks use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall-clock timestamps, ANSI casts (a bad value is
# an error, never a silent NULL), adaptive execution for skewed keys and small
# shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "rosterkit",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder; any
    other session without it is an error, because state written to one machine's
    disk would not survive losing that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rosterkit jobs")
        root = tempfile.mkdtemp(prefix="rosterkit-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    folder = f"{root}/rosterkit/{label}-{uuid.uuid4().hex[:12]}"
    if folder.startswith("/") or folder.startswith("file:"):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder


def side_by_side(spark: SparkSession, **tasks: Callable[[], object]) -> None:
    """Run independent tasks at the same time, each in the scheduler pool of its name.

    All of them end before an error of any is raised. The pools share a cluster evenly
    where ``spark.scheduler.mode`` is FAIR; otherwise jobs take turns as they come.
    """
    def pooled(name: str, task: Callable[[], object]) -> Callable[[], object]:
        def run():
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
            return task()
        return inheritable_thread_target(spark)(run)

    if tasks:
        with ThreadPoolExecutor(len(tasks)) as threads:
            running = [threads.submit(pooled(name, task)) for name, task in tasks.items()]
        for task in running:
            task.result()
