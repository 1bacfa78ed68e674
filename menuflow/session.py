"""Session settings and the shared working folder.

Jobs that write tables (the warehouse, marts, exports, stream checkpoints) put
them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
Only when that is unset, as in a local test run, is a private folder created.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from menuflow.sources.shared_files import make_folder

# Settings the jobs are written for: adaptive execution to size shuffles, split
# skewed join partitions and pick broadcast joins from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Rows of a shuffle partition: with some 150 bytes each while they are sorted, under a hundred MB.
SHUFFLE_ROWS = 500_000
# Bytes that a task reads, from files or from shuffles whose small parts were joined again. Both are
# compressed to some 5 to 20 bytes a row, so this too means no more than a few hundred MB in memory.
TASK_BYTES = 8 << 20


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "menuflow", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; sets a private one only when none is configured."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if context.getCheckpointDir() is None:
        root = root or tempfile.mkdtemp(prefix="menuflow-checkpoints-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def open_folders(spark: SparkSession, folders: int = 200) -> Iterator[None]:
    """Partitioned writes inside this block keep up to ``folders`` files open per task.

    Otherwise a task sorts all its rows by folder first, which takes memory and disk in
    proportion to them. Rows of further folders are still sorted.
    """
    with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", folders):
        yield


@contextmanager
def short_reads(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside this block read files in parts of ``TASK_BYTES``, since few bytes of a mart hold many rows."""
    with _setting(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES):
        yield


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside this block read and shuffle ``rows`` rows in parts that a task can sort and count in memory.

    A session's own number of partitions is only ever raised; adaptive execution joins small ones again, up to ``TASK_BYTES``.
    """
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with (
        _setting(spark, "spark.sql.shuffle.partitions", max(own, math.ceil(rows / SHUFFLE_ROWS))),
        _setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES),
        short_reads(spark),
    ):
        yield
