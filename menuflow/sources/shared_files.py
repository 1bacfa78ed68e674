"""Listing and moving files on whatever storage Spark itself reads: a shared disk, HDFS or an object store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or folder of a listing."""

    path: str
    length: int
    modified: datetime
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]


def _path(spark: SparkSession, path: str):
    """The path as an object of the storage layer, with its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, system = _path(spark, path)
    return system.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    target, system = _path(spark, path)
    system.mkdirs(target)


def listing(spark: SparkSession, folder: str) -> list[Entry]:
    """What lies directly in ``folder``, by name; nothing if there is no such folder. Hidden files are left out."""
    target, system = _path(spark, folder)
    if not system.exists(target):
        return []
    entries = [
        Entry(s.getPath().toString(), s.getLen(), datetime.fromtimestamp(s.getModificationTime() / 1000, timezone.utc), s.isDirectory())
        for s in system.listStatus(target)
    ]
    return sorted((e for e in entries if not e.name.startswith((".", "_"))), key=lambda e: e.name)


def stamp(spark: SparkSession, path: str, moment: datetime) -> None:
    """Set a file's modification time, where the storage keeps one."""
    target, system = _path(spark, path)
    system.setTimes(target, int(moment.timestamp() * 1000), -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the new name must be free. Folders above it are made."""
    old, system = _path(spark, source)
    new, _ = _path(spark, target)
    system.mkdirs(new.getParent())
    if system.exists(new) or not system.rename(old, new):
        raise FileExistsError(f"cannot move {source} to {target}")
