"""Complete versions of both marts, published together for charts that must not see a refresh half done.

A refresh rewrites the warehouse's own marts in place. Publishing writes a copy of both into
a folder of its own, which never changes again, and only then adds the version to the list of
versions. A reader takes the latest version in the list, so it gets all of one version or all
of the next. Earlier versions stay readable; the library removes none.

A branch of a warehouse only adds rows. If the marts of its base are published, its own version
consists of their folder and one with the added rows, so nothing is written twice.

A folder is divided by order month, however many deliveries the month came in. The marts are
too, so their rows are copied without moving them between tasks. One job at a time may publish.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menuflow.session import open_folders, short_reads
from menuflow.sources.warehouse import INGREDIENT_USAGE, LINE_SALES, MART_SCHEMAS, WarehouseStore

VERSIONS_SCHEMA = "version bigint, folder string"


class MartVersions:
    """The published versions under ``root``, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, store: WarehouseStore, base_version: int | None = None) -> int:
        """Publish the marts as the warehouse holds them now; returns the version's number.

        ``base_version`` is the version that holds the marts of the warehouse that ``store`` is a branch of.
        """
        version = (self.latest() or 0) + 1
        folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
        read = store.read_mart if base_version is None else store.added_to_mart
        with open_folders(self.spark), short_reads(self.spark):
            for mart in (LINE_SALES, INGREDIENT_USAGE):
                read(mart).write.partitionBy("year_month").parquet(f"{self.root}/{folder}/{mart}")
        folders = [*([] if base_version is None else self._folders(base_version)), folder]
        # A single file, which storage shows whole or not at all.
        entry = self.spark.createDataFrame([(version, f) for f in folders], VERSIONS_SCHEMA).coalesce(1)
        entry.write.mode("append").parquet(f"{self.root}/published")
        return version

    def published(self) -> DataFrame:
        """(version, folder) of every complete version, a row for each of its folders."""
        try:
            return self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.root}/published")
        except AnalysisException:
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)

    def latest(self) -> int | None:
        return self.published().agg(F.max("version")).first()[0]

    def _folders(self, version: int | None) -> list[str]:
        found = self.published().where(F.col("version") == version).collect()
        if not found:
            raise LookupError(f"no version {version} of the marts is published under {self.root}")
        return [r.folder for r in found]

    def marts(self, version: int | None = None) -> dict[str, DataFrame]:
        """Both marts by name, of one version: the latest unless told otherwise."""
        folders = self._folders(self.latest() if version is None else version)
        return {
            mart: reduce(
                DataFrame.unionByName,
                [self.spark.read.schema(MART_SCHEMAS[mart]).parquet(f"{self.root}/{folder}/{mart}") for folder in folders],
            )
            for mart in (LINE_SALES, INGREDIENT_USAGE)
        }
