"""Tables that a job publishes in numbered versions, for its readers and for its own next run.

A run writes all of its tables to a folder of its own and then adds one line to
the list of commits. Until that line is there, none of the run's tables count,
so a run that breaks off leaves the version before it in force and can simply
be repeated. Nothing is overwritten or deleted; old versions can be archived
from outside.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "version BIGINT, folder STRING, committed_at TIMESTAMP"


class VersionedTables:
    """The versions under ``root``, a folder that all executors can reach. One run at a time may publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> list:
        """One small row per finished run, the oldest first."""
        try:
            found = self.spark.read.schema(_COMMITS).parquet(f"{self.root}/commits")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return found.orderBy("version").collect()

    def version(self) -> int:
        """The number of the latest version; 0 before the first."""
        return max((c["version"] for c in self._commits()), default=0)

    def read(self, name: str, schema: str) -> DataFrame:
        """Table ``name`` as of the latest version, or an empty one before the first."""
        commits = self._commits()
        if not commits:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{commits[-1]['folder']}/{name}")

    def history(self, name: str, schema: str) -> DataFrame:
        """What every version added to table ``name``, with its ``version``."""
        out = self.spark.createDataFrame([], f"{schema}, version BIGINT")
        commits = self._commits()
        if commits:
            numbers = self.spark.createDataFrame([(c["folder"], c["version"]) for c in commits], "_folder STRING, version BIGINT")
            rows = self.spark.read.schema(schema).parquet(*[f"{self.root}/{c['folder']}/{name}" for c in commits])
            folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
            out = rows.withColumn("_folder", folder).join(numbers, "_folder").drop("_folder")
        return out

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write ``tables`` as the next version and return its number."""
        version = self.version() + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        for name, table in tables.items():
            table.write.mode("errorifexists").parquet(f"{self.root}/{folder}/{name}")
        line = self.spark.createDataFrame([(version, folder)], "version BIGINT, folder STRING")
        line.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        if sum(c["version"] == version for c in self._commits()) > 1:
            raise RuntimeError(f"two runs published version {version} under {self.root} at the same time")
        return version

    def path(self, name: str) -> str:
        """Where table ``name`` of the latest version lies."""
        return f"{self.root}/{self._commits()[-1]['folder']}/{name}"
