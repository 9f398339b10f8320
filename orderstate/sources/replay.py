"""Replay a table as a stream: ordered slices delivered across restarts.

Historical data is fed to a streaming job the way it once arrived: the table
is cut into ranges of an order column, and each range is appended to the
stream's source folder before the job runs again from its checkpoint with an
``availableNow`` trigger. Every range therefore arrives as new files in a
later micro-batch, and every step is a stop and a resume from the checkpoint,
which is how a restartable job is run and checked.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderstate.session import work_dir

STATE_PARTITIONS_CONF = "orderstate.stream.statePartitions"


class Replay:
    """Folders of one replayed run: source, checkpoint and output."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.source = f"{self.root}/source"
        self.checkpoint = f"{self.root}/checkpoint"
        self.output = f"{self.root}/output"

    def slices(self, table: DataFrame, order: str, parts: int) -> list[DataFrame]:
        """``parts`` consecutive ranges of ``order`` (equal width over its span)."""
        row = table.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
        if row is None or row["lo"] is None:
            return [table]
        lo, hi = int(row["lo"]), int(row["hi"])
        width = max(1, math.ceil((hi - lo + 1) / parts))
        return [
            table.where((F.col(order) >= lo + i * width) & (F.col(order) < lo + (i + 1) * width))
            for i in range(parts)
        ]

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.source)

    def stream(self, schema) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(self.source)

    def state_partitions(self) -> int:
        """Partitions of a query's state: ``orderstate.stream.statePartitions``, else the cluster's cores.

        A stateful query fixes this number in its checkpoint at its first
        start; sizing it to the cores (not a session default meant for batch
        shuffles) keeps per-partition state stores few and busy.
        """
        value = self.spark.conf.get(STATE_PARTITIONS_CONF, None)
        return int(value) if value else self.spark.sparkContext.defaultParallelism

    def run(self, writer: DataStreamWriter, checkpoint: str | None = None) -> None:
        """Start from the checkpoint, drain what is available, stop.

        The number of state partitions holds for the query itself, which takes
        it over when it starts. The batch jobs that its micro-batches run keep
        the session's setting, else their tasks would grow with the input.
        """
        key = "spark.sql.shuffle.partitions"
        previous = self.spark.conf.get(key)
        self.spark.conf.set(key, str(self.state_partitions()))
        try:
            query = (
                writer.option("checkpointLocation", checkpoint or self.checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        finally:
            self.spark.conf.set(key, previous)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay_table(
    spark: SparkSession,
    table: DataFrame,
    order: str,
    build: Callable[[DataFrame, Replay], DataStreamWriter],
    name: str,
    parts: int = 3,
    between: Callable[[int, Replay], None] | None = None,
) -> Replay:
    """Replay ``table`` in ``parts`` ordered slices through the writer ``build`` returns.

    ``between(i, replay)`` runs after slice ``i`` has been processed (for
    example to change a side table before the next restart).
    """
    replay = Replay(spark, name)
    for i, part in enumerate(replay.slices(table, order, parts)):
        replay.append(part)
        replay.run(build(replay.stream(table.schema), replay))
        if between is not None:
            between(i, replay)
    return replay
