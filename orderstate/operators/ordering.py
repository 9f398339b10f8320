"""Running counts, every-Nth triggers, fixed-size chunks and counter resume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstate.operators.scan import LaneSize, Rank, scan


def running_count(
    df: DataFrame,
    order: Sequence[str],
    bucket: str,
    lane: Sequence[str] = (),
    name: str = "running_count",
    offset: str | None = None,
    dedup_key: str | None = None,
) -> DataFrame:
    """Each row's 1-based position within its lane, plus an optional per-row offset column."""
    out = scan(df, lane, order, bucket, [Rank(name)], dedup_key=dedup_key)
    if offset is not None:
        out = out.withColumn(name, F.col(name) + F.coalesce(F.col(offset), F.lit(0)))
    return out


def every_nth(pos: str, n: int):
    """Trigger flag: rows n, 2n, ... of a lane."""
    return (F.col(pos) % F.lit(n)) == 0


def chunk_rows(
    df: DataFrame,
    order: Sequence[str],
    bucket: str,
    size: int = 500,
    lane: Sequence[str] = (),
    dedup_key: str | None = None,
    pos: str = "pos",
) -> DataFrame:
    """Cut each lane into chunks of ``size`` rows in order.

    Adds ``pos``, ``chunk_id = (pos - 1) div size`` and ``complete``: whether
    the row's chunk holds ``size`` rows. Only a lane's last chunk can be
    incomplete; its rows are the ones a threshold sink still holds.
    """
    out = scan(df, lane, order, bucket, [Rank(pos), LaneSize("_lane_rows")], dedup_key=dedup_key)
    chunk = F.floor((F.col(pos) - 1) / size).cast("long")
    return (
        out.withColumn("chunk_id", chunk)
        .withColumn("complete", F.col("chunk_id") < F.floor(F.col("_lane_rows") / size))
        .drop("_lane_rows")
    )


def resume_offsets(saved: DataFrame) -> DataFrame:
    """Starting count of each lane from the partial counts saved at its latest checkpoint.

    ``saved`` has ``checkpoint_id, lane, subtask, partial_count``; copies of a
    saved row count once. A null lane (the whole stream) is kept as its own lane.
    """
    rows = saved.dropDuplicates(["checkpoint_id", "lane", "subtask"])
    latest = F.max("checkpoint_id").over(Window.partitionBy("lane"))
    return (
        rows.withColumn("_latest", latest)
        .where(F.col("checkpoint_id") == F.col("_latest"))
        .groupBy("lane")
        .agg(
            F.max("checkpoint_id").alias("checkpoint_id"),
            F.count_distinct("subtask").alias("subtasks"),
            F.sum("partial_count").cast("long").alias("offset"),
        )
    )


def continue_chunks(
    rows: DataFrame, released: DataFrame, order: Sequence[str], bucket: str, lane: Sequence[str] = (), size: int = 500
) -> DataFrame:
    """Chunk ``rows``, each lane's first chunk numbered after those it has ``released``.

    ``rows`` are the ones that the run before held back and all new ones;
    ``released`` has each lane with the number of ``chunks`` that are out. Adds
    ``chunk_id`` and ``complete``; rows that are not complete are held for the
    next run.
    """
    key = F.struct(*[F.col(c) for c in lane]) if lane else F.lit(0)
    out = chunk_rows(rows, order, bucket, size, lane=lane, dedup_key=order[-1])
    before = released.select(key.alias("_lane"), "chunks")
    return (
        out.withColumn("_lane", key)
        .join(before, "_lane", "left")
        .withColumn("chunk_id", F.col("chunk_id") + F.coalesce("chunks", F.lit(0)))
        .drop("_lane", "chunks", "pos")
    )
