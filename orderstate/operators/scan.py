"""Ordered scans over lanes that stay parallel when one lane is huge.

Counting "the n-th record of a lane", carrying the last write forward or
finding the first later match are prefix computations over an ordered lane.
A plain ``Window.partitionBy(lane).orderBy(order)`` puts a whole lane into
one task, and the lanes of these jobs are few and skewed (the whole stream,
four behaviours, three colours, one crawler account).

``scan`` splits every lane into ranges of its order (``bucket``, a
non-decreasing function of the order) and works in two levels:

1. a window over ``(lane, bucket)`` computes each row's value within its
   range;
2. a per-range summary (one row per lane and range, so small) is prefixed
   over the ranges of a lane, and joined back to add what came before.

The rows are shuffled on ``(lane, bucket)``. The summary is an aggregation
of the input, combined partially before a small shuffle; when copies must be
dropped, counts and sums first aggregate per record key (a narrow shuffle
spread by key) and carried values come from the windowed rows.
Its join back is a broadcast when adaptive execution measures it small, else
a sort-merge join that moves only the summary (the rows already sit on the
join keys). Redelivered copies of a
record share lane and bucket, so the same window also drops them without a
separate de-duplication shuffle. Scans that feed each other should be
separated by ``stage`` so the lineage stays linear.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstate.session import int_conf

ROWS_PER_BUCKET_CONF = "orderstate.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 250_000
MIN_BUCKETS_CONF = "orderstate.scan.minBuckets"

LANE = "_scan_lane"
_LANE = LANE
_UNB = Window.unboundedPreceding


class Rank:
    """1-based position of the row within its lane."""

    def __init__(self, name: str):
        self.name = name


class LaneSize:
    """Number of rows in the row's whole lane."""

    def __init__(self, name: str):
        self.name = name


class RunningSum:
    """Sum of ``expr`` (nulls count as 0) over the lane up to the row."""

    def __init__(self, name: str, expr: Column, inclusive: bool = True):
        self.name, self.expr, self.inclusive = name, expr, inclusive


class Prev:
    """``expr`` at the nearest earlier row where it is not null."""

    def __init__(self, name: str, expr: Column):
        self.name, self.expr = name, expr


class LastSeen:
    """``expr`` at the nearest row at or before this one where it is not null."""

    def __init__(self, name: str, expr: Column):
        self.name, self.expr = name, expr


class Next:
    """``expr`` at the nearest later row where it is not null."""

    def __init__(self, name: str, expr: Column):
        self.name, self.expr = name, expr


def range_bucket(
    spark: SparkSession,
    stats: DataFrame,
    key: Column,
    rows_per_bucket: int | None = None,
    within: Column | None = None,
) -> Column:
    """A bucket column that cuts the range of ``key`` into equal-width parts.

    ``key`` must be a numeric expression that never decreases along the
    order (for example the leading order column). The number of parts
    follows the row count, so each part holds about ``rows_per_bucket`` rows
    whatever the scale; ``stats`` only needs the key's column, so pass the
    raw table and let the scan prune everything else. The column's metadata
    hold the row count, by which ``lane_window`` deals the rows to tasks.

    Where the order begins with a whole number that many rows share, such as the
    clock of a micro-batch, pass it as ``within``: the rows of each of its values
    are cut by ``key``, which comes next in the order.
    """
    if rows_per_bucket is None:
        rows_per_bucket = int_conf(spark, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET)
    min_buckets = int_conf(spark, MIN_BUCKETS_CONF, spark.sparkContext.defaultParallelism)
    row = stats.select(key.alias("k")).agg(
        F.min("k").alias("lo"), F.max("k").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if row is None or row["lo"] is None:
        return F.lit(0).cast("long")
    lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    parts = max(min_buckets, math.ceil(n / max(rows_per_bucket, 1)), 1)
    width = max(1, math.ceil((hi - lo + 1) / parts))
    part = F.floor((key - F.lit(lo)) / F.lit(width)).cast("long")
    if within is not None:
        part = within * F.lit(parts) + part
    return part.alias("_range", metadata={ROWS: n})


RANGE = "_scan_range"
WHOLE = -(2**63)
ROWS = "rows"
ROWS_PER_TASK = 250_000
HOT_LANES_MAX = 200_000
TASKS_MAX = 10_000


def split_hot_lanes(df: DataFrame, lane: Sequence[str], bucket: str) -> tuple[DataFrame, bool]:
    """Add ``RANGE``: ``bucket`` for lanes above the range size, ``WHOLE`` for all others; also tell if any lane is split.

    Hot lanes are counted first (a partially aggregated pass); their list is
    at most rows / range size long and is broadcast only after checking it
    against ``HOT_LANES_MAX``. Beyond that every lane is cut into ranges.
    """
    spark = df.sparkSession
    whole, metadata = F.lit(WHOLE).cast("long"), df.schema[bucket].metadata
    limit = int_conf(spark, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET)
    keyed = df.withColumn(LANE, _lane_key(lane))
    hot = (
        keyed.groupBy(LANE)
        .agg(F.count(F.lit(1)).alias("_lane_rows"))
        .where(F.col("_lane_rows") > limit)
        .select(LANE, F.lit(True).alias("_hot"))
    )
    hot = stage(hot.limit(HOT_LANES_MAX + 1), spark, "hot-lanes")  # the rows are counted once
    found = hot.count()
    if found > HOT_LANES_MAX:
        return df.withColumn(RANGE, F.col(bucket)), True
    if found == 0:
        return df.withColumn(RANGE, whole.alias(RANGE, metadata=metadata)), False
    split = (
        keyed.join(F.broadcast(hot), LANE, "left")
        .withColumn(RANGE, F.when(F.col("_hot"), F.col(bucket)).otherwise(whole).alias(RANGE, metadata=metadata))
        .drop("_hot", LANE)
    )
    return split, True


def tmp(op: object, tag: str) -> str:
    return f"_s_{tag}_{op.name}"


def _lane_key(lane: Sequence[str]) -> Column:
    # A struct is never null and compares nulls as equal, so a null key is
    # its own lane and the join back needs no null-safe rewrite (which would
    # change the partitioning and cost a second shuffle of the rows).
    if not lane:
        return F.lit(0)
    return F.struct(*[F.col(c) for c in lane])


def _dealt(df: DataFrame, lane: Sequence[str], bucket: str, *by: str) -> DataFrame:
    # The key of a single lane is a constant, which Spark drops from windows and
    # groups; dealing by it too would not count as their partitioning.
    by = [*([LANE] if lane else []), bucket, *by]
    tasks = math.ceil(df.schema[bucket].metadata.get(ROWS, 0) / ROWS_PER_TASK)
    return df.repartition(min(tasks, TASKS_MAX), *by) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def lane_window(
    df: DataFrame, lane: Sequence[str], order: Sequence[str], bucket: str, dedup_key: str | None = None,
    descending: bool = False,
) -> tuple[DataFrame, Window]:
    """Add the lane key column and return the window over ``(lane, bucket)`` in ``order``.

    With ``dedup_key`` (the last order column) redelivered copies, which sit
    next to each other in that window, are dropped.

    Large inputs are dealt to tasks by their number of rows. Left to its target
    size in bytes, Spark would give one task many millions of these narrow rows
    to sort.
    """
    order = list(order)
    if dedup_key is not None and order[-1] != dedup_key:
        raise ValueError("dedup_key must be the last order column")
    data = df.withColumn(LANE, _lane_key(lane))
    data = _dealt(data, lane, bucket)
    w = Window.partitionBy(LANE, bucket).orderBy(*[F.col(c).desc() if descending else F.col(c) for c in order])
    if dedup_key is not None:
        same = F.lag(dedup_key).over(w) == F.col(dedup_key)
        data = (
            data.withColumn("_scan_copy", F.coalesce(same, F.lit(False)))
            .where(~F.col("_scan_copy"))
            .drop("_scan_copy")
        )
    return data, w


def scan(
    df: DataFrame,
    lane: Sequence[str],
    order: Sequence[str],
    bucket: str,
    ops: Sequence[object],
    dedup_key: str | None = None,
    many_lanes: bool = False,
) -> DataFrame:
    """Add the columns described by ``ops`` to every row of ``df``.

    ``lane`` columns group rows (null is its own lane; empty means one lane
    for the whole table), ``order`` is a total order within a lane and
    ``bucket`` a column that never decreases along it. With ``dedup_key``,
    rows equal in that key are treated as copies and kept once; the key must
    then be the last order column.

    ``many_lanes`` is for lanes such as users: most are small, a few are
    hot. Only lanes above the range size are cut into ranges and summarised;
    the others stay whole, and the values within them are their result.
    """
    order = list(order)
    original_columns = [c for c in df.columns if c != _LANE]
    split = True
    if many_lanes and lane:
        df, split = split_hot_lanes(df, lane, bucket)
        bucket = RANGE
    parts = [_LANE, bucket]
    # Looking ahead alone needs the rows in descending order only: one sort.
    ahead = all(isinstance(op, Next) for op in ops)
    data, w = lane_window(df, lane, order, bucket, dedup_key, descending=ahead)
    base_columns = original_columns
    ordering = [F.col(c) for c in order]
    w_desc = Window.partitionBy(*parts).orderBy(*[F.col(c).desc() for c in order])

    local: list[Column] = []
    # Summary inputs are evaluated on the input rows: "_o" is the order and
    # each op's value gets its own column.
    inputs: dict[str, Column] = {"_o": F.struct(*ordering)}
    summary: list[Column] = []
    need_count = any(isinstance(op, (Rank, LaneSize)) for op in ops)
    if need_count:
        summary.append(F.count(F.lit(1)).alias("_s_rows"))
    for op in ops:
        value_col = tmp(op, "v")
        if isinstance(op, Rank):
            local.append(F.row_number().over(w).alias(tmp(op, "l")))
        elif isinstance(op, RunningSum):
            value = F.coalesce(op.expr, F.lit(0))
            frame = w.rowsBetween(_UNB, 0 if op.inclusive else -1)
            local.append(F.coalesce(F.sum(value).over(frame), F.lit(0)).alias(tmp(op, "l")))
            inputs[value_col] = value
            summary.append(F.sum(value_col).alias(tmp(op, "b")))
        elif isinstance(op, (Prev, LastSeen)):
            frame = w.rowsBetween(_UNB, -1 if isinstance(op, Prev) else 0)
            local.append(F.last(op.expr, ignorenulls=True).over(frame).alias(tmp(op, "l")))
            inputs[value_col] = op.expr
            v = F.col(value_col)
            summary.append(F.max_by(v, F.when(v.isNotNull(), F.col("_o"))).alias(tmp(op, "b")))
        elif isinstance(op, Next):
            frame = w_desc.rowsBetween(_UNB, -1)
            local.append(F.last(op.expr, ignorenulls=True).over(frame).alias(tmp(op, "l")))
            inputs[value_col] = op.expr
            v = F.col(value_col)
            summary.append(F.min_by(v, F.when(v.isNotNull(), F.col("_o"))).alias(tmp(op, "b")))
        elif not isinstance(op, LaneSize):
            raise TypeError(f"unknown scan op {op!r}")
    if local:
        data = data.select("*", *local)
    if not summary:
        return data.drop(_LANE)
    if not split:
        # Every lane lies in one range, so the values within ranges are the result.
        size = F.count(F.lit(1)).over(Window.partitionBy(*parts))
        values = [size if isinstance(op, LaneSize) else F.col(tmp(op, "l")) for op in ops]
        values = [v.cast("long") if isinstance(op, (LaneSize, Rank)) else v for op, v in zip(ops, values, strict=True)]
        kept = [F.col(c) for c in base_columns if c not in {op.name for op in ops}]
        return data.select(*kept, *[v.alias(op.name) for op, v in zip(ops, values, strict=True)])

    # The per-range summary is an aggregation of the input, not of the
    # windowed rows: no sort, and it combines partially before a small
    # shuffle. With copies to drop and only counts or sums to take, a first
    # hash aggregation per record key keeps one copy (copies are equal).
    # Carried values (possibly structs, which would force sort-based
    # aggregation) are taken from the windowed rows instead, over the narrow
    # columns they need.
    primitive = all(isinstance(op, (Rank, LaneSize, RunningSum)) for op in ops)
    if dedup_key is not None and not primitive:
        source = data.select(*parts, *[c.alias(n) for n, c in inputs.items()])
    else:
        source = df.withColumn(_LANE, _lane_key(lane)).select(
            *parts, *([dedup_key] if dedup_key is not None else []), *[c.alias(n) for n, c in inputs.items()]
        )
        if dedup_key is not None:
            firsts = [F.first(n).alias(n) for n in inputs if n != "_o"]
            source = _dealt(source, lane, bucket, dedup_key).groupBy(*parts, dedup_key).agg(F.count(F.lit(1)).alias("_copies"), *firsts)
    if bucket == RANGE:
        source = source.where(F.col(RANGE) != WHOLE)
    per_bucket = source.groupBy(*parts).agg(*summary)
    wl = Window.partitionBy(_LANE).orderBy(bucket)
    wl_desc = Window.partitionBy(_LANE).orderBy(F.col(bucket).desc())
    before = wl.rowsBetween(_UNB, -1)
    offsets = []
    for op in ops:
        if isinstance(op, Rank):
            offsets.append(F.coalesce(F.sum("_s_rows").over(before), F.lit(0)).alias(tmp(op, "o")))
        elif isinstance(op, LaneSize):
            offsets.append(F.sum("_s_rows").over(Window.partitionBy(_LANE)).alias(tmp(op, "o")))
        elif isinstance(op, RunningSum):
            offsets.append(
                F.coalesce(F.sum(tmp(op, "b")).over(before), F.lit(0)).alias(tmp(op, "o"))
            )
        elif isinstance(op, (Prev, LastSeen)):
            offsets.append(F.last(tmp(op, "b"), ignorenulls=True).over(before).alias(tmp(op, "o")))
        elif isinstance(op, Next):
            offsets.append(
                F.last(tmp(op, "b"), ignorenulls=True)
                .over(wl_desc.rowsBetween(_UNB, -1))
                .alias(tmp(op, "o"))
            )
    # The summary grows with the number of ranges (and lanes), so it is not
    # broadcast blindly: adaptive execution measures it at run time and
    # broadcasts it under its threshold, else joins by sort-merge, where only
    # the summary moves because the rows already sit on the join keys.
    offsets_df = per_bucket.select(*parts, *offsets)
    joined = data.join(offsets_df, parts, "left" if bucket == RANGE else "inner")

    out = []
    for op in ops:
        if isinstance(op, (Rank, RunningSum)):
            out.append((F.coalesce(tmp(op, "o"), F.lit(0)) + F.col(tmp(op, "l"))).alias(op.name))
        elif isinstance(op, LaneSize):
            whole = [F.count(F.lit(1)).over(Window.partitionBy(*parts))] if bucket == RANGE else []
            out.append(F.coalesce(tmp(op, "o"), *whole).alias(op.name))
        else:
            out.append(F.coalesce(F.col(tmp(op, "l")), F.col(tmp(op, "o"))).alias(op.name))
    keep = [c for c in base_columns if c not in {op.name for op in ops}]
    return joined.select(*[F.col(c) for c in keep], *out)


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as parquet to a fresh folder under the shared state root and read it back.

    Chained scans would otherwise recompute every earlier scan in each of
    their two branches; a written stage cuts the lineage, survives the loss
    of executors and lets later readers prune columns.
    """
    from orderstate.session import work_dir

    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
