"""Keyed state that expires or is overwritten: latest values, TTL counters and lookups.

Expiry follows a time column of the data, never the wall clock, so a replay
gives the same answer. A value written at time w is live at time t when
``t - w < ttl``; equality counts as expired.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstate.operators.scan import LANE, LastSeen, Prev, Rank, lane_window, scan

Stage = Callable[[DataFrame], DataFrame]


def latest_value(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key (null is its own key), the ``values`` of its last row in ``order``.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs
    one row per task, not one task.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key).agg(last.alias("_last")).select(*key, *[F.col(f"_last.{c}").alias(c) for c in values])


def ttl_counts(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: str,
    time: str,
    ttl: int,
    name: str = "count",
    dedup_key: str | None = None,
    weight: str | None = None,
    ends: Sequence[str] | None = None,
) -> DataFrame:
    """Expiring counter per key, renewed by every row: each row's count after it is applied.

    The count restarts at 1 on a key's first row and whenever the gap to the
    key's previous row is at least ``ttl``; otherwise it is the previous
    count plus 1. This is not a sliding-window count.

    One ordered pass over ``(key, bucket)`` finds restarts inside each
    range. A per-range summary (rows, first and last time, where its last
    inner restart leaves the count) is carried over the ranges of a key with
    window functions on that small table: a range's first row restarts when
    the previous range's last time is ``ttl`` or more behind, and the count
    at the end of a range is either what follows its last restart or the
    previous range's end count plus its rows. Joining that back completes
    every row without a second pass over the rows.

    ``weight`` (a column, default 1 per row) lets a row stand for several:
    a carried counter enters as one row weighing its count, so a stream can
    continue counters from an earlier micro-batch.

    With ``ends`` a column ``_ends`` marks the rows that are followed, in their
    key and range, by another value of these columns or by no row. The last row
    of every key and value is among them, so whoever looks for it need not sort
    all rows again.
    """
    order = list(order)
    ordering = F.struct(*[F.col(c) for c in order])
    data, w = lane_window(df, key, order, bucket, dedup_key)
    gap = F.col(time) - F.lag(time).over(w)
    upto_row = w.rowsBetween(Window.unboundedPreceding, 0)
    size = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    # _i: weight so far in the range; _lr: weight before the latest restart.
    data = (
        data.withColumn("_wt", size)
        .withColumn("_i", F.sum("_wt").over(upto_row))
        .withColumn("_inner", F.coalesce(gap >= F.lit(ttl), F.lit(False)))
        .withColumn("_lr", F.last(F.when(F.col("_inner"), F.col("_i") - F.col("_wt")), ignorenulls=True).over(upto_row))
    )
    if ends is not None:
        end = F.lead(F.lit(True)).over(w).isNull()
        for c in ends:
            end = end | ~F.lead(c).over(w).eqNullSafe(F.col(c))
        data = data.withColumn("_ends", end)
    per_range = data.groupBy(LANE, bucket).agg(
        F.sum("_wt").alias("_n"),
        F.min_by(F.col(time), ordering).alias("_first_t"),
        F.max_by(F.col(time), ordering).alias("_last_t"),
        F.max("_lr").alias("_last_inner"),
    )
    wl = Window.partitionBy(LANE).orderBy(bucket)
    upto = wl.rowsBetween(Window.unboundedPreceding, 0)
    prev_t = F.lag("_last_t").over(wl)
    ranges = (
        per_range.withColumn("_head", prev_t.isNull() | ((F.col("_first_t") - prev_t) >= F.lit(ttl)))
        .withColumn("_rows", F.sum("_n").over(upto))
        .withColumn(
            "_reset",
            F.when(F.col("_last_inner").isNotNull(), F.col("_n") - F.col("_last_inner")).when(
                F.col("_head"), F.col("_n")
            ),
        )
    )
    # Count at a range's end = value at the last reset range + rows added since.
    base = F.last(F.when(F.col("_reset").isNotNull(), F.col("_reset") - F.col("_rows")), ignorenulls=True).over(upto)
    ranges = ranges.withColumn("_end", base + F.col("_rows"))
    ranges = ranges.select(
        LANE, bucket, "_head", F.coalesce(F.lag("_end").over(wl), F.lit(0)).alias("_before")
    )
    joined = data.join(ranges, [LANE, bucket])
    count = (
        F.when(F.col("_lr").isNotNull(), F.col("_i") - F.col("_lr"))
        .when(F.col("_head"), F.col("_i"))
        .otherwise(F.col("_before") + F.col("_i"))
    )
    keep = [c for c in df.columns if c not in (LANE, name)] + (["_ends"] if ends is not None else [])
    return joined.select(*keep, count.cast("long").alias(name))


def ttl_lookup(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: str,
    time: str,
    value: str,
    is_write: str,
    is_read: str,
    ttl: int,
    renew_on_read: bool = False,
    name: str = "state_value",
    dedup_key: str | None = None,
    stage: Stage | None = None,
) -> DataFrame:
    """At each read row, the value of the key's latest earlier write if it is still live.

    Without renewal only writes start the clock. With ``renew_on_read`` each
    successful read restarts it: a read sees the latest write w when no gap
    of ``ttl`` or more separates consecutive accesses (w and the reads after
    it) up to this read; once expired the value stays gone until the next
    write. Rows that neither read nor write are ignored. Returns read rows
    with ``name`` added.
    """
    rows = df.where(F.col(is_write) | F.col(is_read))
    write = F.when(F.col(is_write), F.struct(F.col(time).alias("t"), F.col(value).alias("v")))
    if not renew_on_read:
        out = scan(rows, key, order, bucket, [Prev("_w", write)], dedup_key=dedup_key, many_lanes=True)
        live = (F.col(time) - F.col("_w.t")) < F.lit(ttl)
        return out.where(F.col(is_read)).withColumn(name, F.when(live, F.col("_w.v"))).drop("_w")
    first = scan(
        rows, key, order, bucket, [Rank("_p"), Prev("_prev_t", F.col(time))], dedup_key=dedup_key, many_lanes=True
    )
    first = first.withColumn(
        "_break", F.coalesce((F.col(time) - F.col("_prev_t")) >= F.lit(ttl), F.lit(False))
    )
    if stage is not None:
        first = stage(first)
    write_at = F.when(F.col(is_write), F.struct(F.col("_p").alias("p"), F.col(value).alias("v")))
    second = scan(
        first, key, order, bucket,
        [Prev("_w", write_at), LastSeen("_last_break", F.when(F.col("_break"), F.col("_p")))],
        many_lanes=True,
    )
    live = F.col("_w").isNotNull() & (
        F.col("_last_break").isNull() | (F.col("_last_break") <= F.col("_w.p"))
    )
    return (
        second.where(F.col(is_read))
        .withColumn(name, F.when(live, F.col("_w.v")))
        .drop("_w", "_p", "_prev_t", "_break", "_last_break")
    )


def live_at_end(
    counts: DataFrame, key: Sequence[str], order: Sequence[str], time: str, count: str, ttl: int, end_time: int
) -> DataFrame:
    """Counters still live at ``end_time``: per key, the last row's count if younger than ``ttl``.

    The last row per key comes from a partially aggregated ``max_by``, so a
    hot key costs one row per task before the shuffle.
    """
    last = F.max_by(F.struct(F.col(count).alias("c"), F.col(time).alias("t")), F.struct(*[F.col(c) for c in order]))
    return (
        counts.groupBy(*key)
        .agg(last.alias("_last"))
        .where((F.lit(end_time) - F.col("_last.t")) < F.lit(ttl))
        .select(*key, F.col("_last.c").alias(count), F.col("_last.t").alias(f"last_{time}"))
    )
