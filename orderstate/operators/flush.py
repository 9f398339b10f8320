"""Count-triggered flushes and count windows.

A flush buffers a key's records and, at every n-th record of its lane,
emits an aggregate of the buffer and clears it. The lane is the set of rows
that share the trigger counter: the key itself, or the whole stream. The
trigger record itself is dropped by default (``include_trigger`` keeps it as
the last row of its segment).

The plan: rank rows in their lane (a parallel ordered scan), flag triggers,
give every row the number of earlier triggers of its key (its segment), and
aggregate per (key, segment). Segments are contiguous, so partial
aggregation before the shuffle collapses them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstate.operators.scan import Rank, RunningSum, scan

Agg = tuple[Callable[[Column], Column], Column]


def flush_every(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: str,
    n: int,
    aggs: dict[str, Agg],
    whole_stream: bool = False,
    include_trigger: bool = False,
    dedup_key: str | None = None,
    stage=None,
) -> DataFrame:
    """One row per trigger: key, ``trigger_<c>`` for each order column, ``trigger_pos``, aggregates.

    ``aggs`` maps an output name to ``(aggregate, value)``; the aggregate
    receives ``value`` masked to null outside the segment, so any built-in
    or user aggregate (sum, max, avg, a reducer) plugs in. ``stage``, when
    given, materializes the ranked rows between the two scans of a
    whole-stream flush.
    """
    lane = [] if whole_stream else [key]
    ranked = scan(df, lane, order, bucket, [Rank("_pos")], dedup_key=dedup_key, many_lanes=not whole_stream)
    ranked = ranked.withColumn("_trig", (F.col("_pos") % n) == 0)
    if whole_stream:
        if stage is not None:
            ranked = stage(ranked)
        ranked = scan(
            ranked, [key], ["_pos"], bucket,
            [RunningSum("_seg", F.col("_trig").cast("int"), inclusive=False)],
            many_lanes=True,
        )
    else:
        ranked = ranked.withColumn("_seg", F.floor((F.col("_pos") - 1) / n).cast("long"))
    in_seg = F.lit(True) if include_trigger else ~F.col("_trig")
    outputs = [fn(F.when(in_seg, value)).alias(name) for name, (fn, value) in aggs.items()]
    trig = [
        F.max(F.when(F.col("_trig"), F.col(c))).alias(f"trigger_{c}") for c in order if c != "pos"
    ]
    return (
        ranked.groupBy(key, "_seg")
        .agg(*trig, F.max(F.when(F.col("_trig"), F.col("_pos"))).alias("trigger_pos"), *outputs)
        .where(F.col("trigger_pos").isNotNull())
        .drop("_seg")
    )


def ordered_values(order: str, value: Column) -> Agg:
    """Aggregate that lists ``value`` in ``order``, nulls kept in place."""

    def collect(masked: Column) -> Column:
        items = F.collect_list(F.when(masked.isNotNull(), F.struct(F.col(order).alias("o"), masked.getField("v").alias("v"))))
        return F.transform(F.array_sort(items), lambda x: x.getField("v"))

    return collect, F.struct(value.alias("v"))


def count_window_avg(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: str,
    value: str,
    n: int = 2,
    dedup_key: str | None = None,
) -> DataFrame:
    """Integer mean (truncated toward zero) of each run of ``n`` consecutive rows of a key.

    Windows start at a key's first row; an incomplete last window emits
    nothing. Null values are skipped by the mean; all-null gives null.
    Output: key, ``end_<last order column>``, ``avg``.
    """
    last = order[-1]
    ranked = scan(df, [key], order, bucket, [Rank("_pos")], dedup_key=dedup_key, many_lanes=True)
    win = F.floor((F.col("_pos") - 1) / n).cast("long")
    grouped = (
        ranked.groupBy(key, win.alias("_win"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(last).alias(f"end_{last}"),
            F.sum(value).cast("long").alias("_sum"),
            F.count(value).cast("long").alias("_cnt"),
        )
        .where(F.col("_rows") == n)
    )
    return grouped.select(
        key, f"end_{last}",
        F.when(F.col("_cnt") > 0, F.expr("_sum div _cnt")).alias("avg"),
    )


def accumulate(value: Column, parts: dict[str, Callable[[Column], Column]], finish: Callable[[dict[str, Column]], Column]) -> Agg:
    """A user aggregate made of built-in ``parts``, whose results ``finish`` puts together.

    Tasks combine the parts before the shuffle, so a long segment never has to
    be gathered. Prefer it to ``fold_values`` wherever order does not matter.
    """
    return lambda masked: finish({name: part(masked) for name, part in parts.items()}), value


def fold_values(order: str, value: Column, zero: Column, merge, finish=None) -> Agg:
    """A user reducer or accumulator as a flush aggregate.

    The segment's values are folded in ``order`` with ``merge(acc, x)`` from
    ``zero``, then ``finish(acc)``; nulls are skipped. The fold walks the
    segment as one list: with one lane per key a segment holds at most
    ``n - 1`` rows, but a whole-stream segment of a rare key can be long, so
    prefer built-in aggregates (which combine partially) there.
    """

    def run(masked: Column) -> Column:
        items = F.array_sort(F.collect_list(F.when(masked.getField("v").isNotNull(), F.struct(F.col(order).alias("o"), masked.getField("v").alias("v")))))
        values = F.transform(items, lambda x: x.getField("v"))
        if finish is None:
            return F.aggregate(values, zero, merge)
        return F.aggregate(values, zero, merge, finish)

    return run, F.struct(value.alias("v"))
