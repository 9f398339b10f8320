"""Periodic snapshots of expiring per-category counters.

At every n-th row of a lane, report the counters of the trigger row's key
(its behaviour) that are still live at the trigger's time, including the
trigger row itself. Nothing is cleared by a report.

The plan never materializes a per-row copy of the counter map. Each key's
rows are cut into *epochs*: an epoch ends at a trigger of that key. For every
(key, category, epoch) only the last row matters; it stays the category's
latest row for the following epochs until the category's next row, so those
epochs are filled with a bounded ``sequence`` and equi-joined to the
triggers on (key, epoch).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstate.operators.scan import Next, Rank, RunningSum, scan
from orderstate.operators.state import ttl_counts

Stage = Callable[[DataFrame], DataFrame]


def snapshot_counts(
    df: DataFrame,
    key: str,
    category: str,
    order: Sequence[str],
    bucket: str,
    time: str,
    ttl: int,
    n: int = 100,
    whole_stream: bool = False,
    dedup_key: str | None = None,
    stage: Stage | None = None,
) -> DataFrame:
    """One row per (trigger, live category of the trigger's key).

    Lane: the key (default) or the whole stream. Output: key,
    ``trigger_pos``, ``trigger_<c>`` for each order column, category,
    ``count``.
    """
    order = list(order)
    stage = stage or (lambda d: d)
    lane = [] if whole_stream else [key]
    rows = scan(df, lane, order, bucket, [Rank("_pos")], dedup_key=dedup_key)
    rows = rows.withColumn("_trig", (F.col("_pos") % n) == 0)
    if whole_stream:
        rows = scan(
            stage(rows), [key], ["_pos"], bucket,
            [RunningSum("_epoch", F.col("_trig").cast("int"), inclusive=False)],
        )
    else:
        rows = rows.withColumn("_epoch", F.floor((F.col("_pos") - 1) / n).cast("long"))
    rows = stage(rows)

    triggers = rows.where("_trig").select(
        key, "_epoch", F.col("_pos").alias("trigger_pos"), F.col(time).alias("_trigger_time"),
        *[F.col(c).alias(f"trigger_{c}") for c in order],
    )
    counted = ttl_counts(rows, [key, category], order, bucket, time, ttl, name="_count", ends=["_epoch"]).where("_ends")
    return report_live(counted, triggers, key, category, order, bucket, time, ttl)


def report_live(
    counted: DataFrame,
    triggers: DataFrame,
    key: str,
    category: str,
    order: Sequence[str],
    bucket: str,
    time: str,
    ttl: int,
) -> DataFrame:
    """Join each trigger to the live counters of its key.

    ``counted`` holds rows with ``_epoch`` and their counter value ``_count``,
    at least the last row of each category and epoch;
    ``triggers`` holds key, ``_epoch``, ``trigger_pos``, ``_trigger_time`` and
    ``trigger_<c>`` columns. A category's last row in an epoch stays its
    latest row for the following epochs until its next row, so each state is
    repeated over that bounded range of epochs and equi-joined on
    (key, epoch).
    """
    order = list(order)
    last = F.max_by(
        F.struct(F.col("_count").alias("count"), F.col(time).alias("t")),
        F.struct(*[F.col(c) for c in order]),
    )
    # The range column keeps its metadata, by which the scan deals large inputs to tasks.
    ranges = F.max(bucket).alias(bucket, metadata=counted.schema[bucket].metadata)
    states = counted.groupBy(key, category, "_epoch").agg(last.alias("_last"), ranges)
    states = scan(states, [key, category], ["_epoch"], bucket, [Next("_next", F.col("_epoch"))])

    # Last trigger epoch of each key: one row per key of the trigger table.
    final_epoch = triggers.groupBy(key).agg(F.max("_epoch").alias("_final"))
    filled = (
        states.join(final_epoch, key)
        .withColumn("_stop", F.coalesce(F.col("_next") - 1, F.col("_final")))
        .withColumn("_stop", F.least(F.col("_stop"), F.col("_final")))
        .where(F.col("_epoch") <= F.col("_stop"))
        .select(key, category, "_last", F.explode(F.sequence("_epoch", "_stop")).alias("_epoch"))
    )
    live = (F.col("_trigger_time") - F.col("_last.t")) < F.lit(ttl)
    return (
        triggers.join(filled, [key, "_epoch"])
        .where(live)
        .select(
            key, "trigger_pos", *[f"trigger_{c}" for c in order], category,
            F.col("_last.count").alias("count"),
        )
    )


def snapshot_report(snapshots: DataFrame, key: str, category: str, time_text) -> DataFrame:
    """Text form: per trigger, a header and one ``category C -> N`` line per live category, sorted."""
    lines = F.array_sort(F.collect_list(F.struct(F.col(category).alias("c"), F.col("count").alias("n"))))
    body = F.transform(lines, lambda x: F.format_string("category %d -> %d", x.getField("c"), x.getField("n")))
    return snapshots.groupBy(key, "trigger_pos", "trigger_ts").agg(body.alias("_lines")).select(
        key, "trigger_pos",
        F.array_join(
            F.concat(
                F.array(F.concat(F.lit(f"{key}: "), F.col(key)), F.concat(F.lit("time: "), time_text(F.col("trigger_ts")))),
                F.col("_lines"),
            ),
            "\n",
        ).alias("report"),
    )
