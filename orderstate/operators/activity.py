"""How many keys are active over sliding spans of days, and how active each key gets within a span of seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 86_400


def active_keys(days: DataFrame, key: str, day: str, spans: dict[str, int]) -> DataFrame:
    """Per day with activity, the exact number of keys active on it or within the span of days that ends with it.

    ``days`` has one row per key and active ``day``; ``spans`` maps result
    columns to lengths in days. A key is counted from an active day until the
    span has passed or its next active day takes over. So only these changes
    are summed, and no row is repeated for every day of a span.
    """
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    rows = days.select(F.col(day).alias("day"), following.alias("following"))
    zeros = [F.lit(0).alias(name) for name in spans]
    changes = [F.struct(F.col("day"), *[F.lit(1).alias(name) for name in spans], F.lit(True).alias("active"))]
    for name, length in spans.items():
        end = F.least(F.date_add("day", length), F.col("following"))
        fields = [F.lit(-1).alias(name) if other == name else zero for other, zero in zip(spans, zeros, strict=True)]
        changes.append(F.struct(end.alias("day"), *fields, F.lit(False).alias("active")))
    summed = (
        rows.select(F.inline(F.array(*changes)))
        .groupBy("day").agg(*[F.sum(name).alias(name) for name in spans], F.max("active").alias("active"))
    )
    # One row per calendar day is left.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summed.select("day", "active", *[F.sum(name).over(so_far).alias(name) for name in spans]).where("active").drop("active")


def peak_within(rows: DataFrame, key: str, time: str, record: str, seconds: int) -> DataFrame:
    """Per key, its records, the most of them within any ``seconds``, and the first time at which that many were reached.

    Columns: ``key``, ``records``, ``peak``, ``peak_time``. Copies of a
    ``record`` count once. Records are first counted per second, then windowed
    in blocks of a day, each with a copy of the last ``seconds`` before it. So
    a task never holds more than a day's seconds of one key, however busy it is.
    """
    if not 0 < seconds <= BLOCK:
        raise ValueError(f"seconds must be between 1 and {BLOCK}")
    counted = rows.groupBy(F.col(key).alias("key"), F.col(time).alias("time")).agg(F.count_distinct(record).alias("n"))
    block = F.floor(F.col("time") / BLOCK)
    reaches = F.floor((F.col("time") + seconds - 1) / BLOCK)
    blocks = counted.withColumn("own", block).withColumn("block", F.explode(F.sequence(block, reaches)))
    span = Window.partitionBy("key", "block").orderBy("time").rangeBetween(1 - seconds, 0)
    within = blocks.withColumn("within", F.sum("n").over(span)).where("block = own")
    best = F.max(F.struct("within", (-F.col("time")).alias("before")))
    return within.groupBy("key").agg(F.sum("n").alias("records"), best.alias("best")).select(
        F.col("key").alias(key), "records", F.col("best.within").alias("peak"), (-F.col("best.before")).alias("peak_time")
    )
