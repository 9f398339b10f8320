"""Jobs over the (counter, value) stream: count windows, latest values and expiring values.

``seq`` is the arrival position; ``emitted_at`` the emit time, which mostly
but not always increases with ``seq``. A null counter is a key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.operators.flush import count_window_avg
from orderstate.operators.scan import Prev, scan
from orderstate.operators.state import latest_value
from orderstate.plans.common import BUCKET, read, with_bucket

SECOND_US = 1_000_000


def _counters(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "counter_values")


def _by_time(spark: SparkSession, base: str) -> DataFrame:
    raw = _counters(spark, base)
    rows = raw.withColumn("_t", F.unix_micros("emitted_at"))
    return with_bucket(spark, rows, raw, F.unix_micros("emitted_at"))


def counter_values_clean(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated counter records in emit-time order with the gap to the previous one."""
    out = scan(_by_time(spark, base), [], ["_t", "seq"], BUCKET, [Prev("_prev_t", F.col("_t"))], dedup_key="seq")
    return out.select("seq", "counter", "value", "emitted_at", (F.col("_t") - F.col("_prev_t")).alias("gap_us"))


def counter_window_avg_job(spark: SparkSession, base: str) -> DataFrame:
    """Per counter, the truncated integer mean of each consecutive pair of records."""
    raw = _counters(spark, base)
    rows = with_bucket(spark, raw, raw, F.col("seq"))
    return count_window_avg(rows, "counter", ["seq"], BUCKET, "value", n=2, dedup_key="seq")


def expiring_value_job(spark: SparkSession, base: str) -> DataFrame:
    """What each record reads from a single-key value with a one-second TTL before overwriting it."""
    written = F.struct(F.col("_t").alias("t"), F.col("counter").alias("c"), F.col("value").alias("v"))
    out = scan(_by_time(spark, base), [], ["_t", "seq"], BUCKET, [Prev("_prev", written)], dedup_key="seq")
    live = (F.col("_t") - F.col("_prev.t")) < SECOND_US
    return out.select(
        "seq",
        F.when(live, F.col("_prev.c")).alias("state_counter"),
        F.when(live, F.col("_prev.v")).alias("state_value"),
    )


def latest_value_per_counter(spark: SparkSession, base: str) -> DataFrame:
    """Each counter's value as last written (largest seq)."""
    out = latest_value(_counters(spark, base), ["counter"], ["seq"], ["seq", "value", "emitted_at"])
    return out.select("counter", F.col("seq").alias("last_seq"), "value", "emitted_at")
