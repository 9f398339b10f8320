"""Jobs over the letter/number stream: running counts, flushes, chunks and resume.

Records are ordered by ``seq`` (arrival position). The key of keyed jobs is
the letter exactly as stored, so case and blanks make different keys and a
null letter is a key of its own. Copies (equal ``seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.operators.flush import accumulate, flush_every, ordered_values
from orderstate.operators.ordering import chunk_rows, every_nth, resume_offsets as merge_offsets, running_count
from orderstate.operators.patterns import broadcast_if_small
from orderstate.plans.common import BUCKET, read, stager, with_bucket
from orderstate.sources.cleaning import clean_letters

ORDER = ["seq"]
SAVED_OFFSET_ROWS = 100_000


def _letters(spark: SparkSession, base: str) -> DataFrame:
    raw = read(spark, base, "letter_numbers")
    return with_bucket(spark, raw, raw, F.col("seq"))


def letter_numbers_clean(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated letters folded to one lower-case ASCII letter, with a number."""
    return clean_letters(read(spark, base, "letter_numbers"))


def running_count_per_letter(spark: SparkSession, base: str) -> DataFrame:
    """Each record's position within its letter."""
    out = running_count(_letters(spark, base), ORDER, BUCKET, lane=["letter"], dedup_key="seq")
    return out.select("seq", "letter", "running_count")


def every_nth_trigger(spark: SparkSession, base: str) -> DataFrame:
    """Records at positions 1000, 2000, ... of the whole stream."""
    out = running_count(_letters(spark, base), ORDER, BUCKET, name="trigger_pos", dedup_key="seq")
    return out.where(every_nth("trigger_pos", 1000)).select("trigger_pos", "seq", "letter", "number")


# --- per-letter flushes (lane = key) ------------------------------------------

def _per_key_flush(spark: SparkSession, base: str, aggs: dict) -> DataFrame:
    return flush_every(_letters(spark, base), "letter", ORDER, BUCKET, 10, aggs, dedup_key="seq")


def flush_sum_per_key(spark: SparkSession, base: str) -> DataFrame:
    """At every 10th record of a letter, the sum of the nine before it."""
    out = _per_key_flush(spark, base, {"total": (F.sum, F.col("number"))})
    return out.select("letter", "trigger_seq", "trigger_pos", F.col("total").cast("long").alias("total"))


def flush_count_per_key(spark: SparkSession, base: str) -> DataFrame:
    """At every 10th record of a letter, how many records it buffered."""
    out = _per_key_flush(spark, base, {"records": (F.count, F.lit(1))})
    return out.select("letter", "trigger_seq", "trigger_pos", F.col("records").cast("long").alias("records"))


def flush_buffer_per_key(spark: SparkSession, base: str) -> DataFrame:
    """At every 10th record of a letter, the buffered numbers in order and their sum."""
    out = _per_key_flush(
        spark, base,
        {"buffer": ordered_values("seq", F.col("number")), "total": (F.sum, F.col("number"))},
    )
    return out.select(
        "letter", "trigger_seq", "buffer", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")
    )


def flush_max_reducer(spark: SparkSession, base: str) -> DataFrame:
    """Per-letter flush with a user-given reducer: the largest buffered number."""
    out = _per_key_flush(spark, base, {"largest": (F.max, F.col("number"))})
    return out.select("letter", "trigger_seq", "largest")


def flush_mean_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per-letter flush with a user-given aggregate: the mean of the buffered numbers."""
    mean = accumulate(F.col("number"), {"total": F.sum, "n": F.count}, lambda p: F.when(p["n"] > 0, p["total"] / p["n"]))
    out = _per_key_flush(spark, base, {"mean": mean})
    return out.select("letter", "trigger_seq", F.col("mean").cast("double").alias("mean"))


# --- whole-stream flushes (one counter for all letters) -----------------------

def _stream_flush(spark: SparkSession, base: str, aggs: dict, include_trigger: bool = False) -> DataFrame:
    return flush_every(
        _letters(spark, base), "letter", ORDER, BUCKET, 1000, aggs,
        whole_stream=True, include_trigger=include_trigger, dedup_key="seq",
        stage=stager(spark, "letter-flush"),
    )


def letter_list_flush_job(spark: SparkSession, base: str) -> DataFrame:
    """Every 1000th record: sum and clear the buffered numbers of its letter (0 when empty)."""
    out = _stream_flush(spark, base, {"total": (F.sum, F.col("number"))})
    return out.select(
        "letter", "trigger_seq", "trigger_pos", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")
    )


def letter_reduce_flush_job(spark: SparkSession, base: str) -> DataFrame:
    """Every 1000th record: the reduced sum of its letter since the last flush (null when none)."""
    out = _stream_flush(spark, base, {"total": (F.sum, F.col("number"))})
    return out.select("letter", "trigger_seq", "trigger_pos", F.col("total").cast("long").alias("total"))


def letter_count_flush_job(spark: SparkSession, base: str) -> DataFrame:
    """Every 1000th record: records of its letter since the last flush (null when none)."""
    out = _stream_flush(spark, base, {"records": (F.count, F.lit(1))})
    return out.select(
        "letter", "trigger_seq", "trigger_pos",
        F.when(F.col("records") > 0, F.col("records").cast("long")).alias("records"),
    )


def flush_with_trigger(spark: SparkSession, base: str) -> DataFrame:
    """Whole-stream reducing flush whose trigger record closes its own segment."""
    out = _stream_flush(
        spark, base, {"total": (F.sum, F.col("number")), "records": (F.count, F.lit(1))}, include_trigger=True
    )
    return out.select(
        "letter", "trigger_seq", "trigger_pos",
        F.col("total").cast("long").alias("total"), F.col("records").cast("long").alias("records"),
    )


# --- resume and chunks --------------------------------------------------------

def resume_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Starting count of each lane from the partial counts saved at its latest checkpoint."""
    return merge_offsets(read(spark, base, "saved_counts"))


def letter_running_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole-stream running count continued from the saved whole-stream offset."""
    offsets = merge_offsets(read(spark, base, "saved_counts")).where(F.col("lane").isNull())
    # One row at most (the null lane), collected as a scalar.
    row = offsets.select("offset").first()
    start = int(row["offset"]) if row is not None and row["offset"] is not None else 0
    out = running_count(_letters(spark, base), ORDER, BUCKET, dedup_key="seq")
    return out.select("seq", "letter", (F.col("running_count") + F.lit(start)).alias("running_count"))


def running_count_resume_per_letter(spark: SparkSession, base: str) -> DataFrame:
    """Per-letter running count continued from each letter's saved offset."""
    offsets = merge_offsets(read(spark, base, "saved_counts")).where(F.col("lane").isNotNull())
    offsets = broadcast_if_small(offsets.select(F.col("lane").alias("letter"), F.col("offset").alias("_offset")), SAVED_OFFSET_ROWS)
    rows = _letters(spark, base).join(offsets, "letter", "left")
    out = running_count(rows, ORDER, BUCKET, lane=["letter"], offset="_offset", dedup_key="seq")
    return out.select("seq", "letter", "running_count")


def letter_chunk_sink_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole-stream chunks of exactly 500 records; rows of the last partial chunk are held."""
    out = chunk_rows(_letters(spark, base), ORDER, BUCKET, size=500, dedup_key="seq")
    return out.select("seq", "letter", "number", "chunk_id", "complete")


def chunks_per_letter(spark: SparkSession, base: str) -> DataFrame:
    """Chunks of 500 records of the same letter."""
    out = chunk_rows(_letters(spark, base), ORDER, BUCKET, size=500, lane=["letter"], dedup_key="seq")
    return out.select("seq", "letter", "chunk_id", "complete")
