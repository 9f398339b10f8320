"""Jobs whose saved state lets the next run go on where this one ended.

Each run reads the last committed version of its own tables, takes the records
behind the position saved there, and publishes its results together with the
new state. ``seq`` increases with arrival, so a record at or before the saved
position has been processed: repeating a run, or a part of its input, changes
nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstate.functions.scalar import canonical_behavior, is_behavior, utc_day
from orderstate.operators.ordering import continue_chunks, resume_offsets, running_count
from orderstate.operators.scan import stage
from orderstate.plans.common import BUCKET, read, with_bucket
from orderstate.session import state_root, work_dir
from orderstate.sources.versions import VersionedTables

CHUNK = 500
RECORDS = "seq BIGINT, letter STRING, number INT"
CHUNKS = f"{RECORDS}, chunk_id BIGINT"
COUNTS = "whole_stream BOOLEAN, lane STRING, saved_count BIGINT"
RUNNING = "seq BIGINT, letter STRING, running_count BIGINT"
_POSITION = "seq BIGINT"


def _new_records(tables: VersionedTables, records: DataFrame) -> tuple[DataFrame, int | None]:
    """The records behind the saved position, and that position."""
    row = tables.read("position", _POSITION).first()
    last = row["seq"] if row else None
    return (records if last is None else records.where(F.col("seq") > last)), last


def _position(records: DataFrame, last: int | None) -> DataFrame:
    return records.agg(F.coalesce(F.max("seq"), F.lit(last).cast("long")).alias("seq"))


def deliver_chunks(tables: VersionedTables, records: DataFrame, lane: Sequence[str] = (), size: int = CHUNK) -> int:
    """One run of a sink that releases the records of each lane in chunks of exactly ``size``.

    Publishes the ``chunks`` completed by this run, the records ``held`` for the
    next one, and how many chunks each lane has ``released``. Returns the
    version; ``tables.history("chunks", CHUNKS)`` has all chunks, each once.
    """
    spark = tables.spark
    new, last = _new_records(tables, records.select("seq", "letter", "number"))
    lanes = "".join(f"{c} STRING, " for c in lane)
    released = tables.read("released", f"{lanes}chunks BIGINT")
    waiting = tables.read("held", RECORDS).unionByName(new)
    out = continue_chunks(with_bucket(spark, waiting, waiting, F.col("seq")), released, ["seq"], BUCKET, lane, size)
    out = stage(out.drop(BUCKET), spark, "chunks")
    complete = out.where("complete").drop("complete")
    counts = complete.groupBy(*lane, "chunk_id").agg(F.lit(1)).groupBy(*lane).agg((F.max("chunk_id") + 1).alias("chunks"))
    counts = released.unionByName(counts).groupBy(*lane).agg(F.max("chunks").alias("chunks"))
    return tables.publish({
        "chunks": complete, "held": out.where("not complete").drop("complete", "chunk_id"), "released": counts,
        "position": _position(out.select("seq"), last),
    })


def letter_chunk_carryover_job(spark: SparkSession, base: str) -> DataFrame:
    """Chunks of 500 records per letter, delivered in two runs; the second goes on from what the first held."""
    records = read(spark, base, "letter_numbers")
    rows = with_bucket(spark, records.select("seq").distinct(), records, F.col("seq"))
    half = _middle(rows)
    tables = VersionedTables(spark, work_dir(spark, "letter-chunks"))
    deliver_chunks(tables, records.where(F.col("seq") < half), ["letter"])
    deliver_chunks(tables, records.where(F.col("seq") >= half), ["letter"])
    held = with_bucket(spark, tables.read("held", RECORDS), records, F.col("seq"))
    held = continue_chunks(held, tables.read("released", "letter STRING, chunks BIGINT"), ["seq"], BUCKET, ["letter"], CHUNK)
    delivered = tables.history("chunks", CHUNKS).select("letter", "chunk_id", "seq", F.col("version").cast("int").alias("run"))
    return delivered.unionByName(held.select("letter", "chunk_id", "seq", F.lit(None).cast("int").alias("run"))).groupBy(
        "letter", "chunk_id"
    ).agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.max("run").alias("released_run"),
    )


def _middle(rows: DataFrame) -> int:
    """The ``seq`` of the first row of the second half."""
    sizes = rows.groupBy(BUCKET).count().orderBy(BUCKET).collect()  # one row per range of ids
    left = sum(r["count"] for r in sizes) // 2
    for r in sizes:
        if left < r["count"]:
            inside = rows.where(F.col(BUCKET) == r[BUCKET]).orderBy("seq").limit(left + 1)
            return inside.agg(F.max("seq")).first()[0]
        left -= r["count"]
    return 0


def count_records(tables: VersionedTables, records: DataFrame, saved: DataFrame) -> int:
    """One run of the running counts of the whole stream and of every letter.

    The first run starts from the partial counts in ``saved``, each later one
    from the ``counts`` that the run before published. ``running_count`` has
    the whole-stream position of each record that is new in this run.
    """
    spark = tables.spark
    new, last = _new_records(tables, records.select("seq", "letter"))
    if tables.version():
        old = tables.read("counts", COUNTS)
    else:
        old = resume_offsets(saved).select(F.col("lane").isNull().alias("whole_stream"), "lane", F.col("offset").alias("saved_count"))
    whole = old.where("whole_stream").first()
    ranked = running_count(with_bucket(spark, new, new, F.col("seq")), ["seq"], BUCKET, dedup_key="seq")
    ranked = stage(ranked.select("seq", "letter", (F.col("running_count") + (whole["saved_count"] if whole else 0)).alias("running_count")), spark, "counts")
    one = F.lit(1).cast("long").alias("saved_count")
    letters = ranked.select(F.lit(False).alias("whole_stream"), F.col("letter").alias("lane"), one)
    stream = ranked.select(F.lit(True).alias("whole_stream"), F.lit(None).cast("string").alias("lane"), one)
    start = spark.createDataFrame([(True, None, 0)], COUNTS)  # the whole stream has a count even before its first record
    counts = old.unionByName(letters).unionByName(stream).unionByName(start).groupBy("whole_stream", "lane").agg(F.sum("saved_count").alias("saved_count"))
    return tables.publish({"running_count": ranked, "counts": counts, "position": _position(ranked, last)})


def running_count_save_job(spark: SparkSession, base: str) -> DataFrame:
    """The counts that the next run goes on from, for the whole stream and every letter.

    They are kept under the shared state folder, in one place for each input
    folder, and every run starts by reading them there.
    """
    place = f"{state_root(spark)}/running-counts-{zlib.crc32(base.rstrip('/').encode()):08x}"
    tables = VersionedTables(spark, place)
    count_records(tables, read(spark, base, "letter_numbers"), read(spark, base, "saved_counts"))
    return tables.read("counts", COUNTS)


DAILY_COUNTS = "day DATE, behavior STRING, category_id INT, published BIGINT, corrected BIGINT"
_DAYS = "day DATE, first_id BIGINT"


def count_days(tables: VersionedTables, actions: DataFrame) -> int:
    """One run of the daily category counts: publish what is new and correct what was published.

    A day closes when the first action of a later day arrives; ``published``
    is its count at that moment and ``corrected`` its count by now. Actions
    arrive in the order of ``action_id``, so repeating a run changes nothing.
    """
    spark = tables.spark
    row = tables.read("position", "action_id BIGINT").first()
    last = row["action_id"] if row else None
    new = actions if last is None else actions.where(F.col("action_id") > last)
    new = new.select("action_id", utc_day(F.col("ts")).alias("day"), canonical_behavior(F.col("behavior")).alias("behavior"), "category_id")
    first = new.groupBy("day").agg(F.min("action_id").alias("first_id")).unionByName(tables.read("days", _DAYS))
    days = stage(first.groupBy("day").agg(F.min("first_id").alias("first_id")), spark, "days")
    # One row per day: the first arrival of any later day closes it.
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    closed = days.select("day", F.min("first_id").over(later).alias("closed_at"))
    in_time = F.coalesce(F.col("action_id") < F.col("closed_at"), F.lit(True))
    counted = (
        new.where(is_behavior(F.col("behavior")) & F.col("category_id").isNotNull())
        .dropDuplicates(["action_id"])
        .join(closed, "day")
        .groupBy("day", "behavior", "category_id")
        .agg(F.count_if(in_time).alias("published"), F.count(F.lit(1)).alias("corrected"))
    )
    both = tables.read("counts", DAILY_COUNTS).unionByName(counted).groupBy("day", "behavior", "category_id")
    position = new.agg(F.coalesce(F.max("action_id"), F.lit(last).cast("long")).alias("action_id"))
    return tables.publish({
        "counts": both.agg(F.sum("published").alias("published"), F.sum("corrected").alias("corrected")),
        "days": days, "position": position,
    })


def daily_count_corrections_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts that changed after their day was published, with the old and the new count.

    The actions come in two runs, so that the second corrects a table that the first has written.
    """
    actions = read(spark, base, "user_actions")
    tables = VersionedTables(spark, work_dir(spark, "daily-counts"))
    lowest, highest = actions.agg(F.min("action_id"), F.max("action_id")).first()
    if lowest is not None:
        count_days(tables, actions.where(F.col("action_id") <= (lowest + highest) // 2))
        count_days(tables, actions)
    return tables.read("counts", DAILY_COUNTS).where("published < corrected")
