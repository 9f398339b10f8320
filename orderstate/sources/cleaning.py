"""Validation of raw event tables: typed, deduplicated clean rows and a quarantine.

Each table carries a record key; rows equal in it are redelivered copies and
count once. Validation is row-wise, so it can run before or after removing
copies with the same result. Every distinct key lands in exactly one of the
clean table and the quarantine, with the first failing test as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstate.functions.scalar import (
    COLORS,
    SHAPES,
    canonical_behavior,
    canonical_upper,
    is_behavior,
    parse_local_time,
)


def first_failure(tests: list[tuple[str, Column]]) -> Column:
    """Reason of the first test that fails (``tests`` are (reason, passes) pairs), else null."""
    expr = None
    for reason, passes in tests:
        failed = ~F.coalesce(passes, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


# --- user actions -----------------------------------------------------------

def action_checks(df: DataFrame) -> list[tuple[str, Column]]:
    return [
        ("null_user", df.user_id.isNotNull()),
        ("null_category", df.category_id.isNotNull()),
        ("bad_behavior", is_behavior(canonical_behavior(df.behavior))),
    ]


def clean_actions(raw: DataFrame) -> DataFrame:
    """One row per valid action: canonical behaviour, known user and category."""
    rows = raw.dropDuplicates(["action_id"])
    behavior = canonical_behavior(rows.behavior)
    valid = rows.user_id.isNotNull() & rows.category_id.isNotNull() & is_behavior(behavior)
    return rows.where(valid).select(
        "action_id", "user_id", "item_id", "category_id",
        behavior.alias("behavior"), "ts",
        F.timestamp_seconds("ts").alias("event_time"), "client",
    )


def quarantine_actions(raw: DataFrame) -> DataFrame:
    rows = raw.dropDuplicates(["action_id"])
    reason = first_failure(action_checks(rows))
    return rows.select("action_id", "behavior", reason.alias("reason")).where(F.col("reason").isNotNull())


def behavior_rows(raw: DataFrame, need_category: bool = True, need_user: bool = False) -> DataFrame:
    """Raw actions with a canonical behaviour, keeping only known behaviours.

    Copies are not removed here: the ordered scans drop them in their own
    shuffle. ``need_category``/``need_user`` also require those ids.
    """
    out = raw.withColumn("behavior", canonical_behavior(raw.behavior)).where(is_behavior(F.col("behavior")))
    if need_category:
        out = out.where(F.col("category_id").isNotNull())
    if need_user:
        out = out.where(F.col("user_id").isNotNull())
    return out


# --- letters, shapes, counters ---------------------------------------------

def canonical_letter(col: Column) -> Column:
    return F.lower(F.trim(col))


def clean_letters(raw: DataFrame) -> DataFrame:
    rows = raw.dropDuplicates(["seq"])
    letter = canonical_letter(rows.letter)
    single = (F.length(letter) == 1) & (letter >= F.lit("a")) & (letter <= F.lit("z"))
    ok = F.coalesce(single, F.lit(False)) & rows.number.isNotNull()
    return rows.where(ok).select("seq", letter.alias("letter"), "number")


def canonical_shapes(raw: DataFrame) -> DataFrame:
    """Shapes and colours trimmed and upper-cased; unknown or null ones dropped."""
    shape, color = canonical_upper(raw.shape), canonical_upper(raw.color)
    ok = F.coalesce(shape.isin(*SHAPES) & color.isin(*COLORS), F.lit(False))
    return raw.select("item_seq", shape.alias("shape"), color.alias("color")).where(ok)


def clean_shapes(raw: DataFrame) -> DataFrame:
    return canonical_shapes(raw.dropDuplicates(["item_seq"]))


# --- rainfall --------------------------------------------------------------

def normalize_city(col: Column) -> Column:
    """Trimmed, with inner runs of blanks collapsed to one space; case and accents kept."""
    return F.regexp_replace(F.trim(col), " +", " ")


def rainfall_checks(df: DataFrame, at: Column, need_city: bool = True) -> list[tuple[str, Column]]:
    return [
        ("bad_time", at.isNotNull()),
        *([("null_city", df.city.isNotNull())] if need_city else []),
        ("bad_mm", df.mm.between(0, 269)),
    ]


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Readings with ``reading_at`` parsed strictly (null when malformed)."""
    return raw.withColumn("reading_at", parse_local_time(raw.reading_time))


def clean_readings(raw: DataFrame, need_city: bool = True) -> DataFrame:
    rows = parsed_readings(raw.dropDuplicates(["reading_id"]))
    ok = rows.reading_at.isNotNull() & F.coalesce(rows.mm.between(0, 269), F.lit(False))
    if need_city:
        ok = ok & rows.city.isNotNull()
    return rows.where(ok).select(
        "reading_id", "reading_at",
        F.to_date("reading_at").alias("day"),
        F.year("reading_at").alias("year"),
        normalize_city(rows.city).alias("city"), "mm",
    )


def quarantine_readings(raw: DataFrame, need_city: bool = True) -> DataFrame:
    """The readings that ``clean_readings`` leaves out under the same ``need_city``, with the first failing check."""
    rows = parsed_readings(raw.dropDuplicates(["reading_id"]))
    reason = first_failure(rainfall_checks(rows, rows.reading_at, need_city))
    return rows.select("reading_id", "reading_time", "mm", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
