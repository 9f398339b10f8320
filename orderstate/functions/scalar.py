"""Scalar column functions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four user behaviours: page view, add to cart, favourite, purchase.
BEHAVIORS = ("pv", "cart", "fav", "buy")
# The shapes and colours of the rule-matching item stream.
SHAPES = ("RECTANGLE", "TRIANGLE", "CIRCLE")
COLORS = ("RED", "GREEN", "BLUE")
# Rainfall grades: upper edges in mm (exclusive) and their labels
# (light, moderate, heavy, storm, severe storm, extreme storm).
RAIN_EDGES = (10, 25, 50, 100, 250)
RAIN_LABELS = ("小雨", "中雨", "大雨", "暴雨", "大暴雨", "特大暴雨")

# \z (not $) so that a trailing line break does not pass as a match.
_LOCAL_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def canonical_behavior(col: Column) -> Column:
    """Lower-cased, blank-trimmed behaviour; no other folding."""
    return F.lower(F.trim(col))


def is_behavior(col: Column) -> Column:
    """True for a canonical behaviour, false otherwise (never null)."""
    return F.coalesce(col.isin(*BEHAVIORS), F.lit(False))


def canonical_upper(col: Column) -> Column:
    return F.upper(F.trim(col))


def range_bucket(value: Column, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Label of the first edge that ``value`` is below; the last label otherwise.

    A null value has a null bucket.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def rain_grade(mm: Column) -> Column:
    return range_bucket(mm, RAIN_EDGES, RAIN_LABELS)


def parse_local_time(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` to TIMESTAMP_NTZ; null unless exact and real."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _LOCAL_TIME, i).cast("int")

    ok = F.coalesce(text.rlike(_LOCAL_TIME), F.lit(False)) & (part(6) < 60)
    return F.when(
        ok, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    )


def utc_ntz(epoch_seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ, whatever the session time zone."""
    days = F.floor(epoch_seconds / 86400)
    secs = epoch_seconds - days * 86400
    start = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return start + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def millis_text(epoch_seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    return F.date_format(utc_ntz(epoch_seconds), "yyyy-MM-dd HH:mm:ss.SSS")


def shape_match_text(first_shape: Column, second_shape: Column, color: Column) -> Column:
    """``MATCH: Item{shape=S1, color=C} - Item{shape=S2, color=C}``."""
    return F.format_string(
        "MATCH: Item{shape=%s, color=%s} - Item{shape=%s, color=%s}",
        first_shape, color, second_shape, color,
    )


def action_match_text(
    first: Column, second: Column, user: Column, first_ts: Column, second_ts: Column
) -> Column:
    """``MATCH: Action{behavior=A, user=U, ts=T1} - Action{behavior=B, user=U, ts=T2}``."""
    return F.format_string(
        "MATCH: Action{behavior=%s, user=%d, ts=%d} - Action{behavior=%s, user=%d, ts=%d}",
        first, user, first_ts, second, user, second_ts,
    )
