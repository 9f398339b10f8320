"""Rule matching over the coloured-shape stream, keyed by colour.

Items are ordered by ``item_seq``; shape and colour are compared trimmed and
upper-cased, and unknown ones are skipped. Shape rules see items from their
``active_from`` position on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.functions.scalar import COLORS, shape_match_text
from orderstate.operators.patterns import match_rules
from orderstate.plans.common import BUCKET, read, with_bucket
from orderstate.sources.cleaning import canonical_shapes, clean_shapes


def shape_items_clean(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated items with canonical shape and colour names."""
    return clean_shapes(read(spark, base, "shape_items"))


def shape_rules(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "pattern_rules").where(F.col("applies_to") == "shape")


def _shape_matches(spark: SparkSession, base: str) -> DataFrame:
    raw = read(spark, base, "shape_items")
    items = with_bucket(spark, canonical_shapes(raw), raw, F.col("item_seq"))
    return match_rules(
        items, shape_rules(spark, base), "color", ["item_seq"], BUCKET, "shape", "item_seq",
        dedup_key="item_seq",
    )


def shape_rule_match_job(spark: SparkSession, base: str) -> DataFrame:
    """Per colour and shape rule (a, b): each a-item with the first later b-item, as text too."""
    m = _shape_matches(spark, base).where(F.col("second").isNotNull())
    return m.select(
        "rule_id", "color", F.col("item_seq").alias("first_seq"), F.col("second.item_seq").alias("second_seq"),
        shape_match_text(F.col("shape"), F.col("second.shape"), F.col("color")).alias("text"),
    )


def shape_pending_matches(spark: SparkSession, base: str) -> DataFrame:
    """First-shape items that no later second-shape item of their colour has met."""
    m = _shape_matches(spark, base).where(F.col("second").isNull())
    return m.select("rule_id", "color", F.col("item_seq").alias("first_seq"))


def shape_matches_by_rule(spark: SparkSession, base: str) -> DataFrame:
    """Matches and pending items per shape rule and colour, zeros included."""
    m = _shape_matches(spark, base)
    counts = m.groupBy("rule_id", "color").agg(
        F.count("second").alias("matches"),
        F.count(F.when(F.col("second").isNull(), F.lit(1))).alias("pending"),
    )
    grid = shape_rules(spark, base).select("rule_id", F.explode(F.array(*[F.lit(c) for c in COLORS])).alias("color"))
    return grid.join(counts, ["rule_id", "color"], "left").select(
        "rule_id", "color",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
    )
