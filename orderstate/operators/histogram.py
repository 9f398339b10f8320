"""Keyed histograms: counts per key and bucket, without expiry.

Both are one aggregation with partial (map-side) combining, so a hot key or
bucket costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstate.functions.scalar import range_bucket


def bucket_histogram(
    df: DataFrame, key: Sequence[Column | str], value: Column, edges: Sequence[int], labels: Sequence[str],
    bucket: str = "bucket", count: str = "count",
) -> DataFrame:
    """Rows per key and range bucket of ``value``; buckets without rows are absent."""
    return df.groupBy(*key, range_bucket(value, edges, labels).alias(bucket)).agg(F.count(F.lit(1)).alias(count))


def category_counts(df: DataFrame, key: Sequence[str], category: str, count: str = "count") -> DataFrame:
    """Rows per key and category."""
    return df.groupBy(*key, category).agg(F.count(F.lit(1)).alias(count))
