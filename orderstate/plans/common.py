"""Shared plumbing for the named jobs: readers, buckets and written stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.operators.scan import range_bucket, stage
from orderstate.sources.tables import read_table

BUCKET = "_bucket"
STAGE_CONF = "orderstate.stage.enabled"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def with_bucket(spark: SparkSession, df: DataFrame, raw: DataFrame, key: Column) -> DataFrame:
    """Add the scan bucket: equal-width ranges of ``key`` sized from the raw table."""
    return df.withColumn(BUCKET, range_bucket(spark, raw, key))


def stager(spark: SparkSession, name: str) -> Callable[[DataFrame], DataFrame]:
    """Materialize between chained scans (a written table in the shared state folder).

    Disable with ``orderstate.stage.enabled=false`` to keep everything in
    one lazy plan, which suits very small inputs.
    """
    if spark.conf.get(STAGE_CONF, "true").lower() != "true":
        return lambda df: df
    return lambda df: stage(df, spark, name)


def micros(col: str) -> Column:
    return F.unix_micros(F.col(col))
