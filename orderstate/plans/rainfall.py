"""Jobs over rainfall readings: validation and rainfall-grade histograms.

A reading is valid when its local time is exactly ``yyyy-MM-dd HH:mm:ss``
and real, and its rainfall is 0-269 mm (-1 marks a sensor error and 9999 an
overflow). The grade is a range bucket of the rainfall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.functions.scalar import RAIN_EDGES, RAIN_LABELS, rain_grade
from orderstate.operators.histogram import bucket_histogram
from orderstate.plans.common import read
from orderstate.sources.cleaning import clean_readings, quarantine_readings


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "rainfall_readings")


def rainfall_readings_clean(spark: SparkSession, base: str) -> DataFrame:
    """Parsed, de-duplicated readings with a real local time, day, year and tidy city."""
    return clean_readings(_readings(spark, base))


def rainfall_readings_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected readings with the first failing check: bad_time, null_city, bad_mm."""
    return quarantine_readings(_readings(spark, base))


def rainfall_grade_rows(spark: SparkSession, base: str) -> DataFrame:
    """The grade of each valid reading (city not required)."""
    rows = clean_readings(_readings(spark, base), need_city=False)
    return rows.select("reading_id", "year", "mm", rain_grade(F.col("mm")).alias("grade"))


def rainfall_grade_job(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings per (year, grade); city is ignored."""
    rows = clean_readings(_readings(spark, base), need_city=False)
    return bucket_histogram(rows, ["year"], F.col("mm"), RAIN_EDGES, RAIN_LABELS, bucket="grade", count="readings")


def rainfall_grades_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings per (city, year, grade); cities compared case-insensitively, shown lower-cased."""
    rows = clean_readings(_readings(spark, base), need_city=True)
    return bucket_histogram(
        rows, [F.lower("city").alias("city"), "year"], F.col("mm"), RAIN_EDGES, RAIN_LABELS,
        bucket="grade", count="readings",
    )
