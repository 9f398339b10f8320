"""Declared schemas of the event tables and a reader that enforces them.

Reading with a declared schema (rather than inferring one) keeps column
types stable across files and lets the parquet scan prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "user_actions": (
        "action_id BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, "
        "behavior STRING, ts BIGINT, client STRING"
    ),
    "letter_numbers": "seq BIGINT, letter STRING, number INT",
    "counter_values": "seq BIGINT, counter INT, value INT, emitted_at TIMESTAMP",
    "rainfall_readings": "reading_id BIGINT, reading_time STRING, city STRING, mm INT",
    "shape_items": "item_seq BIGINT, shape STRING, color STRING",
    "pattern_rules": (
        "rule_id INT, applies_to STRING, first_symbol STRING, second_symbol STRING, "
        "active_from BIGINT, created_at TIMESTAMP"
    ),
    "saved_counts": (
        "checkpoint_id BIGINT, lane STRING, subtask INT, partial_count BIGINT, saved_at TIMESTAMP"
    ),
}

# Column that identifies a record; rows equal in it are redelivered copies.
RECORD_KEYS: dict[str, str] = {
    "user_actions": "action_id",
    "letter_numbers": "seq",
    "counter_values": "seq",
    "rainfall_readings": "reading_id",
    "shape_items": "item_seq",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))
