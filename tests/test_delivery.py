"""Delivery to user code is all or nothing, once per batch, also when tasks fail half-way."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from orderstate.sources.delivery import JsonFolder, deliver

SCHEMA = "id BIGINT, text STRING"


@pytest.fixture
def target():
    return JsonFolder("file://" + tempfile.mkdtemp(prefix="delivery-"))


def rows(spark, n=100):
    return spark.range(0, n, 1, 4).select("id", F.format_string("é%s", "id").alias("text"))


def test_a_repeated_batch_is_delivered_once(spark, target):
    assert target.read(spark, SCHEMA).count() == 0
    for batch in (0, 0, 1, 0):
        deliver(rows(spark).where(F.col("id") % 2 == batch), target, batch)
    deliver(rows(spark).limit(0), target, 2)
    assert target.delivered(2) and not target.delivered(3)
    assert spark_rows(target.read(spark, SCHEMA)) == spark_rows(rows(spark))


def test_a_task_that_fails_half_way_leaves_no_rows(spark, target):
    # The error is made up for the test; it comes after a task has written many of its rows.
    fails = F.when(F.col("id") == 90_000, F.raise_error(F.lit("made up"))).otherwise(F.col("text"))
    with pytest.raises(Exception):
        deliver(rows(spark, 100_000).withColumn("text", fails.cast("string")), target, 0)
    folder = target.root[len("file://"):] + "/rows"
    assert os.listdir(folder) == []
    assert target.read(spark, SCHEMA).count() == 0
    deliver(rows(spark), target, 0)
    assert target.read(spark, SCHEMA).count() == 100
