"""Keyed folds give the same results however a key's rows are cut into ranges."""

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from orderstate.operators.keyed_fold import WindowMeans, fold_keys

SCHEMA = "k STRING, end BIGINT, mean BIGINT"


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("orderstate.scan.rowsPerBucket", "50")
    yield
    spark.conf.unset("orderstate.scan.rowsPerBucket")


def test_a_hot_key_is_folded_in_many_ranges(spark, small_ranges):
    rows = spark.range(1000).select(F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, F.col("id").cast("string")).alias("k"), F.col("id").alias("o"), (F.col("id") % 13 - 6).cast("int").alias("v"))
    rows = rows.unionByName(rows.where("o % 5 = 0")).withColumn("b", F.floor(F.col("o") / 40))
    folded = []

    class Watched(WindowMeans):
        def emit(self, key, before, rows):
            return [(key, len(rows), 0)]

    sizes, _ = fold_keys(rows, "k", ["o"], "b", Watched(3, "v", "o"), SCHEMA)
    folded = [r.end for r in sizes.where("k = 'hot'").collect()]
    assert len(folded) == 25 and sum(folded) == 700
    out, states = fold_keys(rows, "k", ["o"], "b", WindowMeans(3, "v", "o"), SCHEMA)
    expected = []
    for key in ("hot", None):
        mine = [i for i in range(1000) if (i % 10 < 7) == (key == "hot") and i % 10 not in (7, 8)]
        for a in range(0, len(mine) - 2, 3):
            total = sum(i % 13 - 6 for i in mine[a : a + 3])
            expected.append((key, mine[a + 2], int(total / 3)))
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, expected))
    first, states = fold_keys(rows.where("o < 500"), "k", ["o"], "b", WindowMeans(3, "v", "o"), SCHEMA)
    second, _ = fold_keys(rows.where("o >= 500"), "k", ["o"], "b", WindowMeans(3, "v", "o"), SCHEMA, states)
    assert spark_rows(first.unionByName(second)) == spark_rows(out)


def test_a_small_key_is_folded_in_one_pass(spark):
    class OnePass(WindowMeans):
        def summarise(self, rows):
            raise AssertionError("a small key needs no summary")

    rows = spark.range(40).select((F.col("id") % 4).alias("k"), F.col("id").alias("o"), F.lit(3).alias("v"), F.lit(0).alias("b"))
    out, _ = fold_keys(rows, "k", ["o"], "b", OnePass(5, "v", "o"), "k BIGINT, end BIGINT, mean BIGINT")
    assert sorted(map(tuple, out.collect())) == [(k, o + k, 3) for k in range(4) for o in (16, 36)]


def test_a_key_goes_on_where_a_batch_ends(spark):
    rows = spark.range(300).select((F.col("id") % 3).alias("k"), F.col("id").alias("o"), F.col("id").alias("v"), F.lit(0).alias("b"))
    rows = rows.unionByName(rows.where("o % 2 = 0"))
    run = lambda: [spark_rows(found) for found in fold_keys(rows, "k", ["o"], "b", WindowMeans(7, "v", "o"), "k BIGINT, end BIGINT, mean BIGINT")]
    whole = run()
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "4")
    try:
        assert run() == whole and len(whole[0][1]) == 42
    finally:
        spark.conf.set(size, before)
