"""Runners write exactly what the named jobs return, plus quarantines and saved state."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from orderstate.plans import actions, carryover, jobs, letters, rainfall
from orderstate.sources.versions import VersionedTables


def test_click_stats_runner_round_trip(spark):
    base, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="jobs-")
    paths = jobs.run_click_stats(spark, base, out)
    assert spark_rows(spark.read.parquet(paths["click_stats"]))[1] == spark_rows(actions.click_stats_job(spark, base))[1]
    rejects = spark.read.parquet(paths["click_stats_quarantine"])
    used = actions.ttl_category_counts(spark, base).count()
    distinct = spark.read.parquet(f"{base}/user_actions.parquet").select("action_id").distinct().count()
    assert rejects.count() + used == distinct
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"bad_behavior", "null_category"}


@pytest.fixture(scope="module")
def halves(spark):
    """The letter records as they arrive: the first half, then all of them; and the folder with all at once."""
    whole = data_dir("sf0.001")
    rows = spark.read.parquet(f"{whole}/letter_numbers.parquet")
    middle = rows.agg(F.percentile_approx("seq", 0.53)).first()[0]
    root = tempfile.mkdtemp(prefix="halves-")
    rows.where(F.col("seq") <= middle).write.parquet(f"{root}/first/letter_numbers.parquet")
    rows.where(F.col("seq") > middle - 40).write.parquet(f"{root}/second/letter_numbers.parquet")  # some come twice
    for half in ("first", "second"):
        spark.read.parquet(f"{whole}/saved_counts.parquet").write.parquet(f"{root}/{half}/saved_counts.parquet")
    return [f"{root}/first", f"{root}/second", whole]


@pytest.mark.parametrize("runs", [[2], [0, 1], [0, 0, 1, 1, 0, 2]])
def test_chunks_go_on_from_the_run_before(spark, halves, runs):
    out = tempfile.mkdtemp(prefix="jobs-")
    for run in runs:
        tables = jobs.run_letter_chunk_sink(spark, halves[run], out)
    expected = letters.letter_chunk_sink_job(spark, halves[2])
    assert spark_rows(tables.history("chunks", carryover.CHUNKS).drop("version"))[1] == spark_rows(expected.where("complete").drop("complete"))[1]
    assert spark_rows(tables.read("held", carryover.RECORDS))[1] == spark_rows(expected.where("not complete").drop("complete", "chunk_id"))[1]


def test_a_run_that_breaks_off_leaves_the_version_before(spark):
    tables = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-") + "/new")
    assert tables.version() == 0 and tables.read("t", "a BIGINT").count() == 0 and tables.history("t", "a BIGINT").count() == 0
    tables.publish({"t": spark.range(3).toDF("a")})
    fails = spark.range(4).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("a"))
    with pytest.raises(Exception, match="made up"):
        tables.publish({"t": spark.range(9).toDF("a"), "u": fails})
    assert tables.version() == 1 and tables.read("t", "a BIGINT").count() == 3
    assert tables.publish({"t": spark.range(5).toDF("a")}) == 2
    assert sorted(map(tuple, tables.history("t", "a BIGINT").groupBy("version").count().collect())) == [(1, 3), (2, 5)]


def test_daily_counts_are_corrected_by_later_runs(spark):
    actions = [  # made-up actions: (action_id, day, behavior)
        (1, 0, "pv"), (2, 0, " PV"), (2, 0, " PV"), (3, 1, None), (4, 0, "pv"), (5, 1, "pv"), (6, 1, "buy"), (7, 2, "pv"), (8, 0, "buy"), (9, 1, "pv"),
    ]
    rows = spark.createDataFrame([(i, 5, b, d * 86_400 + 50) for i, d, b in actions], "action_id BIGINT, category_id INT, behavior STRING, ts BIGINT")
    for runs in ([9], [2, 9], [3, 3, 4, 6, 9, 2, 9]):
        tables = VersionedTables(spark, tempfile.mkdtemp(prefix="daily-"))
        for upto in runs:
            carryover.count_days(tables, rows.where(F.col("action_id") <= upto))
        found = tables.read("counts", carryover.DAILY_COUNTS).orderBy("day", "behavior")
        assert [(r.day.day, r.behavior, r.published, r.corrected) for r in found.collect()] == [
            (1, "buy", 0, 1), (1, "pv", 2, 3), (2, "buy", 1, 1), (2, "pv", 1, 2), (3, "pv", 1, 1)
        ]


def test_rainfall_runner(spark):
    base, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="jobs-")
    paths = jobs.run_rainfall_grades(spark, base, out)
    assert spark_rows(spark.read.parquet(paths["rainfall_grades"]))[1] == spark_rows(rainfall.rainfall_grade_job(spark, base))[1]
    counted = spark.read.parquet(paths["rainfall_grades"]).agg(F.sum("readings")).first()[0]
    distinct = spark.read.parquet(f"{base}/rainfall_readings.parquet").select("reading_id").distinct().count()
    assert counted + spark.read.parquet(paths["rainfall_quarantine"]).count() == distinct
