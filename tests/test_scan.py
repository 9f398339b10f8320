"""The two-level ordered scan equals a row-by-row model, whatever the bucket layout."""

import random
import sys

import pytest
from pyspark.sql import functions as F

from orderstate.operators.scan import LaneSize, LastSeen, Next, Prev, Rank, RunningSum, scan


def model(rows):
    seen, uniq = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            uniq.append(r)
    lanes = {}
    for r in sorted(uniq, key=lambda r: r[0]):
        lanes.setdefault(r[1], []).append(r)
    out = {}
    for rs in lanes.values():
        total = 0
        for i, r in enumerate(rs):
            before = [x[2] for x in rs[:i] if x[2] is not None]
            after = [x[2] for x in rs[i + 1:] if x[2] is not None]
            excl = total
            total += r[2] or 0
            out[r[0]] = (
                i + 1, len(rs), total, excl,
                before[-1] if before else None,
                r[2] if r[2] is not None else (before[-1] if before else None),
                after[0] if after else None,
            )
    return out


@pytest.mark.parametrize("width", [1, 7, 97, 10_000])
def test_scan_matches_model(spark, width):
    rnd = random.Random(width)
    rows = [(i, rnd.choice(["a", "b", None, "a", "a"]), rnd.choice([None, 1, 5, -3])) for i in range(600)]
    rows += [rows[5], rows[100], rows[100], rows[599]]  # redelivered copies
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, lane string, v int").withColumn("b", F.floor(F.col("k") / width))
    ops = [
        Rank("r"), LaneSize("n"), RunningSum("s", F.col("v")), RunningSum("se", F.col("v"), inclusive=False),
        Prev("p", F.col("v")), LastSeen("ls", F.col("v")), Next("nx", F.col("v")),
    ]
    out = scan(df, ["lane"], ["k"], "b", ops, dedup_key="k")
    got = {r.k: (r.r, r.n, r.s, r.se, r.p, r.ls, r.nx) for r in out.collect()}
    assert got == model(rows)


def test_whole_stream_lane(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("k"), (F.col("id") % 37).alias("b2"))
    df = df.withColumn("b", F.floor(F.col("k") / 64))
    out = scan(df, [], ["k"], "b", [Rank("pos")])
    assert {r.k: r.pos for r in out.collect()} == {k: k for k in range(1, 1001)}


@pytest.mark.parametrize("width", [1, 3, 50, 10_000])
def test_ttl_counts_match_model_across_ranges(spark, width):
    from orderstate.operators.state import ttl_counts

    rnd = random.Random(100 + width)
    rows, t = [], 0
    for i in range(400):
        t += rnd.choice([0, 1, 4, 5, 6, 10])  # gaps below, at and above a TTL of 5
        rows.append((i, rnd.choice(["x", "y", None]), t))
    rows += [rows[3], rows[200]]  # redelivered copies
    df = spark.createDataFrame(rows, "k long, lane string, t long").withColumn("b", F.floor(F.col("k") / width))
    got = {r.k: r["count"] for r in ttl_counts(df, ["lane"], ["k"], "b", "t", 5, dedup_key="k").collect()}
    expected, state = {}, {}
    for k, lane, t in sorted(set(rows)):
        count, last = state.get(lane, (0, None))
        count = 1 if last is None or t - last >= 5 else count + 1
        state[lane] = (count, t)
        expected[k] = count
    assert got == expected


def test_hot_lane_spreads_over_tasks(spark):
    """A lane holding a third of all rows is ranked by many tasks, and exactly."""
    from orderstate.operators.ordering import running_count
    from orderstate.operators.scan import lane_window, range_bucket

    rows = spark.range(0, 30_000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("user"),
    )
    rows = rows.withColumn("b", range_bucket(spark, rows, F.col("seq"), rows_per_bucket=1_000))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        data, w = lane_window(rows, ["user"], ["seq"], "b")
        tasks = data.withColumn("r", F.row_number().over(w)).where("user = 'hot'").select(F.spark_partition_id().alias("t"))
        assert tasks.distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    out = running_count(rows, ["seq"], "b", lane=["user"])
    got = [r.running_count for r in out.where("user = 'hot'").orderBy("seq").collect()]
    assert got == list(range(1, 10_001))


@pytest.mark.parametrize("rows_per_bucket", ["100", "1000000"])
def test_many_lanes_split_only_hot_lanes(spark, rows_per_bucket):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "a", "a", "b", None] + [f"u{j}" for j in range(40)]), rnd.choice([None, 2, 7])) for i in range(900)]
    rows += [rows[10], rows[500]]  # redelivered copies
    df = spark.createDataFrame(rows, "k long, lane string, v int").withColumn("b", F.floor(F.col("k") / 13))
    ops = [Rank("r"), LaneSize("n"), RunningSum("s", F.col("v")), RunningSum("se", F.col("v"), inclusive=False),
           Prev("p", F.col("v")), LastSeen("ls", F.col("v")), Next("nx", F.col("v"))]
    spark.conf.set("orderstate.scan.rowsPerBucket", rows_per_bucket)
    try:
        out = scan(df, ["lane"], ["k"], "b", ops, dedup_key="k", many_lanes=True)
        got = {r.k: (r.r, r.n, r.s, r.se, r.p, r.ls, r.nx) for r in out.collect()}
    finally:
        spark.conf.unset("orderstate.scan.rowsPerBucket")
    assert got == model(rows)
    assert "_scan_range" not in out.columns


def test_large_inputs_are_dealt_to_tasks_by_rows(spark, monkeypatch):
    from orderstate.operators.scan import lane_window, range_bucket

    monkeypatch.setattr(sys.modules["orderstate.operators.scan"], "ROWS_PER_TASK", 100)
    rows = spark.range(10_000).select((F.col("id") % 500).alias("user"), F.col("id").alias("seq"))
    rows = rows.withColumn("b", range_bucket(spark, rows, F.col("seq")))
    data, _ = lane_window(rows.where("seq >= 0"), ["user"], ["seq"], "b")
    assert data.rdd.getNumPartitions() == 100


def test_hot_and_small_lanes_in_one_scan(spark):
    key = "orderstate.scan.rowsPerBucket"
    rows = spark.range(600).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 50).alias("user"), F.col("id").alias("seq"))
    rows = rows.unionByName(rows.where("seq % 3 = 0")).withColumn("b", F.floor(F.col("seq") / 40))
    spark.conf.set(key, "100")
    try:
        out = scan(rows, ["user"], ["seq"], "b", [Rank("r"), LaneSize("n"), Next("next", F.col("seq"))], dedup_key="seq", many_lanes=True)
        found = sorted((r.seq, r.r, r.n, r.next) for r in out.collect())
    finally:
        spark.conf.unset(key)
    lanes = {}
    for i in range(600):
        lanes.setdefault(-1 if i % 2 == 0 else i % 50, []).append(i)
    expected = sorted((s, k + 1, len(lane), lane[k + 1] if k + 1 < len(lane) else None) for lane in lanes.values() for k, s in enumerate(lane))
    assert found == expected


def test_ttl_counts_marks_last_row_of_each_key_and_value(spark):
    from orderstate.operators.state import ttl_counts

    rows = [("a", i, i // 4, i // 5) for i in range(20)]
    df = spark.createDataFrame(rows, "k STRING, t LONG, epoch LONG, b LONG")
    ends = ttl_counts(df, ["k"], ["t"], "b", "t", 5, ends=["epoch"]).where("_ends").collect()
    # Ends of epochs (3, 7, ...) and of ranges (4, 9, ...); every other row is left out.
    assert sorted((r.t, r["count"]) for r in ends) == [(t, t + 1) for t in (3, 4, 7, 9, 11, 14, 15, 19)]


def test_a_single_lane_is_dealt_to_tasks_by_rows(spark, monkeypatch):
    from orderstate.operators.scan import lane_window, range_bucket

    monkeypatch.setattr(sys.modules["orderstate.operators.scan"], "ROWS_PER_TASK", 100)
    rows = spark.range(10_000).select(F.col("id").alias("seq"))
    rows = rows.withColumn("b", range_bucket(spark, rows, F.col("seq")))
    data, w = lane_window(rows, [], ["seq"], "b")
    assert data.withColumn("r", F.row_number().over(w)).rdd.getNumPartitions() == 100
