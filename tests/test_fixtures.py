"""Small hand-made cases for each operator, with edge rows (negatives, empty flushes, exact TTL gaps)."""

from pyspark.sql import functions as F

from orderstate.operators.flush import accumulate, count_window_avg, flush_every, fold_values
from orderstate.operators.ordering import chunk_rows, resume_offsets, running_count
from orderstate.operators.patterns import match_rules
from orderstate.operators.snapshot import snapshot_counts
from orderstate.operators.state import ttl_counts, ttl_lookup
from orderstate.functions.scalar import rain_grade

ITEMS = [
    (1, "RECTANGLE", "GREEN"), (2, "TRIANGLE", "BLUE"), (3, "TRIANGLE", "RED"),
    (4, "CIRCLE", "BLUE"), (5, "CIRCLE", "GREEN"), (6, "TRIANGLE", "BLUE"),
    (7, "RECTANGLE", "GREEN"), (8, "CIRCLE", "GREEN"), (9, "TRIANGLE", "GREEN"),
]


def _bucketed(spark, rows, schema, key, width=2):
    return spark.createDataFrame(rows, schema).withColumn("b", F.floor(F.col(key) / width))


def _matches(spark, items, rules):
    df = _bucketed(spark, items, "pos long, shape string, color string", "pos")
    r = spark.createDataFrame(rules, "rule_id int, first_symbol string, second_symbol string, active_from long")
    out = match_rules(df, r, "color", ["pos"], "b", "shape", "pos")
    done = sorted((x.rule_id, x.pos, x.second.pos) for x in out.collect() if x.second is not None)
    waiting = sorted((x.rule_id, x.pos) for x in out.collect() if x.second is None)
    return done, waiting


def test_rule_matching_cases(spark):
    rule = [(0, "RECTANGLE", "TRIANGLE", 0)]
    assert _matches(spark, ITEMS, rule) == ([(0, 1, 9), (0, 7, 9)], [])
    assert _matches(spark, ITEMS[:8], rule) == ([], [(0, 1), (0, 7)])
    assert _matches(spark, ITEMS, [(0, "RECTANGLE", "TRIANGLE", 2)]) == ([(0, 7, 9)], [])
    assert _matches(spark, ITEMS, [(1, "CIRCLE", "CIRCLE", 0)]) == ([(1, 5, 8)], [(1, 4), (1, 8)])


def test_count_window_average_truncates_toward_zero(spark):
    rows = [(1, "a", 3), (2, "a", 5), (3, "a", 7), (4, "a", 4), (5, "a", 2),
            (6, "n", -3), (7, "n", -4), (8, "s", 9), (9, "z", None), (10, "z", None)]
    df = _bucketed(spark, rows, "seq long, k string, v int", "seq")
    out = count_window_avg(df, "k", ["seq"], "b", "v", n=2)
    assert sorted((r.k, r.end_seq, r.avg) for r in out.collect()) == [
        ("a", 2, 4), ("a", 4, 5), ("n", 7, -3), ("z", 10, None)
    ]


FLUSH_ROWS = [(1, "a", 10), (2, "b", 20), (3, "a", 30), (4, "a", 40), (5, "b", 50),
              (6, "c", 60), (7, "a", 70), (8, "b", 80), (9, "b", 90)]


def _flush(spark, whole_stream):
    df = _bucketed(spark, FLUSH_ROWS, "o long, k string, v int", "o")
    aggs = {"total": (F.sum, F.col("v")), "records": (F.count, F.lit(1))}
    out = flush_every(df, "k", ["o"], "b", 3, aggs, whole_stream=whole_stream)
    return sorted((r.trigger_o, r.k, r.total, r.records) for r in out.collect())


def test_flush_whole_stream_and_per_key(spark):
    # The trigger row is dropped; an empty buffer gives a null sum and a zero count.
    assert _flush(spark, True) == [(3, "a", 10, 1), (6, "c", None, 0), (9, "b", 150, 3)]
    assert _flush(spark, False) == [(4, "a", 40, 2), (8, "b", 70, 2)]


def test_rain_grades(spark):
    values = [0, 9, 10, 24, 25, 49, 50, 99, 100, 249, 250, 269, None]
    df = spark.createDataFrame([(v,) for v in values], "mm int")
    counts = {}
    for r in df.select(rain_grade(F.col("mm")).alias("g")).collect():
        counts[r.g] = counts.get(r.g, 0) + 1
    assert counts == {"小雨": 2, "中雨": 2, "大雨": 2, "暴雨": 2, "大暴雨": 2, "特大暴雨": 2, None: 1}


def test_expiring_value_exact_gap_and_renewal(spark):
    rows = [(1, "k", 0, 7, True, False), (2, "k", 500, None, False, True),
            (3, "k", 1000, None, False, True), (4, "k", 2000, None, False, True)]
    df = _bucketed(spark, rows, "o long, k string, t long, v int, w boolean, r boolean", "o")
    plain = ttl_lookup(df, ["k"], ["o"], "b", "t", "v", "w", "r", 1000)
    renew = ttl_lookup(df, ["k"], ["o"], "b", "t", "v", "w", "r", 1000, renew_on_read=True)
    assert [r.state_value for r in plain.orderBy("o").collect()] == [7, None, None]
    assert [r.state_value for r in renew.orderBy("o").collect()] == [7, 7, None]


def test_expiring_counter_restarts(spark):
    rows = [(1, "k", 1, 0), (2, "k", 1, 9), (3, "k", 1, 18), (4, "k", 1, 28), (5, "k", 2, 28)]
    df = _bucketed(spark, rows, "o long, k string, c int, t long", "o")
    out = ttl_counts(df, ["k", "c"], ["o"], "b", "t", 10)
    assert [r["count"] for r in out.orderBy("o").collect()] == [1, 2, 3, 1, 1]


def test_snapshot_whole_stream(spark):
    rows = [(1, "pv", 1, 0), (2, "buy", 1, 1), (3, "pv", 2, 2), (4, "pv", 2, 8), (5, "buy", 1, 9), (6, "pv", 3, 10)]
    df = _bucketed(spark, rows, "o long, key string, cat int, t long", "o")
    out = snapshot_counts(df, "key", "cat", ["o"], "b", "t", 10, n=3, whole_stream=True)
    got = sorted((r.trigger_pos, r.key, r.cat, r["count"]) for r in out.collect())
    assert got == [(3, "pv", 1, 1), (3, "pv", 2, 1), (6, "pv", 2, 2), (6, "pv", 3, 1)]


def test_running_count_resume_and_chunks(spark):
    df = _bucketed(spark, [(1, "a"), (2, "b"), (3, "a")], "seq long, letter string", "seq")
    out = running_count(df, ["seq"], "b")
    assert [(r.letter, r.running_count) for r in out.orderBy("seq").collect()] == [("a", 1), ("b", 2), ("a", 3)]

    saved = spark.createDataFrame(
        [(1, None, 0, 5), (2, None, 0, 3), (2, None, 1, 4), (2, None, 1, 4)],
        "checkpoint_id long, lane string, subtask int, partial_count long",
    )
    assert [(r.subtasks, r.offset) for r in resume_offsets(saved).collect()] == [(2, 7)]
    empty = spark.createDataFrame([], "checkpoint_id long, lane string, subtask int, partial_count long")
    assert resume_offsets(empty).count() == 0

    rows = spark.range(1, 1204).select(F.col("id").alias("seq")).withColumn("b", F.floor(F.col("seq") / 100))
    chunks = chunk_rows(rows, ["seq"], "b", size=500)
    summary = chunks.groupBy("complete").count().collect()
    assert {r.complete: r["count"] for r in summary} == {True: 1000, False: 203}


def test_user_reducer_and_accumulator(spark):
    df = _bucketed(spark, FLUSH_ROWS + [(10, "a", None), (11, "a", 5), (12, "b", 1)], "o long, k string, v int", "o")
    largest = fold_values("o", F.col("v"), F.lit(None).cast("int"), lambda acc, x: F.greatest(acc, x))
    mean = fold_values(
        "o", F.col("v"), F.struct(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct((acc.getField("s") + x).alias("s"), (acc.getField("n") + 1).alias("n")),
        lambda acc: F.when(acc.getField("n") > 0, acc.getField("s") / acc.getField("n")),
    )
    parts = accumulate(F.col("v"), {"s": F.sum, "n": F.count}, lambda p: F.when(p["n"] > 0, p["s"] / p["n"]))
    aggs = {"largest": largest, "mean": mean, "combined": parts, "check_max": (F.max, F.col("v")), "check_avg": (F.avg, F.col("v"))}
    out = flush_every(df, "k", ["o"], "b", 3, aggs, whole_stream=True).collect()
    assert out and all(r.largest == r.check_max and r.mean == r.combined == r.check_avg for r in out)


def test_expiring_counter_continues_from_a_weighted_row(spark):
    # The first row stands for a carried counter of 5 at time 0.
    rows = [(1, "k", 1, 0, 5), (2, "k", 1, 3, 1), (3, "k", 1, 20, 1), (4, "k", 1, 21, 1)]
    df = _bucketed(spark, rows, "o long, k string, c int, t long, w long", "o")
    out = ttl_counts(df, ["k", "c"], ["o"], "b", "t", 10, weight="w")
    assert [r["count"] for r in out.orderBy("o").collect()] == [5, 6, 1, 2]


def test_strict_local_time(spark):
    from orderstate.functions.scalar import parse_local_time

    texts = ["2030-02-28 23:59:59", "2030-02-29 10:00:00", "2030-01-01 24:00:00", "2030-01-01 10:00:60",
             "2030-01-01T10:00:00", "2030-01-01 10:00:00\n", " 2030-01-01 10:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t is not None for r in df.select(parse_local_time(F.col("s")).alias("t")).collect()]
    assert got == [True] + [False] * 8
