"""Rule matching equals a row-by-row model, in one go and carried on from rows that wait."""

import random

import pytest
from pyspark.sql import functions as F

from orderstate.operators import patterns
from orderstate.operators.scan import ROWS_PER_BUCKET_CONF, scan

RULES = [(1, "a", "b", 0), (2, "a", "c", 30), (3, "b", "b", 0), (4, "c", "a", 55), (5, "a", "b", 40)]


def _model(rows, rules):
    rows = sorted(set(rows), key=lambda r: (r[2], r[0]))
    out = set()
    for rule, first, second, start in rules:
        for i, (pos, user, t, symbol) in enumerate(rows):
            if symbol == first and t >= start:
                later = (r[0] for r in rows[i + 1:] if r[1] == user and r[3] == second)
                out.add((rule, pos, next(later, None)))
    return out


@pytest.mark.parametrize("per_scan", [8, 0])
@pytest.mark.parametrize("per_range", [1_000_000, 20])
def test_matches_follow_the_model(spark, monkeypatch, per_scan, per_range):
    monkeypatch.setattr(patterns, "SYMBOLS_PER_SCAN", per_scan)
    spark.conf.set(ROWS_PER_BUCKET_CONF, per_range)
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3, None]), i // 3, rnd.choice("abcd")) for i in range(300)]
    items = spark.createDataFrame(rows + rows[::7], "id BIGINT, user BIGINT, t BIGINT, symbol_ STRING")
    items = items.withColumn("b", F.floor(F.col("t") / 10))
    rules = spark.createDataFrame(RULES, "rule_id INT, first_symbol STRING, second_symbol STRING, active_from BIGINT")

    def match(part, waiting=None):
        return patterns.match_rules(part, rules, "user", ["t", "id"], "b", "symbol_", "t", dedup_key="id", waiting=waiting)

    def found(m):
        return sorted((r.rule_id, r.id, r.second and r.second.id) for r in m.collect())

    want = sorted(_model(rows, RULES), key=str)
    assert sorted(found(match(items)), key=str) == want
    first = match(items.where("t < 50")).localCheckpoint()
    rest = match(items.where("t >= 50"), first.where("second is null"))
    both = found(first.where("second is not null")) + found(rest)
    spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert sorted(both, key=str) == want


def test_a_row_is_scanned_once_whatever_the_number_of_rules(spark, monkeypatch):
    scanned = []
    monkeypatch.setattr(patterns, "scan", lambda df, *args, **kw: scanned.append(df.count()) or scan(df, *args, **kw))
    items = spark.range(100).selectExpr("id", "1 as user", "if(id % 2 = 0, 'a', 'b') as s", "0 as b")
    rules = spark.createDataFrame([(i, "a", "b", 0) for i in range(20)], "rule_id INT, first_symbol STRING, second_symbol STRING, active_from BIGINT")
    assert patterns.match_rules(items, rules, "user", ["id"], "b", "s", "id").count() == 20 * 50
    assert scanned == [100]
