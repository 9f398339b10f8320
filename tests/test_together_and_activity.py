"""Partners of items and activity within spans equal a brute-force count, also for very large groups and busy keys."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import pytest

from orderstate.operators.activity import active_keys, peak_within
from orderstate.operators.together import top_partners


def partners(rows, count):
    groups, shared = {}, Counter()
    for group, item in rows:
        if group is not None and item is not None:
            groups.setdefault(group, set()).add(item)
    for items in groups.values():
        shared.update(permutations(items, 2))
    found = {}
    for (item, other), n in shared.items():
        found.setdefault(item, []).append((-n, other))
    return {(i, r, o, -n) for i, others in found.items() for r, (n, o) in enumerate(sorted(others)[:count], 1)}


@pytest.mark.parametrize("large", [0, 6, 1000])
def test_partners_do_not_depend_on_the_size_of_groups(spark, large):
    draw = random.Random(5)
    rows = [(g, int(draw.paretovariate(0.7)) % 60) for g in range(40) for _ in range(draw.choice([1, 3, 8, 30]))]
    rows += [(100, i) for i in range(80)] + [(101, i) for i in range(0, 80, 2)] + [(None, 1), (1, None)] + rows[:20]
    found = top_partners(spark.createDataFrame(rows, "user long, item long"), "user", "item", 3, large)
    assert {tuple(r) for r in found.collect()} == partners(rows, 3)
    assert found.count() == len(partners(rows, 3))


def test_partners_of_nothing(spark):
    assert top_partners(spark.createDataFrame([], "user long, item long"), "user", "item", 3).count() == 0


def test_keys_count_once_in_overlapping_spans(spark):
    start = dt.date(2024, 2, 20)
    active = {"a": [0, 1, 5, 20], "b": [1, 2, 3], "c": [20]}
    rows = [(key, start + dt.timedelta(days=d)) for key, days in active.items() for d in days]
    found = active_keys(spark.createDataFrame(rows, "key string, day date"), "key", "day", {"one": 1, "four": 4})
    expected = {
        (start + dt.timedelta(days=d), sum(d in days for days in active.values()),
         sum(any(d - 4 < e <= d for e in days) for days in active.values()))
        for d in {d for days in active.values() for d in days}
    }
    assert {tuple(r) for r in found.collect()} == expected


def test_peaks_reach_over_midnight(spark):
    draw = random.Random(3)
    times = [(i, key, 86_400 * draw.choice([-1, 0, 1, 2]) + draw.randint(-150, 150)) for i, key in enumerate("aaab" * 60)]
    found = peak_within(spark.createDataFrame(times + times[:9], "id long, key string, t long"), "key", "t", "id", 100)
    expected = set()
    for key in "ab":
        mine = [t for _, k, t in times if k == key]
        peak, before = max((sum(t - 100 < u <= t for u in mine), -t) for t in mine)
        expected.add((key, len(mine), peak, -before))
    assert {tuple(r) for r in found.collect()} == expected
