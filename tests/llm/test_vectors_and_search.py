"""Vector operators and ranked search against brute force, on made-up rows with odd ones among them."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstate.llm import hard_negatives, near_vectors, ranked_search

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<double>, label int, row int, node string, block int, rank int"


def frame(spark, rows):
    """Rows of (vec_id, embedding, label) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 7, "x", 7, 7) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Loose and tight groups of near copies, exact copies, repeated rows and unusable vectors."""
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(40, 12)):
        rows += [centre + rng.normal(size=12) * s for s in (0, 0.01, 0.02, 0.2, 0.3, 0.3)]
    rows += [rows[0] + rng.normal(size=12) * 0.004 for _ in range(60)]
    rows += [rows[6] * 1.0 for _ in range(30)]
    made = [(i, r.tolist(), i % 4) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 12, [NAN] * 12, [INF] + [1.0] * 11, [None] * 12, [1.0, 2.0]]
    made += [(1000 + i, v, i % 3) for i, v in enumerate(odd)]
    return made + [made[3], made[3], (None, rows[9].tolist(), 1), (2000, rows[12].tolist(), None)]


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def padded(v):
    return np.array([*v, *[0.0] * (12 - len(v))])


def test_near_vectors_equal_brute_force(spark, vectors):
    found = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors.link_near_vectors(frame(spark, vectors)).where("vec_id is not null").collect())
    unit = [padded(v) / np.linalg.norm(padded(v)) if usable(v) and any(v) else np.full(12, NAN) for _, v, _ in vectors]
    linked = np.stack(unit) @ np.stack(unit).T >= 0.95
    np.fill_diagonal(linked, False)
    ids = np.array([1 << 60 if i is None else i for i, _, _ in vectors])
    component = ids
    while True:
        least = np.minimum(component, np.where(linked, component, 1 << 60).min(1))
        if (least == component).all():
            break
        component = least
    expected = [(i, n, c, i == c) for i, n, c in zip(ids.tolist(), linked.sum(1).tolist(), component.tolist(), strict=True) if i < 1 << 60]
    assert found == sorted(expected)


def test_bucket_probes_start_with_the_own_bucket_and_find_near_vectors():
    rng = np.random.default_rng(5)
    x, z = rng.normal(size=(2, 500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(1, keepdims=True) * x
    y = 0.95 * x + math.sqrt(1 - 0.95**2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    met = np.zeros(500, bool)
    for table in range(near_vectors.TABLES):
        probes = near_vectors.buckets(x, table)
        assert (probes[:, 0] == near_vectors.buckets(x, table, probes=0)[:, 0]).all()
        met |= (probes == near_vectors.buckets(y, table)[:, :1]).any(1)
    assert met.mean() > 0.97


def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 9)
    found = hard_negatives.mine_hard_negatives(frame(spark, vectors), F.col("vec_id") % 10 == 0)
    rows = [(i, np.floor(256 * padded(v)).astype(int), label) for i, v, label in vectors if None not in (i, label) and usable(v)]
    expected = []
    for a, (anchor, vector, label) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, other, b) for b, (i, v, other) in enumerate(rows) if b != a)
        for low, positive, _, _ in [s for s in scored if s[2] == label][:5]:
            near = [(-s, i) for s, i, other, _ in scored if other != label and 30 * -low <= 100 * -s <= 90 * -low]
            expected += [(anchor, positive, k + 1, i, -low, s) for k, (s, i) in enumerate(near[:10])]
    assert Counter(map(tuple, found.collect())) == Counter(expected) and expected


def test_sorted_lists_stop_early_and_keep_ties():
    values = np.array([[i % 50, -(i % 50)] for i in range(2000)])
    lists = hard_negatives.SortedLists(values, np.arange(2000)[::-1].copy())
    reads = []
    settled = lists._settled
    lists._settled = lambda w, seen, *rest: reads.append(int(seen.sum())) or settled(w, seen, *rest)
    [(best, scores)] = lists.search(np.array([3, -1]), [hard_negatives.Wanted(np.ones(2000, bool), 3)])
    assert scores.tolist() == [4 * 49] * 3 and lists.ids[best].tolist() == [0, 50, 100]
    assert reads[-1] < 200


def test_vector_operators_on_empty_tables(spark):
    empty = frame(spark, [])
    assert near_vectors.link_near_vectors(empty).count() == 0
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def brute_force_ranking(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    small = {c: c + 32 for c in range(65, 91)}
    terms = lambda text: Counter(term.findall((text or "").translate(small)))
    found = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in found:
            length = 10 + (90 * c.total() * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in terms(text) if c[t]
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return Counter(out)


def test_ranked_search_equals_brute_force(spark, odd, monkeypatch):
    # Blocks and bundles far smaller than in use, so that accumulators of many of them are merged.
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 2)
    rng = np.random.default_rng(6)
    words = [f"w{int(x)}" for x in rng.zipf(1.3, 20_000) % 3000]
    made = [(100 + i, " ".join(words[60 * i : 60 * i + int(rng.integers(5, 60))])) for i in range(300)]
    docs = odd.select("doc_id", "text", F.lit(1).alias("row"), F.lit(2).alias("n"), F.lit(3).alias("terms")).unionByName(
        spark.createDataFrame([(*m, 1, 2, 3) for m in made], "doc_id long, text string, row int, n int, terms int")
    )
    items = [("a", "w1 w2 W17 w250"), ("b", "one two three école"), ("c", None), (None, "w5,w5;w6"), ("e", "w3 w4"), ("e", "unknown")]
    found = ranked_search.rank_documents(docs, spark.createDataFrame(items, "item_id string, text string"), 4)
    expected = brute_force_ranking([(r.doc_id, r.text) for r in docs.collect()], items, 4)
    assert Counter(map(tuple, found.collect())) == expected and len(expected) > 12


def test_ranked_search_on_empty_tables(spark, odd):
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert ranked_search.rank_documents(odd.limit(0), items).count() == 0
    assert ranked_search.rank_documents(odd, items.limit(0)).count() == 0
