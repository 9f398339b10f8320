"""Exact Jaccard join of documents on word shingles, as components of linked documents.

Prefix filtering: in any fixed order of all shingles, two sets of a similarity
of ``t`` share one of their first ``n - ceil(t * n) + 1``. Candidates must do so
in two different orders, and only then are whole sets compared. Both orders put
frequent shingles last, so passages that many documents share are rarely among
the first.

Groups of copies may hold thousands of documents, so candidates are compared in
three steps. First each document meets a few chosen ones of its posting lists;
that links a group of copies with a few comparisons per document. Then any two
components that share a list meet in their likeliest pair. Last come all pairs
whose components still differ. In every step bitmaps of the sets, as wide as the
sets are large, rule out nearly all that are less similar than asked for, so
whole sets travel almost only for links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstate.llm.batches import small
from orderstate.llm.components import components
from orderstate.llm.filters import bit_filter, marked
from orderstate.llm.shingles import mix, shingle_sets
from orderstate.operators.scan import stage

PERCENT = 80
#: Counters of the frequency table; it orders shingles and decides nothing else.
SLOTS = 1 << 19
_BLOCKS = 32
#: 64-bit words of the folded bitmap that travels with every posting.
_FEW = 8
#: Pairs that a task gathers before it passes them on.
_GATHERED = 1 << 20
#: Members of a posting list that all others of about their size meet first.
PIVOTS = 2
_PREFIX = "doc_id long, n_shingles long, set_key binary, bits array<long>, few array<long>, first array<long>, other array<int>"
_PAIR = "doc_id long, with_id long"


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in small(batches):
        total += np.bincount(_slots(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch["text"])])), minlength=SLOTS)
    counts = [block.astype("<i8").tobytes() for block in total.reshape(_BLOCKS, -1)]
    yield pa.record_batch({"block": pa.array(range(_BLOCKS), pa.int32()), "counts": pa.array(counts, pa.binary())})


def _add_blocks(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b.as_py(), "<i8") for b in table["counts"])
    return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _levels(docs: DataFrame) -> np.ndarray:
    """How far above the usual count each slot of the frequency table is, as a power of two."""
    parts = docs.select("text").mapInArrow(_count_shingles, "block int, counts binary")
    blocks = parts.groupBy("block").applyInArrow(_add_blocks, "block int, counts binary").orderBy("block").collect()
    if not blocks:
        return np.zeros(SLOTS, np.uint8)
    total = np.concatenate([np.frombuffer(b["counts"], "<i8") for b in blocks]).astype(float)
    usual = np.median(total)
    return np.clip(np.log2(np.maximum(total - usual, 1) / (8 * np.sqrt(usual) + 1)) + 1, 0, 60).astype(np.uint8)


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle flips one bit; two sets differ in at least as many shingles as their bitmaps do in bits.

    It has one or two bits a shingle. A power of two, its width can be halved by
    laying one half over the other.
    """
    width = max(64 * _FEW, 1 << (len(hashes) - 1).bit_length())
    flips = np.bincount((hashes >> np.uint64(32)).astype(np.int64) % width, minlength=width)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _prefixes(levels: Broadcast, percent: int) -> Callable:
    """Per document: the size and key of its set, and its first shingles in either order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = shingle_sets(batch["text"])
            bits = [_bitmap(s) for s in sets]
            first, other = [], []
            for s in sets:
                p = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                level = levels.value[_slots(s)].astype(np.uint64) << np.uint64(56)
                for into, h in ((first, s), (other, mix(s))):
                    order = level | (h >> np.uint64(8))
                    into.append((np.partition(order, p - 1)[:p] if p < len(s) else order) & np.uint64(0xFFFFFFFF))
            yield pa.record_batch({
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "bits": pa.array(bits, pa.list_(pa.int64())),
                "few": pa.array([np.bitwise_xor.reduce(b.reshape(-1, _FEW)) for b in bits], pa.list_(pa.int64())),
                "first": pa.array([p.astype(np.int64) for p in first], pa.list_(pa.int64())),
                "other": pa.array([p.astype(np.uint32).astype(np.int32) for p in other], pa.list_(pa.int32())),
            })

    return run


def _as_arrays(batches: Iterator[pa.RecordBatch], names: list[str]) -> list[np.ndarray]:
    found = [[batch[n].to_numpy(zero_copy_only=False) for n in names] for batch in batches]
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64) for _ in names]


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    distinct = np.unique(np.stack([a, b], 1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
    return pa.record_batch({"doc_id": pa.array(distinct[:, 0], pa.int64()), "with_id": pa.array(distinct[:, 1], pa.int64())})


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One posting per term, size and document, without the lists of a single one."""
    key, doc = _as_arrays(batches, ["key", "doc_id"])
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    fresh = np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))[: len(key)]
    key, doc = key[fresh], doc[fresh]
    _, list_of, size = np.unique(key >> 31, return_inverse=True, return_counts=True)
    kept = size[list_of] > 1
    yield pa.record_batch({"key": pa.array(key[kept], pa.int64()), "doc_id": pa.array(doc[kept], pa.int64())})


def _shortest(key: np.ndarray, percent: int) -> np.ndarray:
    """The first posting of the same list whose size allows a link; keys are sorted."""
    size = key & 0x7FFFFFFF
    return np.searchsorted(key, key - size + -(-percent * size // 100))


def _meet_pivots(percent: int) -> Callable:
    """Pairs each posting with the shortest set of its list that its size allows, and with pivots of about its size.

    The postings of a partition come sorted by term and size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc = _as_arrays(batches, ["key", "doc_id"])
        if not len(key):
            return
        size = key & 0x7FFFFFFF
        a, b = [doc], [doc[_shortest(key, percent)]]
        near = (key >> 31 << 10) + (np.log(size) / -np.log(percent / 100)).astype(np.int64)
        opens = np.append(True, near[1:] != near[:-1])
        run_of = np.cumsum(opens) - 1
        for turn in range(PIVOTS):
            drawn = mix(doc.astype(np.uint64) ^ np.uint64(turn + 1 << 60))
            least = np.minimum.reduceat(drawn, np.flatnonzero(opens))
            pivot = np.zeros(len(least), np.int64)
            chosen = np.flatnonzero(drawn == least[run_of])
            pivot[run_of[chosen]] = chosen
            met = pivot[run_of]
            a.append(doc)
            b.append(doc[met])
        a, b = np.concatenate(a), np.concatenate(b)
        yield _pairs(np.maximum(a, b)[a != b], np.minimum(a, b)[a != b])

    return run


def _likeliest(component: np.ndarray, x: np.ndarray, y: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Of the pairs of each two components, the place of the one that differs least."""
    low, high = np.minimum(component[x], component[y]), np.maximum(component[x], component[y])
    order = np.lexsort((share, high, low))
    low, high = low[order], high[order]
    return order[np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[: len(order)]]


def _meet_others(percent: int, likeliest: bool) -> Callable:
    """Pairs of a posting list whose sizes and bitmaps allow a link and whose components differ.

    With ``likeliest``, one pair for any two components. Each set looks back at
    the shorter ones, one distance at a time, so memory stays in proportion to
    the partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, component, bits = _as_arrays(batches, ["key", "doc_id", "component", "few"])
        if not len(key):
            return
        # Unsigned, as NumPy counts the bits of a negative number's absolute value.
        bits = np.stack(bits).view(np.uint64)
        size = key & 0x7FFFFFFF
        least = _shortest(key, percent)
        here = np.flatnonzero(least < np.arange(len(doc)))
        back, found, gathered = 1, [], 0
        while len(here):
            there = here - back
            apart = component[here] != component[there]
            x, y = here[apart], there[apart]
            differ = np.bitwise_count(bits[x] ^ bits[y]).sum(1)
            both = size[x] + size[y]
            near = differ * (100 + percent) <= (100 - percent) * both
            found.append((x[near], y[near], differ[near] / both[near]))
            gathered += len(found[-1][0])
            back += 1
            here = here[least[here] <= here - back]
            if gathered > _GATHERED or not len(here):
                x, y, share = (np.concatenate(part) for part in zip(*found, strict=True))
                if likeliest:
                    kept = _likeliest(component, x, y, share)
                    x, y, share = x[kept], y[kept], share[kept]
                found, gathered = [(x, y, share)], 0
                if not likeliest or not len(here):
                    yield _pairs(np.maximum(doc[x], doc[y]), np.minimum(doc[x], doc[y]))
                    found = []

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        sets = [s.astype(np.int64) for s in shingle_sets(batch["text"])]
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": pa.array(sets, pa.list_(pa.int64()))})


def _folded(bits: str, words: str) -> str:
    """SQL for a bitmap laid over itself until it has so many words."""
    return f"transform(sequence(0, {words} - 1), i -> aggregate(sequence(i, size({bits}) - 1, {words}), 0L, (a, j) -> a ^ {bits}[j]))"


def _compare(pairs: DataFrame, prefixes: DataFrame, docs: DataFrame, percent: int, name: str) -> DataFrame:
    """The pairs whose bitmaps allow a link, that share a prefix in the second order, and that are similar enough."""
    spark = pairs.sparkSession
    known = prefixes.select("doc_id", "n_shingles", "bits")
    words = "least(size(bits), size(_bits))"
    differ = F.expr(f"aggregate(zip_with({_folded('bits', words)}, {_folded('_bits', words)}, (x, y) -> bit_count(x ^ y)), 0, (a, x) -> a + x)")
    allowed = (100 - percent) * (F.col("n_shingles") + F.col("_n"))
    near = pairs.distinct().join(known, "doc_id").join(known.toDF("with_id", "_n", "_bits"), "with_id")
    near = stage(near.where((100 + percent) * differ <= allowed).select("doc_id", "with_id"), spark, f"{name}-likely")
    wanted = near.select("doc_id").union(near.select("with_id")).distinct()
    bits = bit_filter(wanted.select(F.xxhash64("doc_id").alias("h")))
    asked = marked(bits, F.xxhash64("doc_id"))
    second = prefixes.where(asked).select("doc_id", "other")
    near = near.join(second, "doc_id").join(second.toDF("with_id", "_other"), "with_id").where(F.arrays_overlap("other", "_other"))
    near = stage(near.select("doc_id", "with_id").distinct(), spark, f"{name}-candidates")
    sets = stage(docs.where(asked).join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>"), spark, f"{name}-sets")
    both = near.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("with_id"), F.col("shingles").alias("_with")), "with_id")
    shared = F.size(F.array_intersect("shingles", "_with"))
    union = F.size("shingles") + F.size("_with") - shared
    return stage(both.where(100 * shared >= percent * union).select(F.col("doc_id").alias("u"), F.col("with_id").alias("v")), spark, f"{name}-links")


def _open_lists(shared: DataFrame, links: DataFrame, single: DataFrame) -> DataFrame:
    """The postings of lists that hold several components, sorted by term and size, with component and small bitmap."""
    term = F.shiftright("key", 31)
    known = components(links).withColumnRenamed("node", "doc_id")
    placed = shared.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    # Lists of the same documents, as a group of copies has many, give the same pairs; one of them is enough.
    # Half a hash each, so that the sums of long lists stay in range.
    posting = [F.xxhash64("doc_id", F.col("key").bitwiseAND(0x7FFFFFFF), F.lit(i)).bitwiseAND(0xFFFFFFFF) for i in range(3)]
    members_of = [F.count(F.lit(1)).alias("n"), *[F.sum(h).alias(f"s{i}") for i, h in enumerate(posting)]]
    torn = placed.groupBy(term.alias("term")).agg(F.min("component").alias("a"), F.max("component").alias("b"), *members_of)
    torn = torn.where("a != b").groupBy("n", "s0", "s1", "s2").agg(F.min("term").alias("term"))
    found = placed.withColumn("term", term).join(torn.select("term"), "term", "left_semi").join(single.select("doc_id", "few"), "doc_id")
    return found.repartition("term").sortWithinPartitions("key", "doc_id").drop("term")


def link_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their shingle sets have ``percent`` of their
    union in common; ``component_id`` is the smallest id that links reach.
    Texts without words, and null ones, are linked with nothing. Rows with equal
    ids count as one document that is linked where any of them is; a null id has a
    null component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = spark.sparkContext.broadcast(_levels(docs))
    prefixes = docs.mapInArrow(_prefixes(levels, percent), _PREFIX).withColumn("row", F.monotonically_increasing_id())
    prefixes = stage(prefixes, spark, "prefixes")
    filled = prefixes.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_key").agg(F.min(F.struct("doc_id", "row")).alias("least"))
    classes = stage(classes.select("set_key", F.col("least.doc_id").alias("class_id"), "least.row"), spark, "sets")
    members = stage(filled.select("doc_id", "set_key").join(classes.drop("row"), "set_key").select("doc_id", "class_id"), spark, "classes")
    # One row stands for all that have the same set.
    single = prefixes.join(classes.select("row"), "row", "left_semi")
    postings = single.select(F.explode("first").alias("key"), "n_shingles", "doc_id")
    postings = postings.select((F.shiftleft("key", 31) + F.col("n_shingles")).alias("key"), "doc_id")
    term = F.shiftright("key", 31)
    shared = stage(postings.repartition(term).mapInArrow(_keep_shared, "key long, doc_id long"), spark, "postings")
    by_term = shared.repartition(term).sortWithinPartitions("key", "doc_id")
    links = _compare(by_term.mapInArrow(_meet_pivots(percent), _PAIR), single, docs, percent, "near")
    for name, likeliest in (("next", True), ("rest", False)):
        others = _open_lists(shared, links, single).mapInArrow(_meet_others(percent, likeliest), _PAIR)
        links = links.union(_compare(others, single, docs, percent, name))
    found = components(links.union(members.select(F.col("doc_id").alias("u"), F.col("class_id").alias("v"))))
    return (
        prefixes.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
