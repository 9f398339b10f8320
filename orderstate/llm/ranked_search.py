"""Ranked lexical search with pipelined term partitioning.

Every owner holds the postings of its own terms. The items travel in bundles
from owner to owner and carry sparse accumulators of document scores: each
owner adds the contributions of its terms and hands the bundle on. Owners of
rare terms come first, so that soon most documents cannot reach the best ones
any more whatever common terms would add; these are dropped from the bundle.
The bound behind that is exact, so no result depends on it.

Documents are dealt to blocks of equal size and a bundle has one copy per
block, so that no task sees more than a block's postings and no accumulator
grows with the corpus. Only the best documents of each block are merged. All
arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstate.llm.batches import small
from orderstate.operators.scan import stage

#: Owners that a bundle passes; each has about the same number of postings.
OWNERS = 4
#: Documents whose postings meet a bundle in one task, and items in one bundle.
BLOCK_DOCUMENTS = 4096
BUNDLE_ITEMS = 256
#: Terms are dealt to owners by this many hash slots, which bounds the table that every task gets.
SLOTS = 1 << 18

# Letters and digits, ASCII capitals made small, and all bytes of other characters; the rest separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() and b < 128 else 32 for b in range(256)).lower()
_POSTINGS = "row long, doc_id long, n long, terms binary, counts binary"
_BUNDLE = "row long, terms array<long>, weights array<long>, most array<long>, docs array<long>, ids array<long>, scores array<long>"


def _slot(terms: np.ndarray) -> np.ndarray:
    return terms & (SLOTS - 1)


def count_terms(text: bytes | None) -> Counter:
    """How often each term is in ``text`` (UTF-8; null has none)."""
    return Counter((text or b"").translate(_TERM_BYTES).split())


def _hashes(terms: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t) for t in terms], np.uint64).view(np.int64)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_hashes(list(count_terms(t))) for t in batch["text"].cast(pa.binary()).to_pylist()]
        rows = np.repeat(batch["row"].to_numpy(), [len(f) for f in found])
        yield pa.record_batch({"row": pa.array(rows, pa.int64()), "term": pa.array(np.concatenate([np.zeros(0, np.int64), *found]))})


def _postings(slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's length and the terms of it that lie in the marked ``slots``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(SLOTS, bool)
        wanted[slots] = True
        for batch in small(batches):
            n, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = count_terms(text)
                n.append(found.total())
                hashes = _hashes(list(found))
                keep = wanted[_slot(hashes)]
                terms.append(hashes[keep].tobytes())
                counts.append(np.fromiter(found.values(), np.int64, len(found))[keep].astype(np.int32).tobytes())
            yield pa.record_batch(
                [batch["row"], batch["doc_id"], pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["row", "doc_id", "n", "terms", "counts"],
            )

    return run


class _Block:
    """Postings of several documents as flat arrays: ``doc`` is the position of the document."""

    def __init__(self, table: pa.Table | pa.RecordBatch, n_docs: int, n_terms: int):
        terms = table["terms"].to_pylist()
        self.term = np.frombuffer(b"".join(terms), np.int64)
        count = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).astype(np.int64)
        self.doc = np.repeat(np.arange(len(terms)), [len(t) // 8 for t in terms])
        length = 10 + 90 * table["n"].to_numpy() * n_docs // max(n_terms, 1)
        self.impact = 1_000_000_000 * count // (1000 * count + 8 * length[self.doc])


def _term_totals(n_docs: int, n_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _Block(batch, n_docs, n_terms)
            terms, place = np.unique(block.term, return_inverse=True)
            most = np.zeros(len(terms), np.int64)
            np.maximum.at(most, place, block.impact)
            yield pa.record_batch({"term": terms, "df": np.bincount(place, minlength=len(terms)).astype(np.int64), "most": most})

    return run


def _owners(volumes: list) -> np.ndarray:
    """The owner of each slot: slots with few postings first, about as many postings for each owner."""
    slots = np.array([v["slot"] for v in volumes], np.int64)
    size = np.array([v["df"] for v in volumes], np.int64)
    order = np.argsort(size, kind="stable")
    before = np.cumsum(size[order]) - size[order]
    owners = np.full(SLOTS, -1, np.int8)
    owners[slots[order]] = before * OWNERS // max(int(size.sum()), 1)
    return owners


def _owned(owner: int, owners: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The postings of one owner's terms, by document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = [], []
            for t, c in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                t = np.frombuffer(t, np.int64)
                keep = owners[_slot(t)] == owner
                terms.append(t[keep].tobytes())
                counts.append(np.frombuffer(c, np.int32)[keep].tobytes())
            out = pa.record_batch(
                [batch["row"], batch["doc_id"], batch["n"], pa.array(terms, pa.binary()), pa.array(counts, pa.binary())], batch.schema.names
            )
            yield out.filter(pa.array([len(t) > 0 for t in terms], pa.bool_()))

    return run


def _values(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [v.values.to_numpy(zero_copy_only=False) for v in column]


def _merge(docs: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, first, place = np.unique(docs, return_index=True, return_inverse=True)
    total = np.zeros(len(docs), np.int64)
    np.add.at(total, place, scores)
    return docs, ids[first], total


def _visit(owner: int, owners: np.ndarray, totals: tuple[int, int], k: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """A cogroup function: a bundle visits an owner within one block of documents."""

    def run(key: tuple, items: pa.Table, postings: pa.Table) -> pa.Table:
        block = _Block(postings, *totals)
        order = np.argsort(block.term, kind="stable")
        term, doc, impact = block.term[order], block.doc[order], block.impact[order]
        rows, names = postings["row"].to_numpy(), postings["doc_id"].to_numpy()
        carried = [_values(items[c]) for c in ("terms", "weights", "most", "docs", "ids", "scores")]
        out: list[tuple] = []
        for terms, weights, most, docs, ids, scores in zip(*carried, strict=True):
            mine = owners[_slot(terms)]
            added = np.zeros(len(rows), np.int64)
            for t, w in zip(terms[mine == owner], weights[mine == owner], strict=True):
                a, b = np.searchsorted(term, t, "left"), np.searchsorted(term, t, "right")
                added[doc[a:b]] += w * impact[a:b]
            new = np.flatnonzero(added)
            docs, ids, scores = _merge(
                np.concatenate([docs, rows[new]]), np.concatenate([ids, names[new]]), np.concatenate([scores, added[new]])
            )
            if owner == OWNERS - 1:
                keep = np.lexsort((docs, ids, -scores))[:k]
            else:
                # A document that later owners cannot lift to the k-th best of this block is out.
                later = int((weights * most)[mine > owner].sum())
                kth = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else 0
                keep = np.flatnonzero(scores + later >= kth)
            out.append((docs[keep], ids[keep], scores[keep]))
        columns = [pa.array([o[i] for o in out], pa.list_(pa.int64())) for i in range(3)]
        same = [items[c] for c in ("row", "terms", "weights", "most")]
        table = pa.table([*same, *columns], ["row", "terms", "weights", "most", "docs", "ids", "scores"])
        for name, value in zip(("bundle", "block"), key, strict=True):
            table = table.append_column(name, pa.array([value.as_py()] * items.num_rows, pa.int32()))
        return table

    return run


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) with the highest scores for each item (``item_id, text``).

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z
    are made small. A term weighs more the fewer documents have it, and counts
    less in longer documents. Returns ``item_id, rank, doc_id, score``: ranks
    from 1, equal scores by ascending ``doc_id``, scores above 0 only.

    Null and empty texts have no terms; items without terms have no rows.
    Documents with a null id count in the statistics but are not returned.
    Repeated rows count and are ranked each on its own. Terms are told apart by
    64-bit hashes. Further columns are ignored.
    """
    spark = documents.sparkSession
    row = F.monotonically_increasing_id().alias("row")
    items = stage(items.select(row, "item_id", F.col("text").cast("string")), spark, "items")
    terms = stage(items.select("row", "text").mapInArrow(_item_terms, "row long, term long"), spark, "item-terms")
    slot = F.col("term").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")
    slots = np.array([r["slot"] for r in terms.select(slot).distinct().collect()], np.int64)  # at most SLOTS
    docs = documents.select(row, F.col("doc_id").cast("long"), F.col("text").cast("string"))
    postings = stage(docs.mapInArrow(_postings(slots), _POSTINGS).where("n > 0"), spark, "postings")
    totals = tuple(int(v or 0) for v in postings.agg(F.count(F.lit(1)), F.sum("n")).first())

    found = postings.select("n", "terms", "counts").mapInArrow(_term_totals(*totals), "term long, df long, most long")
    found = found.groupBy("term").agg(F.sum("df").alias("df"), F.max("most").alias("most"))
    found = stage(found.join(terms.select("term").distinct(), "term"), spark, "terms")
    owners = _owners(found.groupBy(slot).agg(F.sum("df").alias("df")).collect())  # at most SLOTS

    weight = F.floor(1000 * F.log((2 * F.lit(float(totals[0])) + 2) / (2 * F.col("df") + 1))).alias("weight")
    weighted = terms.join(found.select("term", weight, "most"), "term").groupBy("row").agg(F.collect_list(F.struct("term", "weight", "most")).alias("t"))
    blocks = max(1, -(-totals[0] // BLOCK_DOCUMENTS))
    bundles = max(1, -(-items.count() // BUNDLE_ITEMS))
    deal = lambda n, name: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    nothing = F.array().cast("array<long>")
    carried = weighted.select(
        "row", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.most").alias("most"),
        nothing.alias("docs"), nothing.alias("ids"), nothing.alias("scores"), deal(bundles, "bundle"), every(blocks, "block"),
    )
    for owner in range(OWNERS):
        owned = postings.where("doc_id is not null").mapInArrow(_owned(owner, owners), _POSTINGS)
        owned = owned.select("*", deal(blocks, "block"), every(bundles, "bundle"))
        both = carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block"))
        carried = both.applyInArrow(_visit(owner, owners, totals, k), f"{_BUNDLE}, bundle int, block int")

    best = carried.select("row", F.explode(F.arrays_zip("docs", "ids", "scores")).alias("d"))
    order = Window.partitionBy("row").orderBy(F.desc("d.scores"), "d.ids", "d.docs")
    best = best.where("d.scores > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(items.select("row", "item_id"), "row").select(
        "item_id", "rank", F.col("d.ids").alias("doc_id"), F.col("d.scores").alias("score")
    )
