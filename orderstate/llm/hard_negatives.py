"""Hard-negative mining with the threshold algorithm over per-dimension sorted lists.

For training retrieval models, every anchor needs rows of another label that
score nearly as high as a row of its own. All rows are cut into blocks of equal
size. In each block every dimension has a list of its rows in the order of
their values, and an anchor reads these lists from the side that the sign of
its own component favours. A row seen for the first time is scored as a whole.
What the positions reached would add up to is a bound for all rows not yet
seen; reading ends when no such row can be among the wanted ones.

Scores are integers, so results do not depend on the order of additions, on
blocks or on retries. Only the best rows of each block are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstate.operators.scan import stage

#: Rows whose sorted lists one task holds.
BLOCK_ROWS = 2048
#: Anchors that one task searches for; the rows are copied once for so many of them.
GROUP_ANCHORS = 4096
#: Entries that are first read from every list; each further step reads twice as far.
FIRST_DEPTH = 16
_EXACT_FLOAT = 2**53


@dataclass
class Wanted:
    """The best ``k`` rows among those marked in ``allowed`` with a score from ``low`` to ``high``."""

    allowed: np.ndarray
    k: int
    low: float = -np.inf
    high: float = np.inf


class SortedLists:
    """The rows of a block and, for every dimension, their order by value."""

    def __init__(self, values: np.ndarray, ids: np.ndarray):
        self.values, self.ids = values, ids
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(values.T, self.order, axis=1)
        self.largest = int(np.abs(values).max(initial=0))

    def search(self, anchor: np.ndarray, wanted: list[Wanted]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``wanted`` the positions and scores of its rows, best first, equal scores by id."""
        n = len(self.values)
        kind = np.float64 if self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < _EXACT_FLOAT else np.int64
        rows, weights = self.values.astype(kind, copy=False), anchor.astype(kind)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen, scores = np.zeros(n, bool), np.zeros(n, kind)
        read, depth = 0, min(FIRST_DEPTH, n)
        while read < n:
            reached = np.zeros(n, bool)
            reached[self.order[up, n - depth : n - read]] = True
            reached[self.order[down, read:depth]] = True
            new = np.flatnonzero(reached & ~seen)
            scores[new] = rows[new] @ weights
            seen[new] = True
            bound = self.sorted[up, n - depth] @ anchor[up] + self.sorted[down, depth - 1] @ anchor[down]
            if seen.all() or all(self._settled(w, seen, scores, bound) for w in wanted):
                break
            read, depth = depth, min(2 * depth, n)
        if not len(up) and not len(down):
            seen[:] = True
        return [self._best(w, seen, scores) for w in wanted]

    def _settled(self, w: Wanted, seen: np.ndarray, scores: np.ndarray, bound: int) -> bool:
        """Whether every unseen row scores below the range, or below the last wanted row strictly."""
        if bound < w.low:
            return True
        found = scores[seen & w.allowed & (scores >= w.low) & (scores <= w.high)]
        return len(found) >= w.k and np.partition(found, len(found) - w.k)[len(found) - w.k] > bound

    def _best(self, w: Wanted, seen: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = np.flatnonzero(seen & w.allowed & (scores >= w.low) & (scores <= w.high))
        best = found[np.lexsort((self.ids[found], -scores[found]))[: w.k]]
        return best, scores[best].astype(np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = column.to_pylist()
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _width(*tables: pa.Table) -> int:
    return max((len(v) for t in tables for v in t["q"].to_pylist()), default=0)


def _search_block(wanted: Callable[[dict, np.ndarray, np.ndarray], list[Wanted]]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A cogroup function: the rows of a block and the anchors that search it."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: dict[str, list] = {c: [] for c in ("anchor", "wanted", "row", "id", "score")}
        if rows.num_rows and anchors.num_rows:
            size = _width(rows, anchors)
            keys, labels = rows["row"].to_numpy(), np.array(rows["label"].to_pylist(), object)
            lists = SortedLists(_matrix(rows["q"], size), rows["id"].to_numpy())
            for anchor, vector in zip(anchors.drop_columns(["q"]).to_pylist(), _matrix(anchors["q"], size), strict=True):
                for i, (best, scores) in enumerate(lists.search(vector, wanted(anchor, keys, labels))):
                    out["anchor"] += [anchor["row"]] * len(best)
                    out["wanted"] += [i] * len(best)
                    out["row"] += keys[best].tolist()
                    out["id"] += lists.ids[best].tolist()
                    out["score"] += scores.tolist()
        types = {"anchor": pa.int64(), "wanted": pa.int32(), "row": pa.int64(), "id": pa.int64(), "score": pa.int64()}
        return pa.table({c: pa.array(v, types[c]) for c, v in out.items()})

    return run


_FOUND = "anchor long, wanted int, row long, id long, score long"


def _search(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], wanted, k: int) -> DataFrame:
    """The best ``k`` rows of all blocks for every anchor and each thing wanted of it, with their ``rank``."""
    n_rows, n_anchors = counts
    blocks, groups = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // GROUP_ANCHORS))
    spread = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", spread(blocks, 1)).withColumn("group", every(groups))
    right = anchors.withColumn("group", spread(groups, 2)).withColumn("block", every(blocks))
    found = (
        left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(_search_block(wanted), _FOUND)
    )
    order = Window.partitionBy("anchor", "wanted").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels.

    ``vectors`` has ``vec_id, embedding, label``. A component counts as
    ``floor(scale * component)`` and a score is the integer inner product with
    the anchor, which must fit in 64 bits. Higher scores come first, ties by
    smaller id. A negative scores from ``low`` to ``high`` percent of the
    positive. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; an anchor or positive without negatives
    has no rows.

    Rows with a null id, label or vector, and those with a null or non-finite
    component, take no part. Repeated rows count each on its own. Shorter
    vectors are filled up with zeros. Further columns are ignored.
    """
    spark = vectors.sparkSession
    v = F.col("embedding")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    quantised = F.transform(v, lambda x: F.floor(x.cast("double") * F.lit(scale)))
    rows = stage(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & finite).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"), "label",
            quantised.alias("q"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        spark, "vectors",
    )
    counts = tuple(rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first())
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def same_label(anchor: dict, keys: np.ndarray, labels: np.ndarray) -> list[Wanted]:
        return [Wanted((labels == anchor["label"]) & (keys != anchor["row"]), positives)]

    def other_label(anchor: dict, keys: np.ndarray, labels: np.ndarray) -> list[Wanted]:
        other = labels != anchor["label"]
        return [Wanted(other, negatives, -(-low * s // 100), high * s // 100) for s in anchor["scores"]]

    near = stage(_search(rows, anchors, counts, same_label, positives), spark, "positives")
    scores = near.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("s"))
    scored = stage(anchors.join(scores, "row").select("row", "label", "q", F.col("s.score").alias("scores")), spark, "anchors")
    far = _search(rows, scored, counts, other_label, negatives)
    return (
        far.withColumnsRenamed({"id": "negative_id", "score": "negative_score", "row": "negative"})
        .join(
            near.select("anchor", (F.col("rank") - 1).alias("wanted"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
            ["anchor", "wanted"],
        )
        .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
