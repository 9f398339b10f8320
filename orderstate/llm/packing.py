"""Pack documents into training sequences of a fixed length with few gaps.

The plan is made on the histogram of lengths, which is as small for any number
of documents: patterns of two or three lengths that fill a sequence are
enumerated, non-negative least squares fits how often each repeats, and what
rounding leaves over is packed best fit first. Documents then take the places
of the plan by their rank among those of equal length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstate.llm.batches import small
from orderstate.llm.tokens import shared_tokenizer
from orderstate.operators.scan import Rank, range_bucket, scan, stage

#: Second lengths that are tried beside each first length.
PARTNERS = 24
ROUNDS = 300
ROWS_PER_RANGE = 100_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Plan:
    """Places by (length, rank): ``key`` is ``length << 40 | first rank``, ranks from 0."""

    key: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _place(keys: np.ndarray, first: np.ndarray, offset: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each document from the arrays of a plan."""
    key = (length << 40) | rank
    slot = np.searchsorted(keys, key, side="right") - 1
    return first[slot] + (key - keys[slot]), offset[slot]


def _patterns(counts: np.ndarray, size: int) -> np.ndarray:
    """Rows of three lengths (0: none) that fill a sequence exactly."""
    present = np.flatnonzero(counts)
    present = present[(present > 0) & (present < size)]
    if not len(present):
        return np.zeros((0, 3), np.int64)
    partners = present[np.unique(np.linspace(0, len(present) - 1, PARTNERS).astype(int))]
    a, b = (x.ravel() for x in np.meshgrid(present, np.concatenate(([0], partners)), indexing="ij"))
    c = size - a - b
    found = np.stack([a, b, np.maximum(c, 0)], 1)[(c > 0) & (counts[np.maximum(c, 0)] > 0)]
    return np.unique(np.sort(found, 1), axis=0)


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats whose lengths add up to ``counts``."""
    target = counts.astype(float)
    target[0] = 0
    pull = target[patterns].sum(1)
    x = pull / 3 / np.maximum(np.bincount(patterns.ravel(), minlength=len(counts))[patterns].max(1), 1)
    for _ in range(ROUNDS):
        made = np.bincount(patterns.ravel(), np.repeat(x, 3), len(counts))
        made[0] = 0
        x *= pull / np.maximum(made[patterns].sum(1), 1e-9)
    return x


def _round(patterns: np.ndarray, x: np.ndarray, counts: np.ndarray) -> tuple[list, np.ndarray]:
    """Whole repeats, largest first, never more than the documents that are left."""
    left, used = counts.copy(), []
    for i in np.argsort(-x, kind="stable"):
        lengths, need = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        n = int(min(round(float(x[i])), (left[lengths] // need).min()))
        if n > 0:
            left[lengths] -= n * need
            used.append((n, [(int(a), int(m)) for a, m in zip(lengths, need, strict=True)]))
    return used, left


def _best_fit(counts: np.ndarray, size: int) -> list:
    """Best fit, longest first, over groups of sequences that are filled alike."""
    groups: dict[int, list] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        fresh: dict[int, list] = {}
        while n and (spaces := [s for s in groups if s >= length]):
            space = min(spaces)
            repeats, parts = groups[space].pop()
            if not groups[space]:
                del groups[space]
            each = min(space // length, n)
            take = min(repeats, n // each)
            if take < repeats:
                groups.setdefault(space, []).append((repeats - take, parts))
            fresh.setdefault(space - each * length, []).append((take, (parts, length, each)))
            n -= take * each
        while n:
            each = min(size // length, n)
            take = n // each
            fresh.setdefault(size - each * length, []).append((take, (None, length, each)))
            n -= take * each
        for space, found in fresh.items():
            groups.setdefault(space, []).extend(found)
    packed = []
    for found in groups.values():
        for repeats, parts in found:
            lengths = []
            while parts:
                parts, length, each = parts
                lengths.append((length, each))
            packed.append((repeats, lengths[::-1]))
    return packed


def make_plan(counts: np.ndarray, size: int) -> Plan:
    """Plan for ``counts[length]`` documents of each length up to ``size``."""
    patterns = _patterns(counts, size)
    fitted, left = _round(patterns, _fit_repeats(patterns, counts), counts) if len(patterns) else ([], counts)
    plans = [fitted + _best_fit(left, size), _best_fit(counts, size)]
    # Few documents of each length leave little to repeat; then best fit alone can be tighter.
    used = min(plans, key=lambda plan: sum(repeats for repeats, _ in plan))
    taken = np.zeros(size + 1, np.int64)
    key, first, offset, n = [], [], [], 0
    for repeats, lengths in used:
        at = 0
        for length, each in lengths:
            for _ in range(each):
                key.append((length << 40) | int(taken[length]))
                first.append(n)
                offset.append(at)
                taken[length] += repeats
                at += length
        n += repeats
    order = np.argsort(np.array(key, np.int64))
    return Plan(*(np.array(x, np.int64)[order] for x in (key, first, offset)), n)


def cut(docs: DataFrame, vocabulary: str, end_id: int, size: int) -> DataFrame:
    """The pieces of every whole text's ids, with ``end_id`` behind the last; only texts of more than ``size`` ids are cut.

    A null text has the end id alone; every row is a document of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        tokenizer = shared_tokenizer(shared.value)
        for batch in small(batches):
            ids, sizes = tokenizer.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            ends = np.cumsum(sizes + 1)
            n = -(-(sizes + 1) // size)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            first = (ends - sizes - 1)[row] + piece * size
            last = np.minimum(first + size, ends[row])
            yield pa.record_batch({
                "doc_id": batch["doc_id"].cast(pa.int64()).take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * size, pa.int64()),
                "length": pa.array(last - first, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(first, last, strict=True)], pa.int64()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, _PIECE)


def pack(docs: DataFrame, vocabulary: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of ``docs`` (see ``cut``); an empty table gives an empty one."""
    spark = docs.sparkSession
    pieces = stage(cut(docs, vocabulary, end_id, size), spark, "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[row["length"]] = row["count"]
    plan = make_plan(counts, size)
    places = spark.sparkContext.broadcast((plan.key, plan.first_sequence, plan.offset))

    def run(batches):
        for batch in batches:
            rank = batch["rank"].to_numpy(zero_copy_only=False) - 1
            sequence, offset = _place(*places.value, batch["length"].to_numpy(zero_copy_only=False), rank)
            columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.record_batch(columns | {"sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())})

    # Ranks within a length, counted in ranges of ids: one length may hold most rows.
    known = pieces.withColumn("_id", F.coalesce("doc_id", F.lit(0)))
    ranked = scan(
        known.withColumn("_part", range_bucket(spark, known, F.col("_id"), ROWS_PER_RANGE)),
        ["length"], ["_id", "piece", "ids_crc32"], "_part", [Rank("rank")],
    )
    return ranked.mapInArrow(run, _PIECE + ", sequence_id long, offset long")
