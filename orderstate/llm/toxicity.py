"""Toxicity scores from compression distances.

Two Zstandard dictionaries are built from labelled text: one of the word stems
that mark toxic documents, one of ordinary words. A word compresses shorter
with the dictionary of the text it belongs to; the share of words that are
clearly shorter with the toxic one is weighed into a score. The score is set so
that ``THRESHOLD`` is where precision and recall on the training documents are best
together (their F1).

Zstandard is built for long inputs, and one word hardly pays for its frame.
So every window is widened (two bytes a character, which makes the shortest
match four characters) and ends in a marker that both dictionaries hold; then
the two lengths differ by what the word itself shares with either dictionary.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstate.llm.batches import small

#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 4000
#: A stem is telling if so many toxic documents have it, however few of all they
#: are, and chance gives such a difference between the classes as rarely as a
#: normal variable is this many standard deviations off.
STEM_DOCS, STEM_Z = 5, 5.0
#: An ordinary stem is in this share of the ordinary documents.
COMMON_SHARE = 0.04
#: Shorter words are no stems of others and count as a whole.
STEM_LENGTHS = (4, 10)
#: Documents with this score or more count as toxic.
THRESHOLD = 0.7
#: Words are counted whose windows are shorter with the toxic dictionary by so many bytes;
#: several steps tell a whole match from one that ordinary words share in part.
MARGINS = (5, 7, 9, 11, 13, 15)
_CACHE_WORDS = 500_000
_BETWEEN = re.compile(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_CODES = np.random.default_rng(7).integers(0, 256, (256, 2), dtype=np.uint8)
_MARKER = np.random.default_rng(8).bytes(24)


def _words(text: str | None) -> list[str]:
    return _BETWEEN.sub(" ", (text or "").lower()).split()


def _wide(text: str) -> bytes:
    return _CODES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)].tobytes()


def _form(word: str) -> bytes:
    """What stands for a word or stem in windows and dictionaries; a digest for short words, so that they match as a whole or not at all."""
    if len(word) >= STEM_LENGTHS[0]:
        return _wide(" " + word)
    return _CODES[np.frombuffer(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=6).digest(), np.uint8)].tobytes()


@dataclass
class Model:
    """Dictionary contents and the calibration from word shares to a score."""

    toxic: list[str]
    ordinary: list[str]
    weights: list[float] | None = None
    seen: dict[str, int] = field(default_factory=dict, repr=False)
    compressors: list[zstandard.ZstdCompressor] | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}, "compressors": None}

    def _open(self) -> None:
        content = [b"".join(map(_form, words)) or _wide(" ") for words in (self.ordinary, self.toxic)]
        # The window must reach over a whole dictionary.
        window = max(12, max(len(c) + 4 * len(_MARKER) for c in content).bit_length())
        params = zstandard.ZstdCompressionParameters(
            window_log=window, hash_log=window - 1, chain_log=window - 1, search_log=5, min_match=7, strategy=zstandard.STRATEGY_DFAST,
            write_content_size=False, write_dict_id=False, write_checksum=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        self.compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(c + _MARKER, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=params,
            )
            for c in content
        ]

    def gains(self, words: list[str]) -> np.ndarray:
        """Bytes that each word's window is shorter with the toxic dictionary."""
        new = [w for w in set(words) if w not in self.seen]
        if new:
            if self.compressors is None:
                self._open()
            if len(self.seen) > _CACHE_WORDS:
                self.seen.clear()
                new = list(set(words))
            windows = [_form(w) + _MARKER for w in new]
            ends = np.cumsum([len(w) for w in windows])
            starts = np.concatenate(([0], ends[:-1]))
            places = np.stack([starts, ends - starts], 1).astype(np.uint64).tobytes()
            lengths = []
            for compressor in self.compressors:
                out = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(b"".join(windows), places))
                lengths.append([len(out[i]) for i in range(len(new))])
            self.seen.update(zip(new, (np.array(lengths[0]) - np.array(lengths[1])).tolist(), strict=True))
        return np.array([self.seen[w] for w in words])

    def features(self, text: str | None) -> list[float]:
        words = _words(text)
        if not words:
            return [0.0] * (2 * len(MARGINS) + 1)
        gains = self.gains(words)
        hits = [int((gains >= m).sum()) for m in MARGINS]
        return [np.log1p(200 * h / len(words)) for h in hits] + [float(min(h, 3)) for h in hits] + [np.log(len(words))]

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(features)), features]) @ np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    low, high = STEM_LENGTHS
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({w[:k] for w in set(_words(text)) for k in range(min(len(w), low), min(len(w), high) + 1)})
    stems = list(counts[0].keys() | counts[1].keys())
    yield pa.record_batch({
        "stem": pa.array(stems, pa.string()),
        "ordinary": pa.array([counts[0][s] for s in stems], pa.int64()),
        "toxic": pa.array([counts[1][s] for s in stems], pa.int64()),
    })


def _choose(rows: list) -> list[str]:
    """The most telling stems first, none of which starts another; short words stand beside any."""
    chosen: dict[str, None] = {}
    starts: set[str] = set()
    for row in rows:
        own = [row.stem[:k] for k in range(STEM_LENGTHS[0], len(row.stem) + 1)]
        if row.stem not in starts and not any(start in chosen for start in own):
            chosen[row.stem] = None
            starts.update(own)
    return list(chosen)


def fit_weights(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2, steps: int = 25) -> list[float]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    return w.tolist()


def best_cut(values: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The value from which on rows are best called toxic, by F1; midway to the next lower value."""
    levels, place = np.unique(values, return_inverse=True)
    found, flagged = (np.cumsum(np.bincount(place, w, len(levels))[::-1])[::-1] for w in (weight * toxic, weight))
    cut = int(np.argmax(2 * found / (flagged + found[0])))
    return float(levels[max(cut - 1, 0)] + levels[cut]) / 2


def _passage(text: Column) -> Column:
    """A passage of five words drawn by its hash; near copies mostly have the same one, other texts don't."""
    def hashes(words: Column) -> Column:
        return F.array_min(F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, 5)])))

    # Within an array of one, the words are split once and not for each of them.
    return F.get(F.transform(F.array(F.split(F.lower(text), r"\s+")), hashes), F.lit(0))


def _deviation(toxic: Column, ordinary: Column, n_toxic: int, n_ordinary: int) -> Column:
    """Signed root of the likelihood ratio of two shares; unlike standard errors it also holds for a few documents."""
    share = (toxic + ordinary) / F.lit(n_toxic + n_ordinary)
    cells = [(toxic, n_toxic * share), (n_toxic - toxic, n_toxic * (1 - share)), (ordinary, n_ordinary * share), (n_ordinary - ordinary, n_ordinary * (1 - share))]
    ratio = sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    return F.signum(toxic / n_toxic - ordinary / n_ordinary) * F.sqrt(F.greatest(2 * ratio, F.lit(0.0)))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Fit on at most ``per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out).
    The documents with the lowest id hashes are taken; copies and near
    copies count once, else the words of a copied text would pass for signs of its class.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    some = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id")
        .select("text", F.col("toxic").cast("int").alias("toxic"), _passage(F.col("text")).alias("passage"))
        .dropDuplicates(["passage", "toxic"]).persist()
    )
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    ordinary, toxic = max(n.get(0, 0), 1), max(n.get(1, 0), 1)
    counts = (
        sample.mapInArrow(_count_stems, "stem string, ordinary long, toxic long")
        .groupBy("stem").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .withColumn("z", _deviation(F.col("toxic"), F.col("ordinary"), toxic, ordinary))
    )
    known = (F.col("toxic") >= STEM_DOCS) & (F.col("z") >= STEM_Z)
    usual = (F.col("ordinary") >= COMMON_SHARE * ordinary) & (F.length("stem") >= STEM_LENGTHS[0])
    found = counts.where(known | usual).collect()
    telling = sorted((r for r in found if r.z >= STEM_Z and r.toxic >= STEM_DOCS), key=lambda r: (-r.z, -len(r.stem), r.stem))
    common = sorted((r for r in found if r.z < STEM_Z / 4), key=lambda r: (-r.ordinary, r.stem))
    model = Model(_choose(telling), [])
    model.ordinary = _choose(common)[: max(len(model.toxic), 1)]
    rows = sample.mapInArrow(_features(model), "toxic int, x array<double>").collect()
    sample.unpersist()
    if len({r["toxic"] for r in rows}) < 2:
        share = sum(r["toxic"] for r in rows) / len(rows) if rows else 0.0
        model.weights = [float(np.log((share + 1e-3) / (1 - share + 1e-3)))] + [0.0] * (2 * len(MARGINS) + 1)
        return model
    y = np.array([r["toxic"] for r in rows], float)
    # The sample is balanced; the weights restore the shares of the labels.
    weight = np.where(y == 1, sizes[1] / toxic, sizes[0] / ordinary)
    x = np.array([r["x"] for r in rows])
    model.weights = fit_weights(x, y, weight / weight.mean())
    cut = best_cut(np.column_stack([np.ones(len(x)), x]) @ np.array(model.weights), y, weight)
    model.weights[0] += float(np.log(THRESHOLD / (1 - THRESHOLD))) - cut
    return model


def _features(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [model.features(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch({"toxic": batch["toxic"], "x": pa.array(x, pa.list_(pa.float64()))})

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; texts without words get the score of no evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            x = np.array([model.features(t) for t in batch["text"].to_pylist()])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.score(x), pa.float64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def fold(doc_id: Column) -> Column:
    """0, 1 or 2 from the id's checksum; fold 1 is held out of the training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3
