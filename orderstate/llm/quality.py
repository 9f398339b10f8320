"""Document quality by hierarchical empirical Bayes.

A classifier gives each document evidence from its own wording. Its site and
the section of the site add theirs: the share of good documents there, shrunk
towards the level above by as much as the shares of that level vary, so that a
site with few documents says little.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orderstate.llm.batches import small
from orderstate.llm.toxicity import fit_weights
from orderstate.operators.scan import stage

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 10_000
#: Documents below this probability of being good are rejected.
KEEP = 0.5
_SYMBOLS = re.compile(r"[^\w\s.,;:?'\"()-]")
_CAPITALS = re.compile(r"[A-ZÀ-Þ]")
_N_FEATURES = 8


def features(text: str | None) -> list[float]:
    """Shares of odd characters, capitals and repeated words, lengths, and how well the text compresses."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * (_N_FEATURES - 1) + [1.0]
    n, size = len(words), len(text)
    data = text.encode("utf-8", "replace")
    return [
        np.sqrt(len(_SYMBOLS.findall(text)) / size),
        np.sqrt(len(_CAPITALS.findall(text)) / size),
        len(set(words)) / n,
        np.log(n) / 10,
        min(size / n, 30.0) / 10,
        sum(map(len, zlib_parts(data))) / len(data),
        sum(w[-1] in ".,!?" for w in words) / n,
        0.0,
    ]


def zlib_parts(data: bytes, size: int = 8192) -> list[bytes]:
    """The text compressed in parts, so that long texts do not look more repetitive than short ones."""
    return [zlib.compress(data[i : i + size], 1) for i in range(0, len(data), size)]


def _spread(x: np.ndarray) -> np.ndarray:
    """The features with their squares, since too little can be as telling as too much."""
    return np.concatenate((x, x**2), -1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = [features(t) for t in batch["text"].to_pylist()]
        yield pa.record_batch({"quality": batch["quality"], "x": pa.array(x, pa.list_(pa.float64()))})


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[float]:
    """Weights of the classifier from at most ``sample`` labelled documents, those with the lowest id hashes.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are left
    out). Without both kinds every document gets the share of good labels.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
        .mapInArrow(_rows, "quality int, x array<double>").collect()
    )
    y = np.array([r["quality"] for r in rows], float)
    if len(set(y)) < 2:
        share = float(y.mean()) if len(y) else 1.0
        return [float(np.log((share + 1e-3) / (1 - share + 1e-3)))] + [0.0] * (2 * _N_FEATURES)
    return fit_weights(_spread(np.array([r["x"] for r in rows])), y, np.ones(len(y)))


def add_evidence(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` with ``evidence``, the classifier's probability that the document is good."""
    schema = StructType([*docs.schema.fields, StructField("evidence", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            x = _spread(np.array([features(t) for t in batch["text"].to_pylist()]))
            score = np.column_stack((np.ones(len(x)), x)) @ np.array(weights)
            yield batch.append_column("evidence", pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30)))))

    return docs.mapInArrow(run, schema)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def add_posterior(scored: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add ``site_share`` and ``posterior`` to documents with ``evidence``.

    ``levels`` are columns from the site inwards, such as host and path. At each
    level the share of good documents has a beta prior around that of the level
    above; its strength follows from how much the shares of the level vary
    beyond chance. Null is a site of its own.
    """
    clipped = F.least(F.greatest("evidence", F.lit(1e-6)), F.lit(1 - 1e-6))
    total = scored.agg(F.avg(clipped).alias("m")).first()["m"]
    overall = min(max(total if total is not None else 0.5, 1e-3), 1 - 1e-3)
    keys = [f"_level{i}" for i in range(len(levels))]
    # Structs are never null and compare nulls as equal.
    placed = scored.withColumns({k: F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(levels[: n + 1])]) for n, k in enumerate(keys)})
    above = None
    for n, key in enumerate(keys):
        outer = keys[:n][-1:]
        groups = placed.groupBy(*outer, key).agg(F.sum(clipped).alias("good"), F.count(F.lit(1)).alias("n"))
        groups = groups.join(above.withColumnRenamed("share", "prior"), outer) if outer else groups.withColumn("prior", F.lit(overall))
        chance = F.col("prior") * (1 - F.col("prior"))
        squares = F.sum(F.col("n") * (F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) - chance / F.col("n")) / chance)
        spread = groups.agg((squares / F.sum("n")).alias("s")).first()["s"]
        strength = min(max(1 / max(spread or 0.0, 1e-4) - 1, 1.0), 10_000.0)
        share = (F.col("good") + F.lit(strength) * F.col("prior")) / (F.col("n") + F.lit(strength))
        above = groups.select(key, share.alias("share"))
    if above is None:
        return scored.withColumn("site_share", F.lit(overall)).withColumn("posterior", clipped)
    odds = _logit(clipped) + _logit(F.col("site_share")) - F.lit(float(np.log(overall / (1 - overall))))
    return (
        placed.join(above.withColumnRenamed("share", "site_share"), keys[-1])
        .withColumn("posterior", 1 / (1 + F.exp(-odds)))
        .drop(*keys)
    )


def judge(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), keep: float = KEEP) -> DataFrame:
    """The columns of ``docs`` but the text, with ``evidence``, ``site_share``, ``posterior`` and ``good``.

    A document is good if its ``posterior`` is ``keep`` or more. Columns of the
    result's names are replaced; a null or empty text is judged like one without
    words.
    """
    docs = docs.drop("evidence", "site_share", "posterior", "good")
    scored = stage(add_evidence(docs, fit(docs, labels)).drop("text"), docs.sparkSession, "evidence")
    return add_posterior(scored, levels).withColumn("good", F.col("posterior") >= keep)
