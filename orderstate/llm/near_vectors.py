"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by a fast pseudo-random rotation (sign flips and Hadamard
transforms); its hash is the axis nearest to the result. Several rotations make
a bucket and several buckets a lookup: every vector lies in one bucket of each
table and probes the next likely ones as well. Pairs that meet are verified
with their cosine in double precision.

Copies never become pairs. Equal vectors are one node that counts its rows.
Vectors very near to one of their bucket form a ball with it: all members of a
ball are linked, and two balls are mostly settled by the angle between their
centres. Only where that leaves room for both answers are members compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstate.llm.components import components
from orderstate.operators.scan import stage

TABLES = 6
#: Rotations of one bucket. Buckets stay small if one more is taken for each hundredfold of vectors.
ROTATIONS = 3
#: Buckets that a vector probes in each table besides its own.
PROBES = 8
#: Axes of each rotation from which probes are put together.
_AXES = 6
#: Rounding of angles; whatever lies closer to the limit is settled by cosines.
_MARGIN = 1e-6


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
        half *= 2
    return x.reshape(n, width) / math.sqrt(width)


def buckets(x: np.ndarray, table: int, rotations: int = ROTATIONS, probes: int = PROBES) -> np.ndarray:
    """The bucket of every unit vector in ``table``, followed by its ``probes`` next likely ones."""
    rng = np.random.default_rng(table)
    n, width = x.shape
    axes = min(_AXES, 2 * width)
    gap, code = np.zeros((n, 1)), np.full((n, 1), table, np.int64)
    for _ in range(rotations):
        turned = x
        for _ in range(3):
            turned = _hadamard(turned * rng.choice([-1.0, 1.0], width))
        both = np.concatenate([turned, -turned], 1)
        near = np.argpartition(-both, axes - 1, 1)[:, :axes]
        height = np.take_along_axis(both, near, 1)
        lost = (height.max(1, keepdims=True) - height) ** 2
        gap = (gap[:, :, None] + lost[:, None, :]).reshape(n, -1)
        code = (code[:, :, None] * (2 * width) + near[:, None, :]).reshape(n, -1)
    order = np.argsort(gap, 1, kind="stable")[:, : probes + 1]
    return np.take_along_axis(code, order, 1)


def _hash_vectors(width: int, rotations: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.zeros((batch.num_rows, width))
            for i, v in enumerate(batch["embedding"].to_pylist()):
                x[i, : len(v)] = v
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            found = [buckets(x, t, rotations) for t in range(TABLES)]
            yield pa.record_batch(
                [
                    *[batch[c] for c in ("h1", "h2", "n_rows", "least")],
                    pa.array(list(x), pa.list_(pa.float64())),
                    pa.array(list(np.stack([f[:, 0] for f in found], 1)), pa.list_(pa.int64())),
                    pa.array(list(np.concatenate(found, 1)), pa.list_(pa.int64())),
                ],
                ["h1", "h2", "n_rows", "least", "unit", "home", "probes"],
            )

    return run


def _cosine(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _balls(nodes: DataFrame, limit: float) -> DataFrame:
    """Add each node's ``ball``, the node at its centre, and its ``off`` angle from there.

    Every bucket proposes its first node in a random order as the centre for
    the others. A node near enough to one that was not itself drawn to another
    joins it, so that members lie within half the ``limit`` of their centre.
    """
    home = nodes.select("node", F.explode("home").alias("bucket"))
    first = home.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    proposed = home.join(first, "bucket").where("node != centre").select("node", "centre").distinct()
    units = nodes.select("node", "unit")
    near = (
        proposed.join(units, "node")
        .join(units.select(F.col("node").alias("centre"), F.col("unit").alias("to")), "centre")
        .select("node", "centre", _angle(_cosine("unit", "to")).alias("off"))
        .where(F.col("off") <= limit / 2 - _MARGIN)
    )
    near = stage(near, nodes.sparkSession, "near")
    settled = near.join(near.select(F.col("node").alias("centre")).distinct(), "centre", "left_anti")
    chosen = settled.groupBy("node").agg(F.min_by(F.struct("centre", "off"), F.xxhash64("centre")).alias("to"))
    return nodes.join(chosen, "node", "left").select(
        *nodes.columns, F.coalesce("to.centre", "node").alias("ball"), F.coalesce("to.off", F.lit(0.0)).alias("off")
    )


def _meetings(nodes: DataFrame) -> DataFrame:
    """Pairs of balls ``a < b`` of which a member of one probes the bucket of a member of the other."""
    home = nodes.select("ball", F.explode("home").alias("bucket")).distinct()
    probe = nodes.select(F.col("ball").alias("other"), F.explode("probes").alias("bucket")).distinct()
    met = home.join(probe, "bucket").where("ball != other")
    return met.select(F.least("ball", "other").alias("a"), F.greatest("ball", "other").alias("b")).distinct()


def link_near_vectors(vectors: DataFrame, least: float = 0.95, rotations: int = ROTATIONS) -> DataFrame:
    """Links between vectors (``vec_id, embedding``) with a cosine of at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own id). No link is below
    ``least``; of pairs exactly there about 99.8 % are found, and more of nearer
    ones.

    Vectors that are null, empty, zero, or hold a null or non-finite component
    link with nothing. Shorter vectors are filled up with zeros. Repeated rows
    are linked like any others. Further columns are ignored.
    """
    spark = vectors.sparkSession
    v = F.col("embedding")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    usable = F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))
    h1, h2 = F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")
    rows = vectors.select("vec_id", F.when(usable, v).alias("embedding"))
    distinct = rows.where("embedding is not null").groupBy("embedding").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("vec_id").cast("long").alias("least")
    )
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = 1 << max(1, (longest - 1).bit_length())
    hashed = distinct.select(h1, h2, "n_rows", "least", "embedding").mapInArrow(
        _hash_vectors(width, rotations),
        "h1 long, h2 long, n_rows long, least long, unit array<double>, home array<long>, probes array<long>",
    )
    nodes = stage(hashed.select(F.monotonically_increasing_id().alias("node"), "*"), spark, "vectors")
    limit = math.acos(least)
    nodes = stage(_balls(nodes, limit), spark, "balls")

    size = nodes.groupBy("ball").agg(F.sum("n_rows").alias("rows"), F.max("off").alias("radius"), F.min("least").alias("least"))
    balls = stage(size.join(nodes.where("node = ball").select("ball", "unit"), "ball"), spark, "centres")
    side = lambda s: balls.select(*[F.col(c).alias(n) for c, n in (("ball", s), ("unit", f"unit_{s}"), ("rows", f"rows_{s}"), ("radius", f"radius_{s}"))])
    room = F.col("radius_a") + F.col("radius_b")
    met = (
        _meetings(nodes).join(side("a"), "a").join(side("b"), "b")
        .withColumn("cosine", _cosine("unit_a", "unit_b"))
        .withColumn("angle", _angle(F.col("cosine")))
        .withColumn("all", F.when(room == 0, F.col("cosine") >= least).otherwise(F.col("angle") + room <= limit - _MARGIN))
        .where(F.col("all") | ((room > 0) & (F.col("angle") - room <= limit + _MARGIN)))
    )
    met = stage(met.select("a", "b", "rows_a", "rows_b", "all"), spark, "met")

    # Balls that may be linked in part: count the links of each member.
    member = lambda s: nodes.select(*[F.col(c).alias(n) for c, n in (("ball", s), ("node", f"node_{s}"), ("unit", f"unit_{s}"), ("n_rows", f"n_{s}"))])
    some = met.where("not all").select("a", "b").join(member("a"), "a").join(member("b"), "b").where(_cosine("unit_a", "unit_b") >= least)
    both = F.explode(F.array(F.struct(F.col("node_a").alias("node"), F.col("n_b").alias("n")), F.struct(F.col("node_b").alias("node"), F.col("n_a").alias("n"))))
    some = some.select("a", "b", both.alias("e")).groupBy("a", "b", "e.node").agg(F.sum("e.n").alias("n"))
    some = stage(some, spark, "some")

    whole = met.where("all").select(F.explode(F.array(F.struct(F.col("a").alias("ball"), F.col("rows_b").alias("n")), F.struct(F.col("b").alias("ball"), F.col("rows_a").alias("n")))).alias("e"))
    whole = whole.groupBy("e.ball").agg(F.sum("e.n").alias("to_all"))
    links = met.where("all").select("a", "b").unionByName(some.select("a", "b").distinct())
    joined = components(links.select(F.col("a").alias("u"), F.col("b").alias("v"))).withColumnRenamed("node", "ball")
    grouped = balls.select("ball", "rows", "least").join(joined, "ball", "left").withColumn("component", F.coalesce("component", "ball"))
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    settled = (
        nodes.select("h1", "h2", "node", "ball")
        .join(grouped.join(ids, "component"), "ball")
        .join(whole, "ball", "left")
        .join(some.groupBy("node").agg(F.sum("n").alias("to_some")), "node", "left")
        .select("h1", "h2", "component_id", (F.col("rows") - 1 + F.coalesce("to_all", F.lit(0)) + F.coalesce("to_some", F.lit(0))).alias("n_links"))
    )
    found = rows.select("vec_id", F.when(F.col("embedding").isNotNull(), h1).alias("h1"), F.when(F.col("embedding").isNotNull(), h2).alias("h2"))
    component = F.coalesce("component_id", "vec_id")
    return found.join(settled, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
