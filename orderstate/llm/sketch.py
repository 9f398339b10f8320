"""Document fingerprints: threshold-scaled sketches of word shingles.

Every shingle hash below a fixed fraction of the hash range is kept, so a
sketch grows with its document, the sketch of a union is the union of the
sketches, and the share of one document inside a much longer one can be
estimated from the two sketches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderstate.llm.ranges import KEY, RANGE, with_ranges

WORDS = 5
#: Share of all shingle hashes that a sketch keeps.
FRACTION = 0.25
#: Characters of text in one range of neighbouring documents.
RANGE_CHARS = 4_000_000


def add_sketch(df: DataFrame, text: str, name: str, fraction: float = FRACTION, words: int = WORDS) -> DataFrame:
    """Add ``name``: the sorted distinct kept hashes of ``text``.

    A shingle is a word with up to ``words - 1`` words before it, in lower
    case, so a text has one per word and even a short one leaves a trace.
    The smallest hash is kept in any case. A null text and one without words
    have an empty sketch.
    """
    bound = -(2**63) + int(fraction * 2**64) if fraction < 1 else 2**63 - 1
    w, h, k = f"_{name}_words", f"_{name}_hashes", f"_{name}_kept"
    split = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")
    # get() is null before the first word, and nulls do not enter the hash.
    shingle = lambda _, i: F.xxhash64(*[F.get(F.col(w), i - F.lit(k)) for k in reversed(range(words))])
    return (
        df.withColumn(w, F.transform(F.filter(split, lambda x: x != ""), lambda x: F.xxhash64(x)))
        .withColumn(h, F.transform(F.col(w), shingle))
        .withColumn(k, F.filter(F.col(h), lambda x: x < F.lit(bound)))
        .withColumn(
            name,
            F.when((F.size(k) == 0) & (F.size(h) > 0), F.array(F.array_min(h))).otherwise(F.sort_array(F.array_distinct(k))),
        )
        .drop(w, h, k)
    )


def merge_sketches(sketches: Column) -> Column:
    """Sketch of a union of documents from an array of their sketches."""
    return F.sort_array(F.array_distinct(F.flatten(sketches)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too (1 for an empty part)."""
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(a: Column, b: Column) -> Column:
    """The lower of both containments, 0 to 1; equal sketches have 1, an empty and a filled one 0."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(sketch: Column) -> Column:
    """A sketch as one string: its hashes in hexadecimal, separated by commas."""
    return F.array_join(F.transform(sketch, F.hex), ",")


def with_next_text(docs: DataFrame, id_col: str, range_chars: int = RANGE_CHARS) -> tuple[DataFrame, WindowSpec]:
    """Rows dealt into ranges of ``id_col``, each range closed by the first row of the next.

    Returns the rows, with ``_closing`` true on those closing copies, and the
    window in which ``lead`` reaches the next document. The last range is
    closed by the first row of all.
    """
    rows, ranges = with_ranges(docs, id_col, F.coalesce(F.length("text"), F.lit(0)) + F.lit(64), range_chars)
    firsts = ranges.select(F.col("first_key").alias(KEY), "before")
    own = F.struct(F.col(RANGE).alias(RANGE), F.lit(False).alias("_closing"))
    other = F.struct(F.col("before").alias(RANGE), F.lit(True).alias("_closing"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, other))
    rows = rows.join(F.broadcast(firsts), KEY, "left").withColumn("_place", F.explode(places))
    rows = rows.drop(RANGE, "before").select("*", "_place.*").drop("_place")
    return rows, Window.partitionBy(RANGE).orderBy("_closing", KEY, "text")


def fingerprint_edits(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint each document and a copy whose last quarter is the next document's start.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The next
    document is the one with the next higher id, and the first after the last.
    Returns the two fingerprints with their likeness, and the likeness of the
    document to the next one. A null text counts as empty. Rows with equal ids
    follow each other by text.
    """
    rows, order = with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    near = (
        add_sketch(rows, "text", "_own", fraction)
        .withColumn("_next_text", F.lead("text").over(order))
        .withColumn("_next", F.lead("_own").over(order))
        .where(~F.col("_closing"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn(
            "_edited_text",
            F.concat(F.left(F.col("text"), (F.col("n_chars") - quarter).cast("int")), F.left(F.col("_next_text"), quarter)),
        )
    )
    return add_sketch(near, "_edited_text", "_edited", fraction).select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("_edited_text", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )
