"""Remove every byte that lies in a long string which also starts somewhere else.

Equal strings must meet in one suffix array, though they lie in any two
documents. Each string of ``length`` bytes is therefore filed under the
smallest hash of the short strings inside it (its anchor), which equal strings
share. The strings with one anchor follow each other, so they travel as one
stretch of text. Only stretches whose anchor occurs again are looked at, and
stretches that are equal as a whole are counted and travel once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstate.llm.batches import small
from orderstate.llm.filters import bit_filter, marked
from orderstate.llm.shingles import mix
from orderstate.llm.suffixes import common_prefixes, suffix_array
from orderstate.operators.scan import stage

LENGTH = 400
#: Bytes of text in one suffix array, and distinct stretches of one anchor that go there.
SHARD_BYTES = 1_000_000
SHARD_STRETCHES = 4_000
_TABLE = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROW = "row struct<id:long,text:long>"


class _Hashes:
    """Hashes of any stretch of a text from sums over its prefixes."""

    def __init__(self, text: np.ndarray):
        base = np.uint64(0x9E3779B97F4A7C15)
        inverse = np.uint64(pow(int(base), -1, 2**64))
        powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(text), base, np.uint64))), dtype=np.uint64)
        self._inverse = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(text), inverse, np.uint64))), dtype=np.uint64)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_TABLE[text] * powers[:-1], dtype=np.uint64)))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every run of ``width``."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of the strings of each anchor in turn, the anchor's hash and that of the whole stretch.

    Text that repeats itself at once, such as a line many times over, gives
    equal stretches in a row; they count as one that is there several ``times``
    and goes on until a last start of its own (``until``).
    """
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 6
    gram = max(length // 3, 1)
    hashes = _Hashes(text)
    n = len(text) - gram + 1
    bits = np.uint64(max(int(n).bit_length(), 1))
    # The place in the low bits makes the last of equal hashes the smallest.
    keyed = (hashes.of(slice(0, n), slice(gram, None)) >> bits << bits) | np.arange(n, 0, -1).astype(np.uint64) - np.uint64(1)
    least = _least(keyed, length - gram + 1)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    anchor = n - 1 - (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    anchor, whole = hashes.of(anchor, anchor + gram), hashes.of(first, last + length)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])))
    next_new = np.append(new[1:], len(first))
    return first[new], last[new], anchor[new].view(np.int64), whole[new].view(np.int64), last[next_new - 1], next_new - new


def _file(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [stretches(np.frombuffer(t.as_py().encode(), np.uint8), length) for t in batch["text"]]
            first, last, anchor, whole, until, times = (np.concatenate(x) for x in zip(*found, strict=True))
            row = batch["row"].take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            yield pa.record_batch({
                "row": row, "first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32()),
                "anchor": pa.array(anchor, pa.int64()), "whole": pa.array(whole, pa.int64()),
                "until": pa.array(until, pa.int32()), "times": pa.array(times, pa.int32()),
            })

    return run


def _take(length: int) -> Callable:
    """The bytes of the wanted stretches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, limit=1_000_000):
            anchor, whole, content = [], [], []
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                data = text.as_py().encode()
                for w in wanted.as_py():
                    anchor.append(w["anchor"])
                    whole.append(w["whole"])
                    content.append(data[w["first"] : w["last"] + length])
            yield pa.record_batch({"anchor": pa.array(anchor, pa.int64()), "whole": pa.array(whole, pa.int64()), "content": pa.array(content, pa.binary())})

    return run


def repeated_starts(contents: list[bytes], length: int) -> list[np.ndarray]:
    """For each content, the starts of its strings of ``length`` bytes that also start elsewhere in ``contents``."""
    size = np.array([len(c) + 1 for c in contents], np.int64)
    s = np.frombuffer(b"\0".join(contents) + b"\0\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum(size) - 1
    s[ends], s[-1] = 1, 0
    before, shared = common_prefixes(s, suffix_array(s), closed=1, most=int(size.max()) + 4)
    again = np.zeros(len(s), bool)
    long = np.flatnonzero(shared >= length)
    again[long] = again[before[long]] = True
    return [np.flatnonzero(again[e - n + 1 : max(e - length + 1, e - n + 1)]) for e, n in zip(ends, size, strict=True)]


def _runs(starts: np.ndarray) -> tuple[list[int], list[int]]:
    opens = np.flatnonzero(np.append(True, np.diff(starts) > 1)) if len(starts) else np.zeros(0, int)
    return starts[opens].tolist(), starts[np.append(opens[1:], len(starts)) - 1].tolist() if len(starts) else []


def _sort_shard(length: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        found = [_runs(s) for s in repeated_starts(table["content"].to_pylist(), length)]
        kind = pa.list_(pa.int32())
        return pa.table({
            "anchor": table["anchor"], "whole": table["whole"],
            "from": pa.array([f[0] for f in found], kind), "to": pa.array([f[1] for f in found], kind),
        })

    return run


def _each_string(length: int) -> Callable:
    """Hashes of all strings of a stretch, for anchors with too many stretches for one suffix array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, "content", 200_000):
            rows, at, key = [], [], []
            for i, content in enumerate(batch["content"]):
                data = content.as_py()
                n = len(data) - length + 1
                rows += [i] * n
                at += range(n)
                key += [hashlib.blake2b(data[k : k + length], digest_size=16).digest() for k in range(n)]
            rows = pa.array(rows, pa.int32())
            yield pa.record_batch({"anchor": batch["anchor"].take(rows), "whole": batch["whole"].take(rows), "at": pa.array(at, pa.int32()), "string": pa.array(key, pa.binary())})

    return run


def _strip(length: int) -> Callable:
    """Remove the spans (starts from ``from`` to ``to``) from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "text": []}
            for text, spans in zip(batch["text"], batch["_spans"], strict=True):
                data = (text.as_py() or "").encode()
                kept, end, n = [], 0, 0
                for span in sorted((s["from"], s["to"] + length) for s in spans.as_py() or []):
                    if span[0] > end or n == 0:
                        kept.append(data[end : span[0]])
                        n += 1
                    end = max(end, span[1])
                kept = b"".join([*kept, data[end:]])
                for name, value in zip(out, (len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")), strict=True):
                    out[name].append(value)
            others = {c: batch[c] for c in batch.schema.names if c not in ("text", "_spans")}
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.record_batch(others | {k: pa.array(v, t) for (k, v), t in zip(out.items(), kinds, strict=True)})

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from each text every byte covered by a string of ``length`` bytes that starts twice or more in all texts.

    Texts are taken as UTF-8 and matches never cross documents; a null text is
    empty. ``text`` becomes what is left, without characters that were cut in two;
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_sha256`` (of the remaining bytes) are added. Columns of other names stay; rows with equal ids, or
    null ones, are separate documents.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256", "_spans", "_row")
    row = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text"))
    texts = docs.where(F.octet_length("text") >= length).select(row.alias("row"), "text")
    filed = stage(texts.mapInArrow(_file(length), f"{_ROW}, first int, last int, anchor long, whole long, until int, times int"), spark, "stretches")

    one = F.struct("row", "first", "last").alias("one")
    kinds = filed.repartition("anchor").groupBy("anchor", "whole").agg(F.sum("times").alias("copies"), F.min(one).alias("one"))
    per_anchor = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("times")).where("times > 1")
    kinds = stage(kinds.join(per_anchor, "anchor").drop("times"), spark, "kinds")

    wanted = kinds.where("kinds > 1").select("one.*", "anchor", "whole").groupBy("row").agg(
        F.collect_list(F.struct("first", "last", "anchor", "whole")).alias("wanted")
    )
    wanted = stage(wanted, spark, "wanted")
    bits = bit_filter(wanted.select(F.xxhash64("row").alias("h")))
    asked = texts.where(marked(bits, F.xxhash64("row"))).dropDuplicates(["row"]).join(wanted, "row").select("text", "wanted")
    contents = asked.mapInArrow(_take(length), "anchor long, whole long, content binary")
    many = kinds.where(F.col("kinds") > SHARD_STRETCHES).select("anchor").distinct()
    contents = stage(contents.join(many.withColumn("many", F.lit(True)), "anchor", "left"), spark, "contents")

    total = contents.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    found = (
        contents.where("many is null").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
        .applyInArrow(_sort_shard(length), "anchor long, whole long, from array<int>, to array<int>")
        .select("anchor", "whole", F.explode(F.arrays_zip("from", "to")).alias("run")).select("anchor", "whole", "run.*")
    )
    strings = contents.where("many").mapInArrow(_each_string(length), "anchor long, whole long, at int, string binary")
    strings = stage(strings, spark, "strings")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    singles = strings.join(again, "string").select("anchor", "whole", F.col("at").alias("from"), F.col("at").alias("to"))
    copied = kinds.where("copies > 1").select("anchor", "whole", F.lit(0).alias("from"), F.lit(None).cast("int").alias("to"))
    runs = stage(found.unionByName(singles).unionByName(copied), spark, "runs")

    spans = (
        filed.join(runs, ["anchor", "whole"])
        .select("row", (F.col("first") + F.col("from")).alias("from"), F.coalesce(F.col("first") + F.col("to"), F.col("until")).alias("to"))
        .distinct().groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("_spans"))
    )
    spans = stage(spans, spark, "spans")
    bits = bit_filter(spans.select(F.xxhash64("row").alias("h")))
    hit = marked(bits, F.xxhash64(row))
    touched = docs.where(hit).withColumn("_row", row).join(spans.withColumnRenamed("row", "_row"), "_row", "left").drop("_row")
    kind = "array<struct<from:int,to:int>>"
    whole = docs.where(~hit).withColumn("_spans", F.lit(None).cast(kind))
    others = [f"`{c}` {t}" for c, t in docs.dtypes if c != "text"]
    schema = ", ".join([*others, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"])
    return touched.unionByName(whole).mapInArrow(_strip(length), schema)
