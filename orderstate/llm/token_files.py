"""Token-id files: texts as ids, grammar-compressed per shard, readable from any place.

A shard holds neighbouring documents in ascending order of their ids. Its row
in the Parquet files has the documents with their numbers of ids, the rules of
the shard's grammar with the length each expands to, and the sequence.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.llm import grammar
from orderstate.llm.ranges import RANGE, with_ranges
from orderstate.llm.tokens import shared_tokenizer

#: Characters of text in one shard.
SHARD_CHARS = 4_000_000
_SHARD = (
    "shard int, first_rule int, doc_ids array<long>, n_tokens array<int>, "
    "rule_left array<int>, rule_right array<int>, rule_length array<int>, sequence array<int>"
)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, first_rule: int, shard_chars: int = SHARD_CHARS) -> None:
    """Write the ids of every whole text of ``docs`` (``doc_id``, ``text``), each followed by ``end_id``, to ``path``.

    ``vocabulary`` is the text of a tokenizer file and ``first_rule`` lies above
    all its ids. A null text has the end id alone; rows with equal ids are
    separate documents, in the order of their texts, and a null id comes first.
    """
    spark = docs.sparkSession
    rows, _ = with_ranges(docs.select("doc_id", "text"), "doc_id", F.coalesce(F.length("text"), F.lit(0)) + F.lit(16), shard_chars)
    shared = spark.sparkContext.broadcast(vocabulary)

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_range_key", "ascending"), ("text", "ascending")])
        ids, sizes = shared_tokenizer(shared.value).encode(table["text"])
        ends = np.cumsum(sizes)
        ids = np.insert(ids, ends, end_id)
        g = grammar.compress(ids, first_rule)
        return pa.table({
            "shard": pa.array([table[RANGE][0].as_py()], pa.int32()),
            "first_rule": pa.array([first_rule], pa.int32()),
            "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table["doc_id"].combine_chunks().cast(pa.int64())),
            "n_tokens": _lists(sizes + 1, pa.int32()),
            "rule_left": _lists(g.left, pa.int32()),
            "rule_right": _lists(g.right, pa.int32()),
            "rule_length": _lists(g.lengths, pa.int32()),
            "sequence": _lists(g.sequence, pa.int32()),
        })

    rows.groupBy(RANGE).applyInArrow(write, _SHARD).write.option("compression", "zstd").parquet(path)


def _grammar(row: dict) -> grammar.Grammar:
    column = lambda name: row[name].values.to_numpy().astype(np.int64)
    return grammar.Grammar(row["first_rule"].as_py(), column("rule_left"), column("rule_right"), column("rule_length"), column("sequence"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the decoded ids as little-endian unsigned 32-bit
    numbers.
    """
    files = spark.read.parquet(path)
    sizes = files.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    starts, before = [], 0
    for row in sizes.orderBy("shard").collect():  # one row per shard, of which there are at most ranges.CELLS
        starts.append((row["shard"], before))
        before += row["n"]
    first = spark.createDataFrame(starts, "shard int, first long")

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = grammar.decode(_grammar(row)).astype("<u4")
                sizes = row["n_tokens"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.record_batch({
                    "doc_id": row["doc_ids"].values,
                    "start": pa.array(row["first"].as_py() + ends - sizes, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                })

    return files.join(F.broadcast(first), "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, list[int]]:
    """The ids of a few documents; of their shards only the symbols that cover them are expanded."""
    wanted = F.array(*[F.lit(d).cast("long") for d in doc_ids])
    found = {}
    for row in spark.read.parquet(path).where(F.arrays_overlap("doc_ids", wanted)).toLocalIterator():
        column = lambda name, r=row: np.array(r[name], np.int64)
        g = grammar.Grammar(row["first_rule"], column("rule_left"), column("rule_right"), column("rule_length"), column("sequence"))
        ends = np.cumsum(column("n_tokens"))
        for doc, start, end in zip(row["doc_ids"], np.concatenate(([0], ends)), ends, strict=False):
            if doc in doc_ids:
                found[doc] = grammar.decode(g, int(start), int(end)).tolist()
    return found
