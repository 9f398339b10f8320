"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps with the
columns of the documents; the last returns the packed pieces. ``run`` writes and
rereads every stage in the shared state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.llm import decontaminate, jaccard, packing, quality, substring_dedup
from orderstate.llm.tokens import read_vocabulary
from orderstate.operators.scan import stage
from orderstate.sources.tables import table_path


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, as ids may repeat or be null; written, so that it stays the same."""
    return stage(docs.withColumn("_key", F.monotonically_increasing_id()), spark, "keyed")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their wording and their site's record make likely good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    keyed = _with_keys(spark, docs)
    bad = quality.judge(keyed, labels).where("not good").select("_key")
    return keyed.join(bad, "_key", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group linked by shingle similarity; null ids come last."""
    keyed = _with_keys(spark, docs)
    found = jaccard.link_similar(keyed.select(F.col("_key").alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("_key"), "component_id").join(keyed.select("_key", "doc_id"), "_key")
    found = stage(found, spark, "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first")
    kept = found.groupBy("component_id").agg(first).select("first._key")
    others = found.select("_key").join(kept, "_key", "left_anti")
    return keyed.join(others, "_key", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that also stand elsewhere; documents of nothing else go."""
    left = substring_dedup.remove_repeats(docs).where("n_removed = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    keyed = _with_keys(spark, docs)
    bad = decontaminate.mark_contaminated(keyed.select("_key", "text"), items).where("contaminated").select("_key")
    return keyed.join(bad, "_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their places in sequences of 2048."""
    return packing.pack(docs, read_vocabulary(), end_id=0, size=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", keep_uncontaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn on the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
