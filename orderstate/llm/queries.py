"""The operators applied to whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstate.llm import (
    decontaminate,
    hard_negatives,
    jaccard,
    main_text,
    near_vectors,
    packing,
    quality,
    ranked_search,
    sketch,
    substring_dedup,
    token_files,
    toxicity,
)
from orderstate.llm.tokens import read_vocabulary
from orderstate.session import work_dir
from orderstate.sources.tables import table_path


#: Above all ids of the vocabulary.
FIRST_RULE = 49_408


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Sketches of all documents and of their edited texts, with how alike they are."""
    return sketch.fingerprint_edits(_read(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands word for word in benchmark items."""
    docs, items = _read(spark, base, "documents"), _read(spark, base, "benchmark")
    return decontaminate.mark_contaminated(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, with the documents held out of the training marked."""
    docs, labels = _read(spark, base, "documents"), _read(spark, base, "labels")
    held_out = F.coalesce(toxicity.fold(F.col("doc_id")) == 1, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to grammar-compressed files and read them back."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(_read(spark, base, "documents"), path, read_vocabulary(), end_id=2, first_rule=FIRST_RULE)
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of packed sequences of 2048 token ids."""
    return packing.pack(_read(spark, base, "documents"), read_vocabulary(), end_id=0, size=2048)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that have at least 80 % of their five-word shingles in common."""
    return jaccard.link_similar(_read(spark, base, "documents"))


def repeated_substrings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    docs = _read(spark, base, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(_read(spark, base, "pages"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is good, from its wording and its source's record."""
    docs = _read(spark, base, "documents").select("doc_id", "text", "source", "lang")
    return quality.judge(docs, _read(spark, base, "labels"))


def embedding_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Rows of other labels that score nearly as high as each anchor's best rows of its own label.

    Every seventh label is moved on by one, so that mistaken labels occur as they do in practice.
    """
    vectors = _read(spark, base, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, and the one to keep of each."""
    return near_vectors.link_near_vectors(_read(spark, base, "embeddings"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(_read(spark, base, "documents"), _read(spark, base, "benchmark"))
