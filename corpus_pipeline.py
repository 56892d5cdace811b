"""Preparation of a document corpus for language-model training.

``STAGES`` lists the steps in order. Each is a function of the session, the
documents that the step before it kept, and the folder with the other tables.
All but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, contamination, minhash, quality, suffixes
from orderlens.llm.storage import Workspace, temporary_tables


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text the quality model rejects; it learns from the labelled ones among them.

    Null and empty texts are scored like others.
    """
    rows = _apart(docs)
    model = quality.fit_quality(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _together(docs, quality.score_quality(rows, model).where(F.col("quality_score") >= quality.THRESHOLD))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates; those without a doc_id come last.

    Texts without words resemble nothing, so all of them stay.
    """
    rows = _numbered(spark, _apart(docs))
    groups = minhash.near_duplicates(spark, rows.select(F.col("_number").alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("_number"))
    return _together(docs, rows.join(kept, "_number", "left_semi"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; characters cut in half go too, and ``n_chars`` follows.

    A null text becomes an empty one. Documents stay even if nothing is left of their text.
    """
    cut = _together(docs, suffixes.remove_repeats(spark, _apart(docs), as_text=True).withColumn("text", F.col("repeats.kept")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Null and empty texts hold none."""
    rows = _numbered(spark, _apart(docs))
    leaks = contamination.contaminated(
        spark, rows.select(F.col("_number").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = leaks.select(F.col("doc_id").alias("_number")).distinct()
    return _together(docs, rows.join(found, "_number", "left_anti"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the byte-level BPE ids of every text; null and empty texts have none."""
    return byte_bpe.encode_documents(docs, byte_bpe.default_ranks())


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it.

    What a stage has written for itself goes when it ends, and so do the documents that it has read.
    """
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        with temporary_tables():
            docs = work.keep(stage(spark, docs, sf_dir), f"stage{number}")
        work.drop(f"stage{number - 1}")
    return STAGES[-1][1](spark, docs, sf_dir)


def _apart(docs: DataFrame) -> DataFrame:
    """Name all columns but doc_id and text by their place, so that no name clashes with one that a stage adds."""
    return docs.select(*(F.col(f"`{c}`").alias(c if c in ("doc_id", "text") else f"_{i}") for i, c in enumerate(docs.columns)))


def _together(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of ``docs``, under their names, from what a stage made of ``_apart(docs)``."""
    return rows.select(*(F.col(c if c in ("doc_id", "text") else f"_{i}").alias(c) for i, c in enumerate(docs.columns)))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_number``, which tells documents apart and has the order of their doc_id.

    It is the doc_id itself if every document has one of its own. Otherwise rows
    that repeat both doc_id and text go, and the others are counted through.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return docs.withColumn("_number", F.col("doc_id"))
    rows = docs.dropDuplicates(["doc_id", "text"]).orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return Workspace(spark, "document-numbers").keep(rows.withColumn("_number", F.monotonically_increasing_id()), "documents")
