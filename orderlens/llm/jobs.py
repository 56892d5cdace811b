"""The corpus jobs bound to a dataset folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (byte_bpe, contamination, language, likelihood, minhash, mixing, quality, search, sharding, suffixes, token_files,
                           vectors)
from orderlens.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int):
    """A document's fold: the checksum of its decimal id, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under five-word shingle similarity of 0.75 or more."""
    return minhash.near_duplicates(spark, table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE ids and of their decoding."""
    return byte_bpe.token_digests(table(spark, folder, "documents"), byte_bpe.default_ranks())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of fold 0 of 5 are held out from training."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels").where(_fold(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document among 24 shards, and its shard among 25."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from training."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    return language.identify_languages(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding under a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(spark, table(spark, folder, "embeddings"))


def document_token_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all documents to token files, in ``out`` or a new shared folder, and check them as read back."""
    out = out or new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), token_files.default_tokenizer(), out)
    return token_files.token_file_checksums(spark, out)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; fold 2 of 7 is held out from training."""
    docs = table(spark, folder, "documents").withColumn("learn", F.coalesce(_fold(7) != 2, F.lit(False)))
    return likelihood.score_texts(spark, docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 50 bytes that smaller doc_ids also hold are removed."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return suffixes.remove_repeats(spark, docs).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return contamination.contaminated(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.rank_documents(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document; sources weigh 3, 1 and 2 in turn."""
    docs = table(spark, folder, "documents")
    names = sorted((row["source"] for row in docs.select("source").distinct().collect()), key=lambda name: (name is None, name))
    return mixing.mix_sources(spark, docs, {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}).select(
        "doc_id", "size", "source_size", "target", "taken")
