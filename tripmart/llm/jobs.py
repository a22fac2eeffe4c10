"""Jobs over a folder of corpus tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, clusters, embeddings, minhash, mixing, products, quality, scoring, search, sharding, substrings, toxicity, warc
from tripmart.llm.components import shared_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """Rank file of the multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is from the runs of up to three words of the whole corpus."""
    return scoring.score_documents(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses as repeats of earlier text, and a digest of the rest."""
    cut = substrings.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tokens = bpe.encode(docs, ranks_path()).select("doc_id", "token_ids")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.decode(tokens, ranks_path()).select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to keep."""
    judged = quality.judge_quality(table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated probability that each document is toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, equal payloads once, and list what the archive holds."""
    return warc.archive_pages(table(spark, folder, "pages"), shared_root(spark))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, near others of its source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.hilbert_shards(docs, ["source", "lang", "size"], tie=["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics meet their target shares."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of nearly equal embeddings."""
    return embeddings.similar_vectors(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents whose words fit each benchmark item best."""
    return search.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding, with its distance and a digest of the cluster's centroid."""
    placed = clusters.cluster_vectors(table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return products.top_products(table(spark, folder, "embeddings"), "id % 20 = 0")
