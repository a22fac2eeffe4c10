"""A training corpus from raw documents, in five stages.

Toxic documents go, then near duplicates, then repeated passages. The rest is
mixed to target shares and tokenised. Every stage takes (spark, docs, folder),
where folder has the table `labels`, and returns a DataFrame; all but the last
return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, minhash, mixing, substrings, toxicity
from tripmart.llm.components import stage
from tripmart.llm.jobs import ranks_path, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    return toxicity.score_toxicity(docs, table(spark, folder, "labels")).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return docs.join(minhash.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that repeat earlier ones; those with nothing left go."""
    cut = substrings.remove_repeats(docs, respace=False).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample that meets the target shares of sources, languages and topics."""
    return docs.join(mixing.mix_sources(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, checked to decode to the same bytes."""
    tokens = bpe.decode(bpe.encode(docs, ranks_path()), ranks_path())
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ids = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("tokens do not decode to their text")).cast("array<int>"))
    return tokens.select(*docs.columns, ids.alias("token_ids"), F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents, each written and read again."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name)
    return docs
