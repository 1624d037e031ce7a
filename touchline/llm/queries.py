"""The operators over whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from touchline.llm.decontamination import find_leaks
from touchline.llm.earlier_copies import remove_earlier_copies
from touchline.llm.mixing import mix_sources
from touchline.llm.ngram_join import link_similar_documents
from touchline.llm.quality_model import judge
from touchline.llm.repeated_passages import remove_repeated_passages
from touchline.llm.secret_scan import KINDS, find_secrets, spelled
from touchline.llm.token_counts import count_tokens
from touchline.llm.vector_search import nearest_vectors
from touchline.llm.whitening import whiten
from touchline.session import checkpoint_dir
from touchline.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def without_earlier_copies(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the stretches of 50 bytes that earlier documents hold."""
    found = remove_earlier_copies(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_similar_documents(_table(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Places of keys, passwords and random strings in each document."""
    found = find_secrets(_table(spark, root, "documents"))
    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    known = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *(count(k) for k in range(len(KINDS))), F.sha2(spelled(known), 256).alias("base_sha256"), spelled(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    return count_tokens(_table(spark, root, "documents")).withColumn("over_limit", F.col("n_tokens") > 4096)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    found = remove_repeated_passages(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fluent_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that read like trusted text and hold no abuse, with both scores and the highest that pass in their language."""
    judged = judge(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return judged.where("fluent").select("doc_id", "lang", "perplexity", "highest", "abuse", "highest_abuse")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of each vector. A ``deviation`` that no long holds, as from some ten million vectors on, is NULL."""
    return whiten(_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
