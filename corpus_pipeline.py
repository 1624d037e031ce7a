"""From raw documents to a training mix: each stage reads what the one before has written.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/mix")

``run`` takes the folder of the tables ``documents``, ``labels`` and ``benchmark``. Stages write to the session's shared checkpoint
folder (``spark.checkpoint.dir``), so a lost executor costs only the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import drop_leaked
from touchline.llm.linked_groups import filed
from touchline.llm.mixing import mix_sources
from touchline.llm.ngram_join import link_similar_documents
from touchline.llm.quality_model import drop_junk
from touchline.llm.row_lists import parted
from touchline.llm.secret_scan import redact
from touchline.session import checkpoint_dir
from touchline.sources.tables import table_path


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't read like trusted text. NULL and empty texts stay."""
    return drop_junk(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, and of rows with the same id and text, keep one.

    Rows are told apart by a hash of both, so copies without an id go too, and another text that has a copy's id stays. Different documents without words all stay.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    groups = link_similar_documents(docs.select(row.alias("doc_id"), docs["text"]))
    listed = filed(groups.groupBy(F.col("doc_id").alias("key")).agg(F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count(F.lit(1)).alias("n"))
                   .where("copy or n > 1"))
    single, _ = parted(docs, row, listed)
    _, repeated = parted(docs, row, listed.where("not copy"))
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, each copy for itself."""
    return drop_leaked(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind. NULL texts stay NULL."""
    return redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with how many of their words it takes (over one epoch: repeats). Texts without words are never taken."""
    carried = tuple(c for c in docs.columns if c not in ("doc_id", "source"))
    return mix_sources(docs, carry=carried).where("taken > 0")


STAGES = [
    ("quality classifier", keep_fluent),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's rows."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
