"""Connected groups of a link table, by hooking and pointer jumping."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import checkpoint_dir


#: Rows that go to a Python worker at a time. Of whole texts, Spark's usual 10,000 take tens of megabytes, on both sides and more than once.
BATCH_ROWS = 1000


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    if not 0 < int(usual) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from there.

    A checkpoint also takes along what the optimizer has inferred about its columns. In a loop that
    grows with each step until planning takes longer than the work, so inference is off meanwhile.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    infer = spark.conf.get("spark.sql.constraintPropagation.enabled")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    try:
        with _small_batches(spark):
            return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.constraintPropagation.enabled", infer)


def filed(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in the shared checkpoint folder and read it from there.

    Spark knows the size of a written table when it plans a join, so a small one is broadcast and the rows that it is joined with stay
    where they are.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/filed-{uuid.uuid4().hex}"
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    # With its schema at hand, Spark needs no job to look into the files.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of ``links`` (``a``, ``b``).

    Each step takes the smallest root among a node's neighbours and then the root's own root, so that
    long chains shrink by half; it goes on until nothing changes.
    """
    # Each link gives two rows, so that the work behind ``links`` is planned and done once.
    turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = kept(links.select(F.inline(F.array(F.struct("a", "b"), turned))).distinct())
    roots = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hooked = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = kept(hooked.join(above, "root").select("node", "old", F.least("root", "above").alias("root")))
        if not new.where("root <> old").limit(1).count():
            return roots
        roots = new.select("node", "root")
