"""Rows told apart by a list of keys."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import row_lists
from touchline.llm.linked_groups import filed, kept
from touchline.llm.quality_model import learned_from
from touchline.llm.row_lists import listed_rows, parted


@pytest.mark.parametrize("listed", [0, 1, 700, 5000])
def test_rows_are_parted_by_their_keys(spark, tmp_path, listed):
    docs = spark.range(5000).select("id", F.lit("x").alias("key"), F.lit(None).cast("string").alias("bits"), F.col("id").alias("row"))
    docs = docs.unionByName(docs.where("id < 10"))
    keys = spark.range(listed).select(F.xxhash64("id").alias("key"))
    keys.unionByName(keys).write.parquet(f"{tmp_path}/keys")
    others, found = parted(docs, F.xxhash64(docs["id"]), spark.read.parquet(f"{tmp_path}/keys"))
    assert others.columns == found.columns == docs.columns
    twice = list(range(10))
    assert sorted(r.id for r in found.collect()) == sorted([i for i in twice if i < listed] + list(range(listed)))
    assert sorted(r.id for r in others.collect()) == sorted([i for i in twice if i >= listed] + list(range(listed, 5000)))


@pytest.mark.parametrize("most_rows", [1, 1 << 13])
@pytest.mark.parametrize("listed", [0, 1, 60_000])
def test_listed_rows_are_found_with_a_full_bitmap_too(spark, monkeypatch, listed, most_rows):
    monkeypatch.setattr(row_lists, "MOST_ROWS", most_rows)
    docs = spark.range(70_000).unionByName(spark.range(10)).select("id", F.xxhash64("id").alias("key"))
    keys = spark.range(listed).unionByName(spark.range(min(listed, 5))).select(F.xxhash64("id").alias("key"))
    found = listed_rows(docs, "key", keys)
    assert found.columns == docs.columns
    assert sorted(r.id for r in found.collect()) == sorted([i for i in range(10) if i < listed] + list(range(listed)))


def test_models_learn_from_every_labelled_text(spark):
    texts = spark.range(1_300_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    found = learned_from(texts, texts.where("doc_id >= 100000").select("doc_id")).agg(F.count("text"), F.countDistinct("doc_id"), F.min("doc_id")).first()
    assert tuple(found) == (1_200_000, 1_200_000, 100_000)


@pytest.mark.parametrize("write", [filed, kept])
def test_texts_go_to_python_in_small_batches(spark, write):
    def lengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = [r.n for r in write(spark.range(0, 5000, 1, 1).mapInArrow(lengths, "n long")).collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == usual
