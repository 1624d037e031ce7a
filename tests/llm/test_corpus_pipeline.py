"""Each stage of the corpus pipeline on rows with NULLs, empty texts, repeats and columns of any name."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, known int, size int, _label string"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Tables made up for the test."""
    folder = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(3)
    words = ["".join(draw.choice("aeiourstln") for _ in range(6)) for _ in range(300)]
    texts = [" ".join(draw.choice(words) for _ in range(80)) for _ in range(30)]
    passage = " ".join(draw.choice(words) for _ in range(30))
    near = texts[0].rsplit(" ", 1)[0] + " changed"
    rows = [(i, t, "en", "ab"[i % 2], len(t), 1, 1, "x") for i, t in enumerate(texts)]
    rows += [(100, near, "en", "a", len(near), 1, 1, "near"), (None, texts[0], None, None, None, None, None, "copy"), (0, texts[1] + texts[2], "en", "a", 1, 1, 1, "same id"),
             rows[5], rows[5], (101, None, None, None, None, None, None, "null"), (102, "", "en", "a", 0, 1, 1, "empty"),
             (103, f"{texts[3]} {passage}", "en", "a", 1, 1, 1, "leak"), (104, f"password = hunter2hunter2 {texts[4][:200]}", "en", "a", 1, 1, 1, "secret")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _marks(df):
    return sorted(r["_label"] for r in df.collect())


def test_stages(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    fluent = corpus_pipeline.keep_fluent(spark, docs, root)
    assert fluent.columns == docs.columns and {"null", "empty", "same id"} <= set(_marks(fluent))
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, root)
    # One of the first text, its near copy and its copy without an id stays, and one of three equal rows.
    assert single.columns == docs.columns and single.count() == docs.count() - 4
    assert {"null", "empty", "same id"} <= set(_marks(single)) and single.where("doc_id = 5").count() == 1
    clean = corpus_pipeline.drop_benchmark(spark, docs, root)
    assert clean.columns == docs.columns and "leak" not in _marks(clean) and clean.count() == docs.count() - 1
    safe = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, root).where("doc_id > 100").collect()}
    assert safe[104].text.startswith("[assign] ") and safe[104].n_chars == len(safe[104].text) and safe[101].text is None and safe[102]["_label"] == "empty"
    mixed = corpus_pipeline.mix_to_weights(spark, docs, root)
    assert mixed.where("taken > 0").count() == mixed.count() > 0 and not {"null", "empty"} & set(_marks(mixed))


def test_whole_run_and_empty_documents(spark, root):
    assert 0 < corpus_pipeline.run(spark, root).count() < 35
    nothing = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    assert all(stage(spark, nothing, root).count() == 0 for _, stage in corpus_pipeline.STAGES)
