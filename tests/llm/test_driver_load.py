"""Each job costs the driver memory, however few rows it has, so steps must not start more of them than they need."""

from touchline.llm.linked_groups import linked_groups
from touchline.llm.quality_model import drop_junk


def test_the_quality_models_share_their_jobs(spark):
    # Texts and labels made up for the test.
    docs = spark.range(200).selectExpr("id as doc_id", "'en' as lang", "concat_ws(' ', transform(sequence(1, 40), i -> hex(xxhash64(id % 50, i) % 1000))) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 > 0 as int) as quality", "cast(doc_id % 4 = 1 as int) as toxic")
    spark.sparkContext.setJobGroup("quality models", "")
    try:
        assert drop_junk(docs, labels).count() > 0
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("quality models")) < 140
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_links_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    links = spark.range(100).selectExpr("id as a", "id + 1 as b").mapInArrow(counted, "a long, b long")
    groups = linked_groups(links)
    assert groups.count() == 101 and groups.where("root <> 0").count() == 0
    assert made.value == 100
