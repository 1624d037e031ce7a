"""Tables that are replaced as a whole, and append-once batch tables."""

import os

import pytest
from pyspark.sql import functions as F

from touchline.sources.lake import BatchTable, Lake, new_run_id


def _lake(spark):
    root = spark.conf.get("touchline.lake.root")
    return Lake(spark, f"{root}/lake-tests/{new_run_id()}")


def test_a_table_holds_the_last_complete_run_alone(spark):
    lake = _lake(spark)
    lake.write(spark.range(3), "t")
    lake.write(spark.range(5), "t")
    assert spark.read.parquet(lake.path("t")).count() == 5 and spark.read.parquet(lake.path("t")).columns == ["id"]
    # A run that dies while writing changes nothing.
    with pytest.raises(Exception, match="made up"):
        lake.write(spark.range(7).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), "t")
    assert spark.read.parquet(lake.path("t")).count() == 5
    # A table can be replaced by rows made from itself.
    lake.write(lake.read("t").where("id < 4"), "t")
    assert lake.read("t").count() == 4
    # A run that stops after it has moved the old rows away leaves them readable.
    os.rename(lake.path("t").replace("file:", ""), lake.path("_history/t/99999999999999999999").replace("file:", ""))
    assert lake.exists("t") and lake.read("t").count() == 4
    lake.write(spark.range(2), "t")
    assert lake.read("t").count() == 2


def test_batches_are_written_once(spark):
    table = BatchTable(_lake(spark), "b")
    assert table.append(spark.range(2), 0)
    assert not table.append(spark.range(2), 0)
    assert table.append(spark.range(3), 1)
    assert table.read("id long").count() == 5
    assert table.committed_batch_ids() == {0, 1}


def test_full_refresh_twice_replaces(spark, data_dir):
    from touchline import jobs

    root = f"{data_dir}/sf0.001"
    first = {r.dataset: r.row_count for r in jobs.full_refresh(spark, root).collect()}
    second = {r.dataset: r.row_count for r in jobs.full_refresh(spark, root).collect()}
    assert first == second and len(first) == 9
    landed = jobs.pipe.lake_for(spark, root).read("raw/editions")
    assert landed.count() == first["land_editions"]
    assert landed.where(F.col("attendance").contains(".")).count() > 0


def test_last_edition_override_changes_only_no_next_edition_rows(spark, data_dir):
    from touchline import jobs
    from touchline.operators import teams

    c = jobs.Context(spark, f"{data_dir}/sf0.01")
    key = lambda r: (r.competition_id, r.team_name, r.wc_year)
    plain = {key(r): r.final_stage_next_wc for r in teams.champion_followup(c.team_editions(), c.summary(), c.repair).collect()}
    fixed = {key(r): r.final_stage_next_wc
             for r in teams.champion_followup(c.team_editions(), c.summary(), c.repair, last_edition=10**6).collect()}
    assert "No WC Available" in plain.values() and "No WC Available" not in fixed.values()
    for k, v in plain.items():
        assert fixed[k] == ("Not Qualified" if v == "No WC Available" else v)


def test_validation_splits_every_row_once(spark, data_dir):
    from touchline import jobs

    root = f"{data_dir}/odd"
    lake = jobs.pipe.lake_for(spark, root)
    bad = jobs.quarantine_match_reports(spark, root).count()
    good = lake.read("validated/match_reports").count()
    assert good + bad == jobs.Tables(spark, root).match_reports.count() and bad > 0
    bad = jobs.quarantine_appearances(spark, root).count()
    good = lake.read("validated/appearances").count()
    assert good + bad == jobs.Tables(spark, root).appearances.count()


def test_edition_summary_is_published_unchanged(spark, data_dir):
    from touchline import jobs

    root = f"{data_dir}/sf0.001"
    written = jobs.edition_summary(spark, root)
    lake = jobs.pipe.lake_for(spark, root)
    published = lake.read("outputs/edition_summary")
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, published.collect()), key=repr)
    assert lake.read("transformed/edition_summary").count() == written.count()


def test_compaction_keeps_results_and_skips_replays(spark):
    from pyspark.sql import functions as F

    table = BatchTable(_lake(spark), "c")
    schema = "k string, v long"
    total = lambda df: {r.k: r.v for r in df.groupBy("k").agg(F.sum("v").alias("v")).collect()}
    resolve = lambda df: df.groupBy("k").agg(F.sum("v").cast("long").alias("v"))
    table.append(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    table.append(spark.createDataFrame([("a", 3)], schema), 1)
    before = total(table.read(schema))
    assert table.compact(schema, resolve)
    assert total(table.read(schema)) == before and table.pending() == 0
    # A batch replayed after compaction is not applied again; a new one is.
    assert not table.append(spark.createDataFrame([("a", 3)], schema), 1)
    assert table.append(spark.createDataFrame([("b", 5)], schema), 2)
    assert total(table.read(schema)) == {"a": 4, "b": 7}
    assert table.compact(schema, resolve) and total(table.read(schema)) == {"a": 4, "b": 7}
