"""Incremental team table: any batch split, and a resumed run, give the one-shot result."""

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck_connection
from touchline.functions.rules import NameRepair
from touchline.plans import incremental as inc
from touchline.sources.lake import Lake, new_run_id
from touchline.sources.tables import Tables


def test_batches_and_restart_give_the_same_team_table(spark, data_dir):
    root = f"{data_dir}/odd"
    t = Tables(spark, root)
    repair = NameRepair(t.name_fixes)
    base = spark.conf.get("touchline.lake.root")
    reports = t.match_reports
    monthly = inc.monthly_boundaries(reports, 1)
    # Stop after a third of the batches, then start again over all boundaries.
    job = inc.IncrementalTeamEditions(spark, Lake(spark, f"{base}/inc/{new_run_id()}"), t.editions, repair)
    job.run(reports, monthly[: len(monthly) // 3])
    resumed = job.run(reports, monthly)
    con = duck_connection(root)
    assert diff(resumed, con, inc.INCREMENTAL_TEAM_EDITIONS_SQL) is None
    yearly = inc.IncrementalTeamEditions(spark, Lake(spark, f"{base}/inc/{new_run_id()}"), t.editions, repair)
    assert diff(yearly.run(reports, inc.monthly_boundaries(reports, 12)), con, inc.INCREMENTAL_TEAM_EDITIONS_SQL) is None


def test_rows_that_land_after_a_stop_are_not_lost(spark, data_dir, monkeypatch):
    t = Tables(spark, f"{data_dir}/odd")
    lake = Lake(spark, f"{spark.conf.get('touchline.lake.root')}/inc/{new_run_id()}")
    job = inc.IncrementalTeamEditions(spark, lake, t.editions, NameRepair(t.name_fixes))
    ends = inc.monthly_boundaries(t.match_reports, 12)
    early = t.match_reports.where(F.col("loaded_at") <= F.lit(ends[0]))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:  # the batch's versions are stored, its progress is not
        patched.setattr(lake, "write", stop)
        with pytest.raises(InterruptedError):
            job.run(early, ends[:1])
    # More rows have landed, so the first batch of the next run is a larger one.
    assert diff(job.run(t.match_reports, ends[-1:]), duck_connection(f"{data_dir}/odd"), inc.INCREMENTAL_TEAM_EDITIONS_SQL) is None
