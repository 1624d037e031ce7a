"""Invariants of the core tables on the small and odd tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.functions.rules import NameRepair
from touchline.operators import events as ev
from touchline.operators import matches as mt
from touchline.operators import teams as tm
from touchline.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(request, spark, data_dir):
    return Tables(spark, f"{data_dir}/{request.param}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sides_double_the_matches_and_results_add_up(t):
    matches = mt.distinct_matches(t.match_reports)
    sides = mt.match_sides(matches)
    assert sides.count() == 2 * matches.count()
    teams = tm.team_editions(sides, t.editions, NameRepair(t.name_fixes))
    total = teams.agg(F.sum(F.col("W") + F.col("D") + F.col("L"))).first()[0]
    assert total == sides.count()


def test_repeated_input_rows_change_nothing(t):
    repair = NameRepair(t.name_fixes)
    twice_matches = t.match_reports.unionByName(t.match_reports)
    twice_apps = t.appearances.unionByName(t.appearances)
    once_sides = mt.match_sides(mt.distinct_matches(t.match_reports))
    twice_sides = mt.match_sides(mt.distinct_matches(twice_matches))
    assert _rows(tm.team_editions(once_sides, t.editions, repair)) == _rows(
        tm.team_editions(twice_sides, t.editions, repair))
    assert _rows(ev.edition_scorers(t.appearances, once_sides, t.editions, repair)) == _rows(
        ev.edition_scorers(twice_apps, twice_sides, t.editions, repair))


def test_scorer_ranks(t):
    repair = NameRepair(t.name_fixes)
    sides = mt.match_sides(mt.distinct_matches(t.match_reports))
    scorers = ev.edition_scorers(t.appearances, sides, t.editions, repair).persist()
    assert scorers.where(F.col("total_penalty_goals") > F.col("total_goals")).count() == 0
    gaps = scorers.groupBy("competition_id", "wc_name").agg(
        F.max("ranking").alias("top"), F.countDistinct("ranking").alias("n")).where(F.col("top") != F.col("n"))
    assert gaps.count() == 0
    career = ev.career_scorers(scorers)
    plain = career.withColumn("plain", F.dense_rank().over(Window.orderBy(F.col("total_goals").desc())))
    assert plain.where(F.col("plain") != F.col("ranking")).count() == 0
    scorers.unpersist()
