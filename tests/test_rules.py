"""Football rules and name repair on small invented rows (all names are made up for the tests)."""

import datetime

import pytest
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.functions.rules import NameRepair, Rule, RuleSet, question_mark_fallback
from touchline.operators import matches as mt


def test_stage_rank_is_exact_about_case_and_blanks(spark):
    labels = ["Preliminary round", "Group A", "Group 1", "First round", "Round of 16", "Quarter-finals",
              "Semi-finals", "Match for third place", "Play-off for third place", "Third place", "Final",
              "Final ", "final", "group a", "Final round", None]
    expected = [1, 2, 2, 3, 4, 5, 6, 7, 7, 7, 8, None, None, None, None, None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(labels)], "i int, stage string")
    got = [r[0] for r in df.orderBy("i").select(fb.stage_rank(F.col("stage"))).collect()]
    assert got == expected


MATCH = ("match_id bigint, round_id bigint, competition_id bigint, edition_year int, kickoff string, stage string, "
         "stadium string, city string, home_team_name string, home_team_goals int, away_team_goals int, "
         "away_team_name string, win_conditions string, attendance int, half_time_home_goals int, "
         "half_time_away_goals int, referee string, assistant_1 string, assistant_2 string, "
         "home_team_initials string, away_team_initials string")


def _match(mid, stage, home, hg, ag, away, win):
    return (mid, 1, 1, 2001, None, stage, None, None, home, hg, ag, away, win, None, None, None, None, None, None,
            home[:3].upper(), away[:3].upper())


@pytest.mark.parametrize("stage,hg,ag,win,home_result,away_result,home_tb,away_tb", [
    ("Group 1", 1, 1, " ", "D", "D", None, None),                       # draw in a group
    ("Semi-finals", 2, 0, " ", "W", "L", None, None),                   # normal win
    ("Semi-finals", 1, 1, "Alba win on penalties", "W", "L", "W", "L"), # shoot-out
    ("Final", 1, 0, None, "L", "L", None, None),                        # NULL text: both lose
    ("Quarter-finals", 0, 0, " win on penalties", "D", "D", None, None),# leading blank: by goals
    ("Final", 2, 1, "Costa Verde win after extra time", "L", "L", "L", "L"),  # multi-word winner
    ("Round of 16", None, None, " ", "L", "L", None, None),             # NULL goals
    ("First round", 2, 1, "Esk win after extra time", "W", "L", "L", "L"),    # group rank: by goals
])
def test_match_sides_results(spark, stage, hg, ag, win, home_result, away_result, home_tb, away_tb):
    home = "Alba" if "Costa" not in (win or "") else "Costa Verde"
    df = spark.createDataFrame([_match(1, stage, home, hg, ag, "Dorn", win)], MATCH)
    rows = {r.team_name: r for r in mt.match_sides(df).collect()}
    assert (rows[home].result, rows["Dorn"].result) == (home_result, away_result)
    assert (rows[home].result_tiebreak, rows["Dorn"].result_tiebreak) == (home_tb, away_tb)


def test_distinct_matches_keeps_corrections_and_current_keeps_latest(spark):
    cols = MATCH + ", loaded_at timestamp_ntz"
    t1, t2 = datetime.datetime(2025, 1, 1), datetime.datetime(2025, 2, 1)
    a = _match(1, "Final", "Alba", 1, 0, "Dorn", " ")
    b = _match(1, "Final", "Alba", 2, 0, "Dorn", " ")
    junk = tuple([None] * 21)
    df = spark.createDataFrame([a + (t1,), a + (t2,), b + (t2,), junk + (t1,)], cols)
    assert mt.distinct_matches(df).count() == 2
    cur = mt.current_match_reports(df).collect()
    assert len(cur) == 1 and cur[0].home_team_goals == 2 and cur[0].loaded_at == t2


def test_event_tokens_keep_empty_tokens(spark):
    df = spark.createDataFrame([(1, "G1'  Y2' "), (2, ""), (3, None)], "i int, event string")
    rows = df.select("i", F.explode(fb.event_tokens(F.col("event"))).alias("t")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.i, []).append(r.t)
    assert by == {1: ["G1'", "", "Y2'", ""], 2: [""]}


def test_kickoff_parsing(spark):
    texts = ["13 Jul 1998 - 21:00 ", "3 Jun 1949 - 15:30", "31 Feb 1998 - 10:00", "13 jul 1998 - 21:00", None, "x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, k string")
    got = [r[0] for r in df.orderBy("i").select(fb.kickoff_timestamp(F.col("k"))).collect()]
    assert got == [datetime.datetime(1998, 7, 13, 21, 0), datetime.datetime(1949, 6, 3, 15, 30), None, None, None,
                   None]


RULES = [
    Rule(1, "exact", "M�LLER", "MULLER", None),
    Rule(2, "prefix", "PEL� ", "PELE", None),
    Rule(3, "contains", "VIERI", "Christian VIERI", None),
    Rule(4, "contains", "RONALDO", "Cristiano RONALDO", "POR"),
    Rule(5, "exact", "OLIVIERI", "never reached", None),
    Rule(6, "prefix", "D.", "initial", "XYZ"),
]


def test_rule_strategies_agree_and_respect_priority(spark):
    rows = [("M�LLER", "FRG"), ("PEL� (x)", "BRA"), ("OLIVIERI", "ALB"), ("RONALDO", "CVE"),
            ("C. RONALDO", "POR"), ("KOVA?", "FRG"), ("D.FORLAN", "XYZ"), ("D.FORLAN", "URU"), (None, "ABC")]
    df = spark.createDataFrame(rows, "name string, ti string")
    expected = {("M�LLER", "FRG"): "MULLER", ("PEL� (x)", "BRA"): "PELE",
                ("OLIVIERI", "ALB"): "Christian VIERI", ("RONALDO", "CVE"): "RONALDO",
                ("C. RONALDO", "POR"): "Cristiano RONALDO", ("KOVA?", "FRG"): "KOVAC",
                ("D.FORLAN", "XYZ"): "initial", ("D.FORLAN", "URU"): "D.FORLAN", (None, "ABC"): None}
    many = RuleSet(RULES * 1, question_mark_fallback)
    inline = {(r.name, r.ti): r.out for r in df.withColumn("out", many.expression(F.col("name"), F.col("ti"))).collect()}
    assert inline == expected
    # Force the join-based strategy by padding the rule list with rules that never match.
    padded = RuleSet(RULES + [Rule(100 + i, "exact", f"zz{i}", "x", None) for i in range(40)], question_mark_fallback)
    joined = {(r.name, r.ti): r.out for r in padded.apply(df, "name", "ti", "out").collect()}
    assert joined == expected


@pytest.mark.parametrize("more", [0, 50])
def test_same_repairs_with_few_and_many_rules(spark, more):
    """Missing team codes and tied priorities give one repaired row each, however many rules there are."""
    rules = [(1, "team", "exact", "Norlnd", "Norland", None, 5), (2, "team", "prefix", "Norl", "other", None, 5),
             (3, "team", "exact", "Rvland", "Reveland", "RVL", 6)]
    rules += [(10 + i, "team", "exact", f"unused {i}", "x", None, 5) for i in range(more)]
    table = spark.createDataFrame(rules, "rule_id long, target string, match_kind string, pattern string, replacement string, team_initials string, priority int")
    names = spark.createDataFrame([("Norlnd", None), ("Norlnd", "NRL"), ("Rvland", None), ("Rvland", "RVL"), (None, "RVL")], "name string, code string")
    found = NameRepair(table).team(names, "name", "code", "repaired").collect()
    assert sorted((str(r.name), str(r.code), r.repaired) for r in found if r.name) == [
        ("Norlnd", "NRL", "Norland"), ("Norlnd", "None", "Norland"), ("Rvland", "None", "Rvland"), ("Rvland", "RVL", "Reveland")]
    assert len(found) == 5


def test_long_chain_is_one_component(spark):
    from touchline.operators.graphs import connected_components

    nodes = spark.range(30).select(F.format_string("%03d", "id").alias("node"))
    links = spark.range(29).select(F.explode(F.array(F.format_string("%03d", "id"), F.format_string("%03d", F.col("id") + 1))).alias("node"), F.col("id").alias("key"))
    assert {r.component for r in connected_components(nodes, links).collect()} == {"000"}
