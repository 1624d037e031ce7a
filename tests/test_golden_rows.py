"""The core pipeline on a small invented tournament with hand-derived expected rows.

Every team, player and place here is made up for the test. Each row exercises
one rule: blank versus NULL win conditions, tie-breaks, multi-word winners,
repairs before and after grouping, repeated rows and repeated goal tokens.
"""

import datetime

import pytest

from touchline.functions.rules import NameRepair
from touchline.operators import editions as ed
from touchline.operators import events as ev
from touchline.operators import matches as mt
from touchline.operators import teams as tm
from touchline.sources.schemas import APPEARANCES, EDITIONS, MATCH_REPORTS, NAME_FIXES

T = datetime.datetime(2025, 1, 1)
FFFD = "�"

EDITION_ROWS = [
    (1, 1, 2001, "Germany", "Germany FR", "Alba", "Costa Verde", "Dorn", 10, 8, 6, "1.234.000"),
    (2, 1, 2005, "Alba", "Alba", "Germany", "Dorn", "Costa Verde", 10, 8, 6, "1.234.000"),
    (3, 1, 2009, "Dorn/Esk", "Dorn", "Esk", "Germany", "Costa Verde", 10, 8, 6, "1.234.000"),
]


def _m(mid, year, stage, home, hi, hg, away, ai, ag, win):
    return (mid, 1, 1 if mid is not None else None, year, None, stage, None, None, home, hg, ag, away, win, None,
            None, None, None, None, None, hi, ai, T)


MATCH_ROWS = [
    _m(1, 2001, "Group 1", "Germany FR", "FRG", 1, "Alba", "ALB", 1, " "),
    _m(2, 2001, "Semi-finals", "Germany FR", "FRG", 2, "Dorn", "DOR", 0, " "),
    _m(3, 2001, "Semi-finals", "Alba", "ALB", 1, "Costa Verde", "CVE", 1, "Alba win on penalties"),
    _m(4, 2001, "Match for third place", "Costa Verde", "CVE", 2, "Dorn", "DOR", 1, "Costa Verde win after extra time"),
    _m(5, 2001, "Final", "Germany FR", "FRG", 3, "Alba", "ALB", 1, " "),
    _m(5, 2001, "Final", "Germany FR", "FRG", 3, "Alba", "ALB", 1, " "),
    _m(6, 2005, "Final", "Alba", "ALB", 1, "Germany", "GER", 0, None),
    _m(7, 2005, "Quarter-finals", "Esk", "ESK", 0, "Dorn", "DOR", 0, " win on penalties"),
    _m(8, 2005, "First round", "Esk", "ESK", 2, "Costa Verde", "CVE", 1, "Esk win after extra time"),
    _m(9, 2009, "Final", "Dorn", "DOR", 2, "Esk", "ESK", 0, " "),
    _m(10, 2009, "Exhibition", "Germany", "GER", 1, f"C{FFFD}te d'Ivoire", "CIV", 0, " "),
    _m(11, 2009, "Round of 16", "Costa Verde", "CVE", None, "Esk", "ESK", None, " "),
    tuple([None] * 21) + (T,),
]


def _a(mid, ti, name, event):
    return (mid, 1, ti, None, "S", 1, name, None, event, T)


APPEARANCE_ROWS = [
    _a(2, "FRG", f"M{FFFD}LLER", "G10' P55'"),
    _a(5, "FRG", f"M{FFFD}LLER", "G5' Y20'"),
    _a(5, "FRG", f"M{FFFD}LLER", "G5' Y20'"),
    _a(5, "FRG", "KOVA?", "G90' G90'"),
    _a(1, "FRG", "LANG", "G15'"),
    _a(5, "ALB", "OLIVIERI", "G70'"),
    _a(1, "ALB", "NOVAK", "MP12' W40' "),
    _a(1, "FRG", "BERG", None),
    _a(3, "CVE", "RONALDO", "P30'"),
    _a(10, "GER", f"M{FFFD}LLER", "G1'"),
    _a(99, "POR", "C. RONALDO", "G3'"),
    _a(None, "ALB", "GHOST", "G1'"),
]

RULE_ROWS = [
    (1, "team", "exact", f"C{FFFD}te d'Ivoire", "Cote d'Ivoire", None, 1),
    (2, "team", "contains", "Bosnia", "Bosnia and Herzegovina", None, 2),
    (3, "canonical", "contains", "Germany", "Germany", None, 3),
    (4, "player", "exact", f"M{FFFD}LLER", "MULLER", None, 4),
    (5, "player", "contains", "VIERI", "Christian VIERI", None, 5),
    (6, "player", "contains", "RONALDO", "Cristiano RONALDO", "POR", 6),
]


@pytest.fixture(scope="module")
def inputs(spark):
    editions = spark.createDataFrame(EDITION_ROWS, EDITIONS)
    matches = spark.createDataFrame(MATCH_ROWS, MATCH_REPORTS)
    apps = spark.createDataFrame(APPEARANCE_ROWS, APPEARANCES)
    repair = NameRepair(spark.createDataFrame(RULE_ROWS, NAME_FIXES))
    sides = mt.match_sides(mt.distinct_matches(matches))
    return editions, matches, apps, repair, sides


def test_edition_summary_and_titles(inputs):
    editions, _, _, repair, _ = inputs
    summary = ed.edition_summary(editions, repair)
    got = {r.edition_year: (r.winner, r.ranking_wc, r.wc_name, r.champion_same_country) for r in summary.collect()}
    assert got == {2001: ("Germany", 1, "Germany 2001", 1), 2005: ("Alba", 2, "Alba 2005", 1),
                   2009: ("Dorn", 3, "Dorn/Esk 2009", 0)}
    titles = {r.winner: r.total_titles for r in ed.titles_per_country(summary).collect()}
    assert titles == {"Germany": 1, "Alba": 1, "Dorn": 1}


def test_team_editions(inputs):
    editions, _, _, repair, sides = inputs
    got = {(r.wc_year, r.team_name): (r.W, r.D, r.L, r.WT, r.LT, r.team_goals, r.final_stage)
           for r in tm.team_editions(sides, editions, repair).collect()}
    assert got == {
        (2001, "Germany FR"): (2, 1, 0, 0, 0, 6, "Champion"),
        (2001, "Alba"): (1, 1, 1, 1, 0, 3, "Runner Up"),
        (2001, "Costa Verde"): (0, 0, 2, 0, 2, 3, "Third Place"),
        (2001, "Dorn"): (0, 0, 2, 0, 1, 1, "Fourth Place"),
        (2005, "Alba"): (0, 0, 1, 0, 0, 1, "Champion"),
        (2005, "Germany"): (0, 0, 1, 0, 0, 0, "Runner Up"),
        (2005, "Esk"): (1, 1, 0, 1, 0, 2, "Quarter Finals"),
        (2005, "Dorn"): (0, 1, 0, 0, 0, 0, "Quarter Finals"),
        (2005, "Costa Verde"): (0, 0, 1, 0, 1, 1, "Group Stage"),
        (2009, "Dorn"): (1, 0, 0, 0, 0, 2, "Champion"),
        (2009, "Esk"): (0, 0, 2, 0, 0, 0, "Runner Up"),
        (2009, "Germany"): (1, 0, 0, 0, 0, 1, None),
        (2009, "Cote d'Ivoire"): (0, 0, 1, 0, 0, 0, None),
        (2009, "Costa Verde"): (0, 0, 1, 0, 0, None, "Round of 16"),
    }


def test_scorers_and_career(inputs):
    editions, _, apps, repair, sides = inputs
    scorers = ev.edition_scorers(apps, sides, editions, repair)
    got = {(r.wc_name, r.team_name, r.team_initials, r.player_name): (r.total_goals, r.total_penalty_goals, r.ranking)
           for r in scorers.collect()}
    assert got == {
        ("Germany 2001", "Germany FR", "FRG", "MULLER"): (3, 1, 1),
        ("Germany 2001", "Alba", "ALB", "Christian VIERI"): (1, 0, 2),
        ("Germany 2001", "Costa Verde", "CVE", "RONALDO"): (1, 1, 3),
        ("Germany 2001", "Germany FR", "FRG", "KOVAC"): (1, 0, 4),
        ("Germany 2001", "Germany FR", "FRG", "LANG"): (1, 0, 4),
        ("Dorn/Esk 2009", "Germany", "GER", "MULLER"): (1, 0, 1),
        (None, None, "POR", "Cristiano RONALDO"): (1, 0, 1),
    }
    career = {(r.player_name, r.team_name): r.ranking for r in ev.career_scorers(scorers).collect()}
    assert career[("MULLER", "Germany FR")] == 1
    assert sorted(v for k, v in career.items() if k != ("MULLER", "Germany FR")) == [2] * 6


def test_champion_followup(inputs):
    editions, _, _, repair, sides = inputs
    teams = tm.team_editions(sides, editions, repair)
    summary = ed.edition_summary(editions, repair)
    got = {r.wc_year: (r.team_name, r.WT, r.team_goals, r.wc_name, r.final_stage, r.final_stage_next_wc)
           for r in tm.champion_followup(teams, summary, repair).collect()}
    assert got == {2001: ("Germany", 0, 6, "Germany 2001", "Champion", "Runner Up"),
                   2005: ("Alba", 0, 1, "Alba 2005", "Champion", "Not Qualified"),
                   2009: ("Dorn", 0, 2, "Dorn/Esk 2009", "Champion", "No WC Available")}
    fixed = {r.wc_year: r.final_stage_next_wc for r in tm.champion_followup(teams, summary, repair, 20).collect()}
    assert fixed[2009] == "Not Qualified"
