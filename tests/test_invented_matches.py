"""Timelines, audits and team jobs on a few invented matches, with rows worked out by hand. All names are made up for the test."""

import datetime
import itertools

import numpy as np
import pytest

from touchline.functions.rules import NameRepair
from touchline.operators import graphs, matches, partners, players, strengths, timelines
from touchline.plans.changes import changed_rows
from touchline.sources.schemas import APPEARANCES, MATCH_REPORTS, NAME_FIXES

NOON = datetime.datetime(2025, 1, 1, 12)
HOUR = datetime.timedelta(hours=1)
OPENER, FINAL, DULL, LATE = 1, 2, 3, 4


def _m(mid, stage, home, hg, ag, away, win=" ", day=1, loaded=NOON):
    return (mid, 1, 1, 2001, f"{day} Jul 2001 - 18:00 ", stage, None, None, home, hg, ag, away, win, None, None, None, None, None, None, home.upper(), away.upper(), loaded)


def _a(mid, team, name, event=None, lineup="S", coach=None, loaded=NOON):
    return (mid, 1, team, coach, lineup, 1, name, None, event, loaded)


MATCHES = [_m(OPENER, "Group A", "Alb", 3, 2, "Bor"), _m(FINAL, "Final", "Alb", 0, 0, "Cor", "Alb win on penalties (4 - 3) ", 9),
           _m(DULL, "Group A", "Bor", 0, 0, "Cor", day=2), _m(LATE, "Group A", "Cor", 1, 0, "Alb", day=3)]
ROWS = [
    _a(OPENER, "ALB", "ADA", "G30' OH60'", coach="X"), _a(OPENER, "ALB", "BEN", "P80'", coach="X"), _a(OPENER, "ALB", "CAL", "IH60' ", "N", "X"),
    _a(OPENER, "ALB", "DOC", None, "N", "X"), _a(OPENER, "BOR", "EVE", "G10'"), _a(OPENER, "BOR", "FAY", "G20' OG50'"),
    _a(FINAL, "ALB", "ADA", coach="X"), _a(FINAL, "ALB", "BEN", "R100'", coach="X"), _a(LATE, "COR", "GUS", "G90'"), _a(LATE, "ALB", "ADA", coach="Y"),
]


@pytest.fixture(scope="module")
def current(spark):
    return matches.current_match_reports(spark.createDataFrame(MATCHES * 2, MATCH_REPORTS))


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS * 2, APPEARANCES)


@pytest.fixture(scope="module")
def repair(spark):
    return NameRepair(spark.createDataFrame([], NAME_FIXES))


def _found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def test_scores_by_minute(rows, current):
    assert _found(timelines.score_progression(rows, current)) == [
        (OPENER, 10, 0, 1, "away", True), (OPENER, 20, 0, 2, "away", False), (OPENER, 30, 1, 2, "away", False),
        (OPENER, 50, 2, 2, "level", False), (OPENER, 80, 3, 2, "home", True), (LATE, 90, 1, 0, "home", True)]


def test_turnarounds(rows, current):
    assert _found(timelines.turnarounds(rows, current)) == [(OPENER, "home", "ALB", 20, 80, 2, True)]


def test_first_goals(rows, current):
    # Of three group matches one has a goal after 10 minutes; of the two that last until the 90th, one has its first then.
    assert [(*r[:4], round(r[4], 9)) for r in _found(timelines.first_goal_curve(rows, current))] == [(2, 10, 3, 1, round(2 / 3, 9)), (2, 90, 2, 1, round(1 / 3, 9))]


def test_minutes(rows, current, repair):
    found = _found(timelines.player_minutes(rows, current, repair), "team_initials", "player_name", "matches", "minutes", "goals", "goals_per_90")
    assert found == [("ALB", "ADA", 3, 270, 1, 90 / 270), ("ALB", "BEN", 2, 190, 1, 90 / 190), ("ALB", "CAL", 1, 30, 0, 0.0), ("ALB", "DOC", 0, 0, 0, None),
                     ("BOR", "EVE", 1, 90, 1, 1.0), ("BOR", "FAY", 1, 90, 1, 1.0), ("COR", "GUS", 1, 90, 1, 1.0)]


def test_minutes_together(spark, rows, current, repair):
    # CAL is listed a second time, for the last 20 minutes.
    more = rows.unionByName(spark.createDataFrame([_a(OPENER, "alb", "CAL", "IH70'", "N")], APPEARANCES))
    assert _found(partners.teammate_minutes(more, current, repair)) == [("ALB", "ADA", "BEN", 160, 2), ("ALB", "BEN", "CAL", 30, 1), ("BOR", "EVE", "FAY", 90, 1)]


def test_scoring_partners_equal_all_subsets(spark, repair):
    random = np.random.default_rng(4)
    scored = {(team, match): {f"P{p}" for p in range(6) if random.random() < 0.35} for team in ("ALB", "BOR") for match in range(60)}
    table = spark.createDataFrame([_a(match, team, name, "G1' G2'") for (team, match), names in scored.items() for name in names] * 2, APPEARANCES)
    want = {}
    for (team, _), names in scored.items():
        for size in range(2, len(names) + 1):
            for players_ in itertools.combinations(sorted(names), size):
                want[team, players_] = want.get((team, players_), 0) + 1
    total = {team: sum(bool(names) for (t, _), names in scored.items() if t == team) for team in ("ALB", "BOR")}
    assert {(r.team_initials, tuple(r.players)): (r.matches, r.share) for r in partners.scoring_partners(table, repair).collect()} \
        == {k: (n, n / total[k[0]]) for k, n in want.items() if n >= 3}
    assert partners.scoring_partners(table.limit(0), repair).count() == 0


def test_report_versions(spark):
    reports = [_m(1, "Group A", "Alb", 1, 0, "Bor"), _m(1, "Group A", "Alb", 1, 0, "Bor", loaded=NOON + HOUR), _m(1, "Group A", "Alb", 2, 0, "Bor", loaded=NOON + 2 * HOUR)]
    table = spark.createDataFrame(reports, MATCH_REPORTS)
    assert _found(timelines.match_report_history(table), "version", "home_team_goals", "valid_from", "valid_to", "changed_columns") == [
        (1, 1, NOON, NOON + 2 * HOUR, []), (2, 2, NOON + 2 * HOUR, None, ["home_team_goals"])]
    landed = [_a(1, "ALB", "early", loaded=NOON - HOUR), _a(1, "ALB", "first", loaded=NOON), _a(1, "ALB", "late", loaded=NOON + 2 * HOUR), _a(2, "ALB", "other"), _a(None, "ALB", "none"),
              _a(None, "ALB", "none")]
    found = timelines.appearance_report_versions(spark.createDataFrame(landed, APPEARANCES), table)
    assert _found(found, "player_name", "version", "home_team_goals", "later_versions") == [
        ("early", None, None, 2), ("first", 1, 1, 1), ("late", 2, 2, 0), ("none", None, None, 0), ("none", None, None, 0), ("other", None, None, 0)]


def test_group_tables_and_coaches(rows, current):
    assert _found(matches.group_standings(current), "team_initials", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points") == [
        ("ALB", 2, 1, 0, 1, 3, 3, 3), ("BOR", 2, 0, 1, 1, 2, 3, 1), ("COR", 2, 1, 1, 0, 1, 0, 4)]
    july = [datetime.datetime(2001, 7, day, 18) for day in (1, 3, 9)]
    assert _found(players.coach_tenures(rows, current)) == [("ALB", "X", july[0], july[0], 1), ("ALB", "X", july[2], july[2], 1), ("ALB", "Y", july[1], july[1], 1)]


def _results(spark, *results):
    rows = [_m(i, "Group A", home, hg, ag, away) for i, (home, hg, ag, away) in enumerate(results)]
    return spark.createDataFrame(rows, MATCH_REPORTS)


def test_circles_of_three(spark):
    current = _results(spark, ("b", 1, 0, "a"), ("c", 0, 2, "a"), ("c", 3, 1, "b"), ("c", 1, 1, "b"), ("d", 1, 0, "a"), ("b", 1, 0, "d"), ("d", 1, 1, "c"))
    # B leads A and D, C leads B, A leads C, D leads A; C and D are level.
    assert _found(graphs.result_cycles(matches.head_to_head(current))) == [("A", "C", "B", 4)]


def test_strengths_balance_expected_and_real_scores(spark):
    results = [("a", 2, 0, "b"), ("b", 1, 1, "c"), ("c", 0, 1, "a"), ("a", 0, 3, "d"), ("d", 1, 0, "b"), ("e", 5, 0, "f")]
    found = {r.team_initials: r for r in strengths.team_strengths(_results(spark, *results)).collect()}
    for team, own in found.items():
        met = [(o if team == h else h, (hg > ag) + (hg == ag) / 2 if team == h else (hg < ag) + (hg == ag) / 2) for h, hg, ag, o in
               ((h.upper(), hg, ag, o.upper()) for h, hg, ag, o in results) if team in (h, o)]
        expected = own.strength / (own.strength + 1) + sum(own.strength / (own.strength + found[o].strength) for o, _ in met)
        assert own.games == len(met) and expected == pytest.approx(0.5 + sum(score for _, score in met), abs=1e-5)
    assert strengths.team_strengths(_results(spark, *results).limit(0)).count() == 0


def test_choice_weights_are_recovered(spark):
    random = np.random.default_rng(1)
    features = random.normal(size=(3000, 6, 2))
    chances = np.exp(features @ [1.5, -0.5])
    chosen = [random.choice(6, p=c / c.sum()) for c in chances]
    table = spark.createDataFrame([(g, bool(chosen[g] == i), *map(float, features[g, i])) for g in range(3000) for i in range(6)], "g int, chosen boolean, x double, y double")
    assert strengths.fit_choice(table, ["g"], "chosen", ["x", "y"]) == pytest.approx([1.5, -0.5], abs=0.12)
    assert strengths.fit_choice(table.limit(0), ["g"], "chosen", ["x", "y"]) == [0.0, 0.0]


def test_title_odds_beat_equal_chances(spark, data_dir):
    from touchline import jobs

    odds = jobs.title_odds(spark, f"{data_dir}/sf0.01").toPandas()
    edition = odds.groupby(["competition_id", "edition_year"])
    assert (edition.win_chance.sum() - 1).abs().max() < 1e-9 and odds.edition_year.min() >= 2018
    champions = odds[odds.champion.eq(True)]
    assert len(champions) and -np.log(champions.win_chance).mean() < np.log(edition.win_chance.transform("size")[champions.index]).mean()


def test_changed_rows_count_copies(spark):
    before = {"t": spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string"), "u": spark.createDataFrame([(1,)], "c int")}
    after = {"t": spark.createDataFrame([(1, None), (2, "y")], "a int, b string"), "u": spark.createDataFrame([(1,), (1,)], "c int")}
    assert _found(changed_rows(before, after), "dataset", "change", "a", "b", "c") == [
        ("t", "added", 2, "y", None), ("t", "removed", 1, None, None), ("t", "removed", 2, "x", None), ("u", "added", None, None, 1)]
