"""Name clusters, rule suggestions and the bracket check on small invented rows (names are made up)."""

import datetime

from pyspark.sql import functions as F

from touchline.functions.rules import NameRepair
from touchline.operators.brackets import knockout_bracket_check
from touchline.operators.names import name_rule_suggestions, player_name_clusters
from touchline.sources.schemas import APPEARANCES, EDITIONS, MATCH_REPORTS, NAME_FIXES

T = datetime.datetime(2025, 1, 1)


def _app(ti, name, n=1):
    return [(1, 1, ti, None, "S", 1, name, None, None, T)] * n


def test_clusters_join_damaged_spacing_and_case_but_not_one_letter_apart(spark):
    rows = (_app("FRG", "MÜLLER", 5) + _app("FRG", "M�LLER", 2) + _app("FRG", "MÜLLER ", 1)
            + _app("URU", "D. FORLAN", 3) + _app("URU", "D.FORLAN", 1)
            + _app("ALB", "NOVAK", 4) + _app("ALB", "NOVAC", 4) + _app("ESK", "MÜLLER", 1))
    df = spark.createDataFrame(rows, APPEARANCES)
    got = {(r.team_initials, r.player_name): (r.cluster, r.cluster_size) for r in player_name_clusters(df).collect()}
    assert got[("FRG", "M�LLER")] == ("MÜLLER", 3)
    assert got[("FRG", "MÜLLER ")] == ("MÜLLER", 3)
    assert got[("URU", "D.FORLAN")] == ("D. FORLAN", 2)
    assert got[("ALB", "NOVAK")] == ("NOVAK", 1) and got[("ALB", "NOVAC")] == ("NOVAC", 1)
    assert got[("ESK", "MÜLLER")] == ("MÜLLER", 1)


def test_names_with_several_damaged_letters_meet_their_clean_spelling(spark):
    rows = (_app("BRA", "JOSÉ ANDRÉ", 5) + _app("BRA", "JOS� ANDR�", 2) + _app("BRA", "JOS? ANDRÉ", 1) + _app("BRA", "JOSA ANDRU", 1)
            + _app("BRA", "JOSI BNDRE", 1) + _app("ARG", "JOSÉ ANDRÉ", 1)
            + _app("URU", "??A", 1) + _app("URU", "ANA", 2) + _app("URU", "EVA", 2) + _app("URU", "", 1) + _app("URU", "?", 1) + _app(None, "�B�CD", 1) + _app(None, "ABECD", 2))
    df = spark.createDataFrame(rows, APPEARANCES)
    got = {(r.team_initials, r.player_name): (r.cluster, r.cluster_size) for r in player_name_clusters(df).collect()}
    clean = ("JOSÉ ANDRÉ", 4)
    # 'JOSA ANDRU' fits 'JOS� ANDR�' too; 'JOSI BNDRE' fits nothing.
    assert [got["BRA", n] for n in ("JOS� ANDR�", "JOS? ANDRÉ", "JOSA ANDRU")] == [clean] * 3
    assert got["BRA", "JOSI BNDRE"][1] == got["ARG", "JOSÉ ANDRÉ"][1] == 1
    assert all(got["URU", n] == (n, 1) for n in ("??A", "ANA", "EVA", "", "?"))
    assert got[None, "�B�CD"] == ("ABECD", 2)


def test_suggestions_cover_only_unrepaired_damage(spark):
    apps = spark.createDataFrame(_app("FRG", "G�TZE", 2) + _app("FRG", "GÖTZE", 9) + _app("FRG", "S�NE", 1)
                                 + _app("FRG", "SANE", 3), APPEARANCES)
    rules = spark.createDataFrame([(1, "player", "exact", "S�NE", "SANE", None, 1)], NAME_FIXES)
    matches = spark.createDataFrame([], MATCH_REPORTS)
    editions = spark.createDataFrame([], EDITIONS)
    out = [tuple(r) for r in name_rule_suggestions(apps, matches, editions, NameRepair(rules)).collect()]
    assert out == [("player", "exact", "G�TZE", "GÖTZE", "FRG", 2)]


def _ko(mid, stage, home, hg, ag, away, win=" "):
    return (mid, 1, 1, 2001, None, stage, None, None, home, hg, ag, away, win, None, None, None, None, None, None,
            home, away, T)


def test_bracket_check_flags_teams_that_did_not_come_through(spark):
    matches = spark.createDataFrame([
        _ko(1, "Semi-finals", "AAA", 2, 0, "BBB"), _ko(2, "Semi-finals", "CCC", 1, 1, "DDD", "DDD win on penalties"),
        _ko(3, "Final", "AAA", 1, 0, "CCC")], MATCH_REPORTS)
    editions = spark.createDataFrame([(1, 1, 2001, "X", "AAA", "DDD", None, None, 1, 1, 1, None)], EDITIONS)
    rows = {(r.match_id, r.team_initials): r for r in knockout_bracket_check(matches, editions).collect()}
    assert rows[(1, "AAA")].came_through is None
    assert rows[(3, "AAA")].came_through is True and rows[(3, "CCC")].came_through is False
    assert rows[(3, "AAA")].podium_agrees is True and rows[(3, "CCC")].podium_agrees is False
    assert rows[(2, "DDD")].won is True and rows[(1, "BBB")].podium_agrees is None
