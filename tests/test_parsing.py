"""Text parsing rules on invented rows (teams and values are made up for the tests)."""

import datetime

from pyspark.sql import functions as F

from touchline.operators import editions as ed
from touchline.operators import matches as mt
from touchline.operators import quality as qa
from touchline.sources.schemas import APPEARANCES, EDITIONS, MATCH_REPORTS

T = datetime.datetime(2025, 1, 1)


def _m(mid, win, home="Alba", away="North Dorn"):
    return (mid, 1, 1, 2001, None, "Final", None, None, home, 1, 1, away, win, None, None, None, None, None, None,
            "ALB", "NDO", T)


def test_knockout_decisions(spark):
    rows = [_m(1, "Alba win on penalties (4 - 3) "), _m(2, " North Dorn win on penalties (5-4)"),
            _m(3, "North Dorn win after extra time "), _m(4, "Alba win on penalties"), _m(5, "walkover "),
            _m(6, " "), _m(7, None), _m(8, "Esk win on penalties (10 -  9) ")]
    df = spark.createDataFrame(rows, MATCH_REPORTS)
    got = {r.match_id: tuple(r)[1:] for r in mt.knockout_decisions(df).collect()}
    assert got == {
        1: ("penalties", "Alba", "home", 4, 3),
        2: ("penalties", "North Dorn", "away", 5, 4),
        3: ("extra_time", "North Dorn", "away", None, None),
        4: ("penalties", "Alba", "home", None, None),
        5: ("other", None, None, None, None),
        8: ("penalties", "Esk", None, 10, 9),
    }


def test_attendance_parsed(spark):
    values = ["363.000", "1.045.246", " 12.000 ", "12,000", "", None, "1.2.3", "abc"]
    rows = [(i, 1, 2000 + i, "X", None, None, None, None, None, 8, None, v) for i, v in enumerate(values)]
    got = {r.edition_id: (r.attendance_total, r.parsed)
           for r in ed.attendance_parsed(spark.createDataFrame(rows, EDITIONS)).collect()}
    assert got == {0: (363000, True), 1: (1045246, True), 2: (12000, True), 3: (None, False), 4: (None, False),
                   5: (None, None), 6: (123, True), 7: (None, False)}


def test_appearance_quarantine_reasons(spark):
    def a(mid, lineup, event):
        return (mid, 1, "ALB", None, lineup, 1, "P", None, event, T)

    rows = [a(None, "S", "G1'"), a(1, "X", "G1'"), a(1, "S", "G1'  Y2' "), a(1, "N", "G1"), a(1, "S", "Q12'"),
            a(1, "S", "G1234'"), a(1, "S", None), a(1, "S", ""), a(1, "S", "RSY90' OG5'")]
    df = spark.createDataFrame(rows, APPEARANCES).withColumn("i", F.monotonically_increasing_id())
    reasons = [r.reason for r in qa.validate_appearances(df).orderBy("i").collect()]
    assert reasons == ["no_match_id", "bad_lineup", None, "bad_event", "bad_event", "bad_event", None, None, None]
