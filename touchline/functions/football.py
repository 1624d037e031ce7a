"""Football rules as Column expressions.

All functions return built-in Spark expressions, so they run inside
whole-stage code generation. Comparisons are case-sensitive and keep blanks:
labels in the raw files are compared exactly as received.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stage labels and their rank, tried in this order (first match wins):
# rank 1 starts with 'Preliminary', 2 starts with 'Group', 3 is 'First round',
# 4 'Round of 16', 5 'Quarter-finals', 6 'Semi-finals', 7 starts with
# 'Match for third' or 'Play-off for thir' or is 'Third place', 8 'Final'.
STAGE_RULES = [
    ("prefix", "Preliminary", 1),
    ("prefix", "Group", 2),
    ("exact", "First round", 3),
    ("exact", "Round of 16", 4),
    ("exact", "Quarter-finals", 5),
    ("exact", "Semi-finals", 6),
    ("prefix", "Match for third", 7),
    ("prefix", "Play-off for thir", 7),
    ("exact", "Third place", 7),
    ("exact", "Final", 8),
]

# The stage a team reached, from its highest stage rank; ranks 6-8 are
# resolved against the edition's podium.
STAGE_REACHED = {1: "Group Stage", 2: "Group Stage", 3: "Group Stage", 4: "Round of 16", 5: "Quarter Finals"}
PODIUM_LABELS = [("winner", "Champion"), ("runners_up", "Runner Up"), ("third", "Third Place"), ("fourth", "Fourth Place")]


def stage_rank(stage: Column) -> Column:
    """Rank 1-8 of a stage label; NULL for any other label."""
    expr = None
    for kind, label, rank in STAGE_RULES:
        cond = stage.startswith(F.lit(label)) if kind == "prefix" else stage == F.lit(label)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.cast("int")


def win_token(win_conditions: Column) -> Column:
    """The win-conditions text up to its first blank ('' after a leading blank)."""
    return F.substring_index(win_conditions, " ", 1)


def result_by_goals(goals: Column, other: Column) -> Column:
    """'W', 'D' or 'L' by goals; a NULL goal value gives 'L'."""
    return F.when(goals > other, F.lit("W")).when(goals == other, F.lit("D")).otherwise(F.lit("L"))


def match_result(rank: Column, team: Column, goals: Column, other: Column, token: Column) -> Column:
    """Result of one side.

    Group matches (rank 2 or 3), and matches whose win conditions name no one
    (token ''), are decided by goals. A NULL token outside the group stage
    gives 'L'. Otherwise the side named by the token wins, so a multi-word
    winner never matches and both sides lose.
    """
    return (
        F.when(rank.isin(2, 3), result_by_goals(goals, other))
        .when(token == F.lit(""), result_by_goals(goals, other))
        .when(token.isNull(), F.lit("L"))
        .when(team == token, F.lit("W"))
        .otherwise(F.lit("L"))
    )


def tiebreak_result(team: Column, token: Column) -> Column:
    """'W' or 'L' when the win conditions name someone, else NULL."""
    return F.when(F.length(token) > 0, F.when(team == token, F.lit("W")).otherwise(F.lit("L")))


def final_stage(best_rank: Column, team: Column, podium: dict[str, Column]) -> Column:
    """The stage a team reached in an edition."""
    placed = None
    for column, label in PODIUM_LABELS:
        cond = podium[column] == team
        placed = F.when(cond, F.lit(label)) if placed is None else placed.when(cond, F.lit(label))
    return (
        F.when(best_rank.isin(1, 2, 3), F.lit("Group Stage"))
        .when(best_rank == 4, F.lit("Round of 16"))
        .when(best_rank == 5, F.lit("Quarter Finals"))
        .when(best_rank.isin(6, 7, 8), placed)
    )


def label(country: Column, year: Column) -> Column:
    """'<country> <year>'; NULL when either part is NULL."""
    return F.concat(country, F.lit(" "), year.cast("string"))


def event_tokens(event: Column) -> Column:
    """Split an event string at every single blank, keeping empty tokens."""
    return F.split(event, " ", -1)


def is_goal(token: Column) -> Column:
    """A goal token starts with 'G' (goal) or 'P' (penalty goal)."""
    return token.startswith("G") | token.startswith("P")


def is_penalty_goal(token: Column) -> Column:
    return token.startswith("P")


def token_minute(token: Column) -> Column:
    """The whole number formed by the digits after the code letters."""
    digits = F.regexp_extract(token, r"^[A-Z]+([0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.try_cast("int") if hasattr(digits, "try_cast") else digits.cast("int"))


# English three-letter month names in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_KICKOFF = r"^([0-9]{1,2}) (" + "|".join(MONTHS) + r") ([0-9]{4}) - ([0-9]{1,2}):([0-9]{2})\z"


def kickoff_timestamp(kickoff: Column) -> Column:
    """Parse kick-off text such as '13 Jul 1998 - 21:00 ' to a timestamp without time zone.

    Day, English three-letter month with a capital first letter, year, ' - ',
    24-hour time; surrounding blanks are ignored. Anything else, including an
    impossible date or time, gives NULL. The value is built from its parts,
    so it does not depend on the session time zone.
    """
    text = F.trim(kickoff)
    part = lambda i: F.regexp_extract(text, _KICKOFF, i)
    month = None
    for number, name in enumerate(MONTHS, start=1):
        cond = part(2) == F.lit(name)
        month = F.when(cond, F.lit(number)) if month is None else month.when(cond, F.lit(number))
    stamp = F.try_make_timestamp_ntz(
        part(3).cast("int"), month, part(1).cast("int"), part(4).cast("int"), part(5).cast("int"),
        F.lit(0).cast("decimal(16,6)"))
    return F.when(text.rlike(_KICKOFF), stamp)
