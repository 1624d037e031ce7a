"""Declared schemas of the raw tables.

Reading with a declared schema avoids an inference pass over the data and keeps
types stable across files: attendance of an edition is text with dots as
thousands separators and must never be inferred as a number.
"""

from pyspark.sql import types as T

COMPETITIONS = T.StructType([
    T.StructField("competition_id", T.LongType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("confederation", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("edition_interval", T.IntegerType()),
    T.StructField("founded_year", T.IntegerType()),
])

EDITIONS = T.StructType([
    T.StructField("edition_id", T.LongType()),
    T.StructField("competition_id", T.LongType()),
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("runners_up", T.StringType()),
    T.StructField("third", T.StringType()),
    T.StructField("fourth", T.StringType()),
    T.StructField("goals_scored", T.IntegerType()),
    T.StructField("qualified_teams", T.IntegerType()),
    T.StructField("matches_played", T.IntegerType()),
    T.StructField("attendance", T.StringType()),
])

MATCH_REPORTS = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("round_id", T.LongType()),
    T.StructField("competition_id", T.LongType()),
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("kickoff", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("stadium", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("home_team_name", T.StringType()),
    T.StructField("home_team_goals", T.IntegerType()),
    T.StructField("away_team_goals", T.IntegerType()),
    T.StructField("away_team_name", T.StringType()),
    T.StructField("win_conditions", T.StringType()),
    T.StructField("attendance", T.IntegerType()),
    T.StructField("half_time_home_goals", T.IntegerType()),
    T.StructField("half_time_away_goals", T.IntegerType()),
    T.StructField("referee", T.StringType()),
    T.StructField("assistant_1", T.StringType()),
    T.StructField("assistant_2", T.StringType()),
    T.StructField("home_team_initials", T.StringType()),
    T.StructField("away_team_initials", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

APPEARANCES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("round_id", T.LongType()),
    T.StructField("team_initials", T.StringType()),
    T.StructField("coach_name", T.StringType()),
    T.StructField("lineup", T.StringType()),
    T.StructField("shirt_number", T.IntegerType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SQUAD_LISTS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("competition_id", T.LongType()),
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("team_initials", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("shirt_number", T.IntegerType()),
    T.StructField("player_name", T.StringType()),
])

NAME_FIXES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("match_kind", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("replacement", T.StringType()),
    T.StructField("team_initials", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

SCHEMAS = {
    "competitions": COMPETITIONS,
    "editions": EDITIONS,
    "match_reports": MATCH_REPORTS,
    "appearances": APPEARANCES,
    "squad_lists": SQUAD_LISTS,
    "name_fixes": NAME_FIXES,
}

# Columns of a match report that describe the match itself; loaded_at only
# records when a copy arrived.
MATCH_COLUMNS = [f.name for f in MATCH_REPORTS.fields if f.name != "loaded_at"]
