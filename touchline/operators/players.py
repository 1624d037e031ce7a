"""Player and coach tables under repaired names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.functions.rules import NameRepair
from touchline.operators.events import dense_rank_desc, keyed_appearances, may_hold
from touchline.operators.matches import KICKOFF_AT_SQL
from touchline.operators.sequences import month_bucket, runs
from touchline.operators.sql_parts import CURRENT_MATCHES_CTE, repair_cte


def repaired_player_names(appearances: DataFrame, repair: NameRepair) -> DataFrame:
    """Every distinct (player_name, team_initials) pair with its repaired name."""
    pairs = appearances.select("player_name", "team_initials").distinct()
    return repair.player_rules.apply(pairs, "player_name", "team_initials", "repaired_name")


def repaired_team_names(pairs: DataFrame, repair: NameRepair) -> DataFrame:
    """Team name pairs (with their match counts) and their repaired names."""
    return repair.team_rules.apply(pairs, "team_name", "team_initials", "repaired_name").select(
        "team_name", "team_initials", "repaired_name", "matches")


def most_capped_players(appearances: DataFrame, repair: NameRepair) -> DataFrame:
    """Matches actually played (started or came on) per team and repaired player.

    Names are repaired first, so that each player is listed once per match and nothing distinct is left to count.
    """
    rows = keyed_appearances(appearances)
    played = (F.col("lineup") == "S") | F.coalesce(may_hold(F.col("event"), "IH"), F.lit(False))
    started = F.when(F.col("lineup") == "S", 1).otherwise(0).alias("_started")
    named = repair.player_rules.apply(rows.where(played).select("team_initials", "player_name", "match_id", started), "player_name", "team_initials", "player_name")
    per_match = named.groupBy("team_initials", "player_name", "match_id").agg(F.max("_started").alias("_started"))
    caps = per_match.groupBy("team_initials", "player_name").agg(F.count(F.lit(1)).alias("caps"), F.sum("_started").alias("starts"))
    return dense_rank_desc(caps, "caps", "ranking").select("team_initials", "player_name", "caps", "starts", "ranking")


def player_career_span(appearances: DataFrame, current: DataFrame, repair: NameRepair) -> DataFrame:
    """First and last year, editions and matches of each player for a team.

    The players of a match travel as one row, which meets the match where it is; a match has a few dozen.
    """
    rows = keyed_appearances(appearances).select("team_initials", "player_name", "match_id")
    squads = repair.player_rules.apply(rows, "player_name", "team_initials", "player_name") \
        .groupBy("match_id").agg(F.collect_set(F.struct("team_initials", "player_name")).alias("_players"))
    dated = squads.join(current.select("match_id", "competition_id", "edition_year"), "match_id").select("competition_id", "edition_year", F.inline("_players"))
    per_edition = dated.groupBy("team_initials", "player_name", "competition_id", "edition_year").agg(F.count(F.lit(1)).alias("matches"))
    out = per_edition.groupBy("team_initials", "player_name").agg(
        F.min("edition_year").alias("first_year"), F.max("edition_year").alias("last_year"),
        F.count(F.lit(1)).alias("editions"), F.sum("matches").alias("matches"))
    return out.withColumn("span_years", F.col("last_year") - F.col("first_year"))


def coach_sides(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct (match, team, coach) tied to the current report of the match.

    Adds the side's goals for and against, the edition year and the kick-off text.
    """
    coaches = (keyed_appearances(appearances).where(F.col("coach_name").isNotNull())
               .select("match_id", "team_initials", "coach_name").distinct())
    m = current.select("match_id", "edition_year", "kickoff", "home_team_initials", "away_team_initials",
                       "home_team_goals", "away_team_goals")
    tied = coaches.join(m, "match_id", "inner")
    is_home = F.col("team_initials") == F.col("home_team_initials")
    is_away = F.col("team_initials") == F.col("away_team_initials")
    return tied.where(is_home | is_away).select(
        "match_id", "team_initials", "coach_name", "edition_year", "kickoff",
        F.when(is_home, F.col("home_team_goals")).otherwise(F.col("away_team_goals")).alias("goals_for"),
        F.when(is_home, F.col("away_team_goals")).otherwise(F.col("home_team_goals")).alias("goals_against"))


def coach_records(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Each coach's results with each team."""
    sides = coach_sides(appearances, current)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    both = gf.isNotNull() & ga.isNotNull()
    count_if = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("long")
    return sides.groupBy("coach_name", "team_initials").agg(
        F.count(F.lit(1)).alias("matches"), count_if(both & (gf > ga)).alias("wins"),
        count_if(both & (gf == ga)).alias("draws"), count_if(both & (gf < ga)).alias("losses"),
        F.min("edition_year").alias("first_year"), F.max("edition_year").alias("last_year"))


def coach_tenures(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Spells of a coach in charge of a team: runs of consecutive matches.

    Runs are numbered along each team's order by kick-off month buckets (see
    ``sequences.runs``), so no task holds all matches of one team.
    """
    sides = coach_sides(appearances, current).withColumn("kickoff_at", fb.kickoff_timestamp(F.col("kickoff"))).where(
        F.col("kickoff_at").isNotNull())
    rows = sides.select("team_initials", "coach_name", "kickoff_at", "match_id",
                        month_bucket(F.col("kickoff_at")).alias("_bucket"))
    numbered = runs(rows, "team_initials", "_bucket", ["kickoff_at", "match_id", "coach_name"], "coach_name", "_run")
    return (numbered.groupBy("team_initials", "_run")
            .agg(F.first("coach_name").alias("coach_name"), F.min("kickoff_at").alias("first_kickoff"),
                 F.max("kickoff_at").alias("last_kickoff"), F.count(F.lit(1)).alias("matches"))
            .select("team_initials", "coach_name", "first_kickoff", "last_kickoff", "matches"))


# --- result SQL ------------------------------------------------------------------

_PLAYER_FIX_CTE = repair_cte("player_fix", "appearances", "player", "player_name", "team_initials",
                             "replace({v}, '?', 'C')")

REPAIRED_PLAYER_NAMES_SQL = f"""WITH {_PLAYER_FIX_CTE}
SELECT player_name, team_initials, repaired AS repaired_name FROM player_fix"""

MOST_CAPPED_PLAYERS_SQL = f"""WITH {_PLAYER_FIX_CTE},
played AS (
  SELECT a.team_initials, f.repaired AS player_name, a.match_id, a.lineup = 'S' AS started
  FROM appearances a
  JOIN player_fix f ON f.player_name = a.player_name AND f.team_initials = a.team_initials
  WHERE a.match_id IS NOT NULL
    AND (a.lineup = 'S' OR coalesce(list_bool_or(list_transform(string_split(a.event, ' '), lambda t: starts_with(t, 'IH'))), false))
),
caps AS (
  SELECT team_initials, player_name, count(DISTINCT match_id) AS caps,
    count(DISTINCT match_id) FILTER (WHERE started) AS starts
  FROM played GROUP BY team_initials, player_name
)
SELECT *, CAST(dense_rank() OVER (ORDER BY caps DESC) AS INTEGER) AS ranking FROM caps"""

PLAYER_CAREER_SPAN_SQL = f"""WITH {_PLAYER_FIX_CTE}, {CURRENT_MATCHES_CTE},
dated AS (
  SELECT a.team_initials, f.repaired AS player_name, a.match_id, c.competition_id, c.edition_year
  FROM appearances a
  JOIN current_matches c ON c.match_id = a.match_id
  JOIN player_fix f ON f.player_name = a.player_name AND f.team_initials = a.team_initials
)
SELECT team_initials, player_name, min(edition_year) AS first_year, max(edition_year) AS last_year,
  count(DISTINCT (competition_id, edition_year)) AS editions, count(DISTINCT match_id) AS matches,
  max(edition_year) - min(edition_year) AS span_years
FROM dated GROUP BY team_initials, player_name"""

_COACH_SIDES_CTE = f"""{CURRENT_MATCHES_CTE},
coach_sides AS (
  SELECT k.match_id, k.team_initials, k.coach_name, c.edition_year, c.kickoff,
    CASE WHEN k.team_initials = c.home_team_initials THEN c.home_team_goals ELSE c.away_team_goals END AS gf,
    CASE WHEN k.team_initials = c.home_team_initials THEN c.away_team_goals ELSE c.home_team_goals END AS ga
  FROM (SELECT DISTINCT match_id, team_initials, coach_name FROM appearances
        WHERE match_id IS NOT NULL AND coach_name IS NOT NULL) k
  JOIN current_matches c ON c.match_id = k.match_id
    AND (k.team_initials = c.home_team_initials OR k.team_initials = c.away_team_initials)
)"""

COACH_RECORDS_SQL = f"""WITH {_COACH_SIDES_CTE}
SELECT coach_name, team_initials, count(*) AS matches, count(*) FILTER (WHERE gf > ga) AS wins,
  count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
  min(edition_year) AS first_year, max(edition_year) AS last_year
FROM coach_sides GROUP BY coach_name, team_initials"""

COACH_TENURES_SQL = f"""WITH {_COACH_SIDES_CTE},
timed AS (
  SELECT team_initials, coach_name, match_id, CAST({KICKOFF_AT_SQL} AS TIMESTAMP) AS kickoff_at FROM coach_sides
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY team_initials ORDER BY kickoff_at, match_id, coach_name)
    - row_number() OVER (PARTITION BY team_initials, coach_name ORDER BY kickoff_at, match_id, coach_name) AS island
  FROM timed WHERE kickoff_at IS NOT NULL
)
SELECT team_initials, coach_name, min(kickoff_at) AS first_kickoff, max(kickoff_at) AS last_kickoff,
  count(*) AS matches
FROM islands GROUP BY team_initials, coach_name, island"""
