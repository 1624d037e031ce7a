"""Match-level tables: cleaning, versions, sides and per-match reports.

Two cleaned views of the match feed are used throughout:

* ``distinct_matches`` keeps every distinct version of a match (the batch
  transform's input), and
* ``current_match_reports`` keeps only the latest version per match id.

Both are single hash aggregations keyed on the match, with map-side partial
aggregation, so repeated rows are collapsed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.operators.sequences import month_bucket, rolling_sum
from touchline.operators.sql_parts import (
    CURRENT_MATCHES_CTE, DISTINCT_MATCHES_CTE, MATCH_COLUMN_LIST, MATCH_SIDES_CTE, STAGE_RANK, repair_cte)
from touchline.sources.schemas import MATCH_COLUMNS

# Columns of a match report after the match id, in table order.
_VERSION_COLUMNS = [c for c in MATCH_COLUMNS if c != "match_id"]


def distinct_matches(match_reports: DataFrame) -> DataFrame:
    """Keyed rows, one per distinct combination of all columns but loaded_at."""
    return match_reports.where(F.col("match_id").isNotNull()).select(*MATCH_COLUMNS).distinct()


def current_match_reports(match_reports: DataFrame) -> DataFrame:
    """The latest version of each match: greatest loaded_at, then greatest values.

    The version is chosen by ``max`` over a struct ordered (loaded_at, columns
    in table order); Spark orders NULL fields lowest and strings by code
    point, which is exactly the tie rule.
    """
    version = F.struct(F.col("loaded_at"), *[F.col(c) for c in _VERSION_COLUMNS])
    return (
        match_reports.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(F.max(version).alias("v"))
        .select("match_id", *[F.col(f"v.{c}").alias(c) for c in _VERSION_COLUMNS], F.col("v.loaded_at").alias("loaded_at"))
    )


def match_sides(matches: DataFrame) -> DataFrame:
    """A home row and an away row per match, with stage rank and results.

    One pass over the matches: both sides are emitted by ``inline`` of a
    two-element array, so the input is read once rather than unioned twice.
    """
    home = F.struct(
        F.col("home_team_name").alias("team_name"), F.col("home_team_initials").alias("team_initials"),
        F.col("home_team_goals").alias("team_goals"), F.col("away_team_goals").alias("other_goals"))
    away = F.struct(
        F.col("away_team_name").alias("team_name"), F.col("away_team_initials").alias("team_initials"),
        F.col("away_team_goals").alias("team_goals"), F.col("home_team_goals").alias("other_goals"))
    sides = matches.select(
        F.col("match_id").alias("wc_match_id"), "competition_id", F.col("edition_year").alias("wc_year"),
        F.col("stage").alias("wc_stage"), fb.stage_rank(F.col("stage")).alias("ranking_match"),
        fb.win_token(F.col("win_conditions")).alias("_token"), F.inline(F.array(home, away)))
    rank, team, token = F.col("ranking_match"), F.col("team_name"), F.col("_token")
    return sides.select(
        "wc_match_id", "competition_id", "wc_year", "wc_stage", "ranking_match", "team_name", "team_initials",
        "team_goals",
        fb.match_result(rank, team, F.col("team_goals"), F.col("other_goals"), token).alias("result"),
        fb.tiebreak_result(team, token).alias("result_tiebreak"),
    )


def stage_label_audit(matches: DataFrame) -> DataFrame:
    """Every stage label with its rank and how many matches carry it."""
    return (
        matches.groupBy("stage")
        .agg(F.count(F.lit(1)).alias("matches"), F.countDistinct("match_id").alias("distinct_match_ids"))
        .select("stage", fb.stage_rank(F.col("stage")).alias("ranking_match"), "matches", "distinct_match_ids")
    )


def team_name_pairs(match_reports: DataFrame) -> DataFrame:
    """(team_name, team_initials, matches): rows in which each named pair plays."""
    home = F.struct(F.col("home_team_name").alias("team_name"), F.col("home_team_initials").alias("team_initials"))
    away = F.struct(F.col("away_team_name").alias("team_name"), F.col("away_team_initials").alias("team_initials"))
    same = home.eqNullSafe(away)
    # A pair playing both sides of one row counts that row once.
    pairs = F.when(same, F.array(home)).otherwise(F.array(home, away))
    return (
        match_reports.select(F.inline(pairs))
        .where(F.col("team_name").isNotNull())
        .groupBy("team_name", "team_initials")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def sides_with_goals(matches: DataFrame, *extra: str) -> DataFrame:
    """Home and away rows (team_initials, team_name, goals_for, goals_against)."""
    home = F.struct(
        F.col("home_team_initials").alias("team_initials"), F.col("home_team_name").alias("team_name"),
        F.col("home_team_goals").alias("goals_for"), F.col("away_team_goals").alias("goals_against"),
        F.lit("home").alias("side"))
    away = F.struct(
        F.col("away_team_initials").alias("team_initials"), F.col("away_team_name").alias("team_name"),
        F.col("away_team_goals").alias("goals_for"), F.col("home_team_goals").alias("goals_against"),
        F.lit("away").alias("side"))
    return matches.select("match_id", *extra, F.inline(F.array(home, away)))


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def group_standings(current: DataFrame) -> DataFrame:
    """Group tables per edition and group label."""
    stage = F.col("stage")
    played = current.where(
        (stage.startswith("Group") | (stage == "First round"))
        & F.col("home_team_goals").isNotNull() & F.col("away_team_goals").isNotNull())
    sides = sides_with_goals(played, "competition_id", "edition_year", "stage")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return (
        sides.groupBy("competition_id", "edition_year", "stage", "team_initials")
        .agg(F.count(F.lit(1)).alias("played"), _count_if(gf > ga).alias("won"), _count_if(gf == ga).alias("drawn"),
             _count_if(gf < ga).alias("lost"), F.sum(gf).cast("long").alias("goals_for"),
             F.sum(ga).cast("long").alias("goals_against"))
        .withColumn("points", 3 * F.col("won") + F.col("drawn"))
    )


def head_to_head(current: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that have met."""
    hi, ai = F.col("home_team_initials"), F.col("away_team_initials")
    hg, ag = F.col("home_team_goals"), F.col("away_team_goals")
    met = current.where(hg.isNotNull() & ag.isNotNull() & hi.isNotNull() & ai.isNotNull() & (hi != ai))
    home_first = hi < ai
    pairs = met.select(
        F.least(hi, ai).alias("team_a"), F.greatest(hi, ai).alias("team_b"),
        F.when(home_first, hg).otherwise(ag).alias("a_goals"), F.when(home_first, ag).otherwise(hg).alias("b_goals"))
    a, b = F.col("a_goals"), F.col("b_goals")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"), _count_if(a > b).alias("a_wins"), _count_if(a < b).alias("b_wins"),
        _count_if(a == b).alias("draws"), F.sum(a).cast("long").alias("a_goals"), F.sum(b).cast("long").alias("b_goals"))


def team_all_time_records(current: DataFrame) -> DataFrame:
    """Each team's record over every competition and edition."""
    sides = sides_with_goals(current, "competition_id", "edition_year").where(F.col("team_initials").isNotNull())
    gf, ga = F.col("goals_for"), F.col("goals_against")
    both = gf.isNotNull() & ga.isNotNull()
    return sides.groupBy("team_initials").agg(
        F.countDistinct(F.struct("competition_id", "edition_year")).alias("editions"),
        F.count(F.lit(1)).alias("matches"), _count_if(both & (gf > ga)).alias("wins"),
        _count_if(both & (gf == ga)).alias("draws"), _count_if(both & (gf < ga)).alias("losses"),
        F.sum(gf).cast("long").alias("goals_for"), F.sum(ga).cast("long").alias("goals_against"))


def comeback_wins(current: DataFrame) -> DataFrame:
    """Matches won by the side that trailed at half-time."""
    hh, ha = F.col("half_time_home_goals"), F.col("half_time_away_goals")
    fh, fa = F.col("home_team_goals"), F.col("away_team_goals")
    home_back = (hh < ha) & (fh > fa)
    away_back = (ha < hh) & (fa > fh)
    return (
        current.where(hh.isNotNull() & ha.isNotNull() & fh.isNotNull() & fa.isNotNull() & (home_back | away_back))
        .select("match_id", "competition_id", "edition_year",
                F.when(home_back, F.col("home_team_initials")).otherwise(F.col("away_team_initials")).alias("winner_initials"),
                "half_time_home_goals", "half_time_away_goals", "home_team_goals", "away_team_goals",
                F.abs(hh - ha).alias("deficit"))
    )


def scoreline_frequencies(current: DataFrame) -> DataFrame:
    """How often each final score occurs per competition, higher score first."""
    hg, ag = F.col("home_team_goals"), F.col("away_team_goals")
    counts = (
        current.where(hg.isNotNull() & ag.isNotNull())
        .groupBy("competition_id", F.greatest(hg, ag).alias("high"), F.least(hg, ag).alias("low"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    total = F.sum("matches").over(Window.partitionBy("competition_id"))
    return counts.withColumn("share", F.col("matches") / total)


def stadium_attendance(current: DataFrame) -> DataFrame:
    """Crowds per venue (stadium, city as given)."""
    att = F.col("attendance")
    return (
        current.where(F.col("stadium").isNotNull())
        .groupBy("stadium", "city")
        .agg(F.count(F.lit(1)).alias("matches"), F.count(att).alias("attended_matches"),
             F.sum(att).cast("long").alias("total_attendance"), F.max(att).alias("max_attendance"),
             F.min("edition_year").alias("first_year"), F.max("edition_year").alias("last_year"))
        .withColumn("avg_attendance", F.col("total_attendance") / F.col("attended_matches"))
        .select("stadium", "city", "matches", "attended_matches", "total_attendance", "avg_attendance",
                "max_attendance", "first_year", "last_year")
    )


def match_goals(df: DataFrame):
    """Goals of a match, NULL goal values counting 0."""
    return F.coalesce(F.col("home_team_goals"), F.lit(0)) + F.coalesce(F.col("away_team_goals"), F.lit(0))


def goals_rollup(current: DataFrame) -> DataFrame:
    """Goals and matches by competition, edition and stage, with subtotals."""
    rolled = current.rollup("competition_id", "edition_year", "stage").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(match_goals(current)).cast("long").alias("goals"),
        F.grouping_id().alias("_gid"))
    gid = F.col("_gid")
    level = F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)
    return rolled.select("competition_id", "edition_year", "stage", level.cast("int").alias("level"), "matches",
                         F.coalesce(F.col("goals"), F.lit(0).cast("long")).alias("goals"))


_PENALTIES = " win on penalties"
_EXTRA_TIME = " win after extra time"


def knockout_decisions(current: DataFrame) -> DataFrame:
    """How each level match was decided, read from the win-conditions text."""
    text = F.col("win_conditions")
    on_pens = text.contains(_PENALTIES)
    after_et = ~on_pens & text.contains(_EXTRA_TIME)
    decision = F.when(on_pens, F.lit("penalties")).when(after_et, F.lit("extra_time")).otherwise(F.lit("other"))
    winner = (F.when(on_pens, F.trim(F.substring_index(text, _PENALTIES, 1)))
              .when(after_et, F.trim(F.substring_index(text, _EXTRA_TIME, 1))))
    # The shoot-out score '(a - b)' after the phrase, blanks around '-' optional.
    after = F.try_element_at(F.split(text, _PENALTIES, 2), F.lit(2))
    kicks = r"^[^(]*\(([0-9]+) *- *([0-9]+)\)"
    wk = F.regexp_extract(after, kicks, 1)
    lk = F.regexp_extract(after, kicks, 2)
    return (
        current.where(F.length(F.trim(text)) > 0)
        .select("match_id", decision.alias("decision"), winner.alias("winner_name"), "home_team_name",
                "away_team_name", F.when(on_pens & (wk != ""), wk.try_cast("int")).alias("winner_kicks"),
                F.when(on_pens & (lk != ""), lk.try_cast("int")).alias("loser_kicks"))
        .select("match_id", "decision", "winner_name",
                F.when(F.col("winner_name") == F.col("home_team_name"), F.lit("home"))
                .when(F.col("winner_name") == F.col("away_team_name"), F.lit("away")).alias("winner_side"),
                "winner_kicks", "loser_kicks")
    )


def landing_lag(current: DataFrame) -> DataFrame:
    """How long after kick-off each current report landed."""
    kickoff_at = fb.kickoff_timestamp(F.col("kickoff"))
    micros = F.timestamp_diff("MICROSECOND", F.col("kickoff_at"), F.col("loaded_at"))
    return (
        current.select("match_id", kickoff_at.alias("kickoff_at"), "loaded_at")
        .withColumn("lag_minutes", F.floor(micros / F.lit(60_000_000)).cast("long"))
        .withColumn("late", F.col("lag_minutes") > 1440)
    )


def host_advantage(current: DataFrame, editions: DataFrame) -> DataFrame:
    """Win rates of host sides against all other sides, per competition."""
    hosts = editions.select(
        "competition_id", "edition_year",
        F.transform(F.split(F.col("country"), "/", -1), lambda part: F.trim(part)).alias("_hosts"))
    played = current.where(F.col("home_team_goals").isNotNull() & F.col("away_team_goals").isNotNull())
    joined = played.join(hosts, ["competition_id", "edition_year"], "inner")
    sides = sides_with_goals(joined, "competition_id", "_hosts")
    is_host = F.coalesce(F.array_contains(F.col("_hosts"), F.col("team_name")), F.lit(False))
    won = F.col("goals_for") > F.col("goals_against")
    out = sides.groupBy("competition_id").agg(
        _count_if(is_host).alias("host_matches"), _count_if(is_host & won).alias("host_wins"),
        _count_if(~is_host).alias("other_matches"), _count_if(~is_host & won).alias("other_wins"))
    rate = lambda w, m: F.when(F.col(m) > 0, F.col(w) / F.col(m))
    return out.select("competition_id", "host_matches", "host_wins", rate("host_wins", "host_matches").alias("host_win_rate"),
                      "other_matches", "other_wins", rate("other_wins", "other_matches").alias("other_win_rate"))


def team_rolling_form(current: DataFrame) -> DataFrame:
    """Points from each team's last five matches, this one included.

    The window runs per team and kick-off month, with the four sides before
    each month carried in, so a team playing a large share of all matches is
    spread over many tasks.
    """
    timed = current.where(F.col("home_team_goals").isNotNull() & F.col("away_team_goals").isNotNull()).withColumn(
        "kickoff_at", fb.kickoff_timestamp(F.col("kickoff"))).where(F.col("kickoff_at").isNotNull())
    sides = sides_with_goals(timed, "kickoff_at")
    points = F.when(F.col("goals_for") > F.col("goals_against"), 3).when(
        F.col("goals_for") == F.col("goals_against"), 1).otherwise(0)
    rows = sides.select("match_id", "team_initials", "kickoff_at", points.alias("points"),
                        month_bucket(F.col("kickoff_at")).alias("_bucket"))
    rolled = rolling_sum(rows, "team_initials", "_bucket", ["kickoff_at", "match_id"], "points", 5,
                         "form_points", "form_matches")
    return rolled.select("match_id", "team_initials", "kickoff_at", "points",
                         F.col("form_points").cast("long").alias("form_points"),
                         F.col("form_matches").cast("int").alias("form_matches"))


# --- result SQL ------------------------------------------------------------------

DISTINCT_MATCHES_SQL = f"WITH {DISTINCT_MATCHES_CTE}\nSELECT * FROM distinct_matches"

CURRENT_MATCH_REPORTS_SQL = f"WITH {CURRENT_MATCHES_CTE}\nSELECT * FROM current_matches"

MATCH_SIDES_SQL = f"WITH {DISTINCT_MATCHES_CTE}, {MATCH_SIDES_CTE}\nSELECT * FROM match_sides"

STAGE_LABEL_AUDIT_SQL = f"""WITH {DISTINCT_MATCHES_CTE}
SELECT stage, {STAGE_RANK} AS ranking_match, count(*) AS matches, count(DISTINCT match_id) AS distinct_match_ids
FROM distinct_matches GROUP BY stage"""

REPAIRED_TEAM_NAMES_SQL = """WITH pairs AS (
  SELECT home_team_name AS team_name, home_team_initials AS team_initials FROM match_reports
  UNION ALL
  SELECT away_team_name, away_team_initials FROM match_reports
  WHERE NOT (away_team_name IS NOT DISTINCT FROM home_team_name
             AND away_team_initials IS NOT DISTINCT FROM home_team_initials)
),
counted AS (
  SELECT team_name, team_initials, count(*) AS matches FROM pairs WHERE team_name IS NOT NULL
  GROUP BY team_name, team_initials
), """ + repair_cte("fixed", "counted", "team", "team_name", "team_initials", "{v}") + """
SELECT c.team_name, c.team_initials, f.repaired AS repaired_name, c.matches
FROM counted c JOIN fixed f ON f.team_name = c.team_name AND f.team_initials IS NOT DISTINCT FROM c.team_initials"""

_SIDES_OF_CURRENT = f"""{CURRENT_MATCHES_CTE},
sides AS (
  SELECT match_id, competition_id, edition_year, stage, kickoff, home_team_initials AS team_initials,
    home_team_name AS team_name, home_team_goals AS goals_for, away_team_goals AS goals_against
  FROM current_matches
  UNION ALL
  SELECT match_id, competition_id, edition_year, stage, kickoff, away_team_initials, away_team_name,
    away_team_goals, home_team_goals
  FROM current_matches
)"""

GROUP_STANDINGS_SQL = f"""WITH {_SIDES_OF_CURRENT}
SELECT competition_id, edition_year, stage, team_initials, count(*) AS played,
  count(*) FILTER (WHERE goals_for > goals_against) AS won,
  count(*) FILTER (WHERE goals_for = goals_against) AS drawn,
  count(*) FILTER (WHERE goals_for < goals_against) AS lost,
  CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
  3 * count(*) FILTER (WHERE goals_for > goals_against) + count(*) FILTER (WHERE goals_for = goals_against) AS points
FROM sides
WHERE (starts_with(stage, 'Group') OR stage = 'First round') AND goals_for IS NOT NULL AND goals_against IS NOT NULL
GROUP BY competition_id, edition_year, stage, team_initials"""

HEAD_TO_HEAD_SQL = f"""WITH {CURRENT_MATCHES_CTE},
met AS (
  SELECT least(home_team_initials, away_team_initials) AS team_a,
    greatest(home_team_initials, away_team_initials) AS team_b,
    CASE WHEN home_team_initials < away_team_initials THEN home_team_goals ELSE away_team_goals END AS ag,
    CASE WHEN home_team_initials < away_team_initials THEN away_team_goals ELSE home_team_goals END AS bg
  FROM current_matches
  WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL AND home_team_initials IS NOT NULL
    AND away_team_initials IS NOT NULL AND home_team_initials <> away_team_initials
)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ag > bg) AS a_wins,
  count(*) FILTER (WHERE ag < bg) AS b_wins, count(*) FILTER (WHERE ag = bg) AS draws,
  CAST(sum(ag) AS BIGINT) AS a_goals, CAST(sum(bg) AS BIGINT) AS b_goals
FROM met GROUP BY team_a, team_b"""

TEAM_ALL_TIME_RECORDS_SQL = f"""WITH {_SIDES_OF_CURRENT}
SELECT team_initials, count(DISTINCT (competition_id, edition_year)) AS editions, count(*) AS matches,
  count(*) FILTER (WHERE goals_for > goals_against) AS wins,
  count(*) FILTER (WHERE goals_for = goals_against) AS draws,
  count(*) FILTER (WHERE goals_for < goals_against) AS losses,
  CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
FROM sides WHERE team_initials IS NOT NULL GROUP BY team_initials"""

COMEBACK_WINS_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT match_id, competition_id, edition_year,
  CASE WHEN half_time_home_goals < half_time_away_goals THEN home_team_initials ELSE away_team_initials END
    AS winner_initials,
  half_time_home_goals, half_time_away_goals, home_team_goals, away_team_goals,
  abs(half_time_home_goals - half_time_away_goals) AS deficit
FROM current_matches
WHERE (half_time_home_goals < half_time_away_goals AND home_team_goals > away_team_goals)
   OR (half_time_away_goals < half_time_home_goals AND away_team_goals > home_team_goals)"""

SCORELINE_FREQUENCIES_SQL = f"""WITH {CURRENT_MATCHES_CTE},
counts AS (
  SELECT competition_id, greatest(home_team_goals, away_team_goals) AS high,
    least(home_team_goals, away_team_goals) AS low, count(*) AS matches
  FROM current_matches WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
  GROUP BY ALL
)
SELECT *, matches / sum(matches) OVER (PARTITION BY competition_id) AS share FROM counts"""

STADIUM_ATTENDANCE_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT stadium, city, count(*) AS matches, count(attendance) AS attended_matches,
  CAST(sum(attendance) AS BIGINT) AS total_attendance, sum(attendance) / count(attendance) AS avg_attendance,
  max(attendance) AS max_attendance, min(edition_year) AS first_year, max(edition_year) AS last_year
FROM current_matches WHERE stadium IS NOT NULL GROUP BY stadium, city"""

GOALS_ROLLUP_SQL = f"""WITH {CURRENT_MATCHES_CTE}
SELECT competition_id, edition_year, stage,
  CAST(3 - grouping(competition_id) - grouping(edition_year) - grouping(stage) AS INTEGER) AS level,
  count(*) AS matches,
  CAST(coalesce(sum(coalesce(home_team_goals, 0) + coalesce(away_team_goals, 0)), 0) AS BIGINT) AS goals
FROM current_matches GROUP BY ROLLUP (competition_id, edition_year, stage)"""

KNOCKOUT_DECISIONS_SQL = f"""WITH {CURRENT_MATCHES_CTE},
d AS (
  SELECT match_id, home_team_name, away_team_name, win_conditions AS t,
    CASE WHEN contains(win_conditions, ' win on penalties') THEN 'penalties'
         WHEN contains(win_conditions, ' win after extra time') THEN 'extra_time' ELSE 'other' END AS decision
  FROM current_matches WHERE length(trim(win_conditions)) > 0
),
w AS (
  SELECT *,
    CASE decision WHEN 'penalties' THEN trim(t[1:strpos(t, ' win on penalties') - 1])
                  WHEN 'extra_time' THEN trim(t[1:strpos(t, ' win after extra time') - 1]) END AS winner_name,
    CASE WHEN decision = 'penalties'
         THEN regexp_extract(t[strpos(t, ' win on penalties') + 17:], '^[^(]*\\(([0-9]+) *- *([0-9]+)\\)', 1) END AS wk,
    CASE WHEN decision = 'penalties'
         THEN regexp_extract(t[strpos(t, ' win on penalties') + 17:], '^[^(]*\\(([0-9]+) *- *([0-9]+)\\)', 2) END AS lk
  FROM d
)
SELECT match_id, decision, winner_name,
  CASE WHEN winner_name = home_team_name THEN 'home' WHEN winner_name = away_team_name THEN 'away' END AS winner_side,
  TRY_CAST(nullif(wk, '') AS INTEGER) AS winner_kicks, TRY_CAST(nullif(lk, '') AS INTEGER) AS loser_kicks
FROM w"""

KICKOFF_AT_SQL = """CASE WHEN regexp_full_match(trim(kickoff),
    '[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} - [0-9]{1,2}:[0-9]{2}')
  THEN try_strptime(trim(kickoff), '%d %b %Y - %H:%M') END"""

LANDING_LAG_SQL = f"""WITH {CURRENT_MATCHES_CTE},
k AS (SELECT match_id, CAST({KICKOFF_AT_SQL} AS TIMESTAMP) AS kickoff_at, loaded_at FROM current_matches)
SELECT match_id, kickoff_at, loaded_at,
  CAST(floor(date_diff('microsecond', kickoff_at, loaded_at) / 60000000) AS BIGINT) AS lag_minutes,
  floor(date_diff('microsecond', kickoff_at, loaded_at) / 60000000) > 1440 AS late
FROM k"""

HOST_ADVANTAGE_SQL = f"""WITH {_SIDES_OF_CURRENT},
hosted AS (
  SELECT s.competition_id, s.goals_for > s.goals_against AS won,
    coalesce(list_contains(list_transform(string_split(e.country, '/'), lambda x: trim(x)), s.team_name), false) AS is_host
  FROM sides s JOIN editions e ON e.competition_id = s.competition_id AND e.edition_year = s.edition_year
  WHERE s.goals_for IS NOT NULL AND s.goals_against IS NOT NULL
)
SELECT competition_id, count(*) FILTER (WHERE is_host) AS host_matches,
  count(*) FILTER (WHERE is_host AND won) AS host_wins,
  CASE WHEN count(*) FILTER (WHERE is_host) > 0
       THEN count(*) FILTER (WHERE is_host AND won) / count(*) FILTER (WHERE is_host) END AS host_win_rate,
  count(*) FILTER (WHERE NOT is_host) AS other_matches,
  count(*) FILTER (WHERE NOT is_host AND won) AS other_wins,
  CASE WHEN count(*) FILTER (WHERE NOT is_host) > 0
       THEN count(*) FILTER (WHERE NOT is_host AND won) / count(*) FILTER (WHERE NOT is_host) END AS other_win_rate
FROM hosted GROUP BY competition_id"""

TEAM_ROLLING_FORM_SQL = f"""WITH {_SIDES_OF_CURRENT},
timed AS (
  SELECT match_id, team_initials, CAST({KICKOFF_AT_SQL} AS TIMESTAMP) AS kickoff_at,
    CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
  FROM sides WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL
)
SELECT match_id, team_initials, kickoff_at, points,
  CAST(sum(points) OVER w AS BIGINT) AS form_points, CAST(count(*) OVER w AS INTEGER) AS form_matches
FROM timed WHERE kickoff_at IS NOT NULL
WINDOW w AS (PARTITION BY team_initials ORDER BY kickoff_at, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""
