"""What happened when: scores by minute, minutes on the pitch and versions of match reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.functions.rules import NameRepair
from touchline.operators.events import distinct_appearances, keyed_appearances, tokens
from touchline.operators.matches import KNOCKOUT_DECISIONS_SQL, knockout_decisions
from touchline.operators.sql_parts import CURRENT_MATCHES_CTE, DISTINCT_APPEARANCES_CTE, STAGE_RANK, repair_cte
from touchline.sources.schemas import MATCH_COLUMNS


def _timed(*codes: str) -> str:
    """Pattern of a token with one of ``codes``, a minute of one to three digits and an apostrophe."""
    return rf"^({'|'.join(codes)})([0-9]{{1,3}})'\z"


def score_progression(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """The score of each match after every minute with a goal, who leads, and whether that side has just taken the lead.

    An own goal counts for the other side. Goals of teams that are neither side of the match are left out.
    """
    goal = _timed("G", "P", "OG")
    rows = distinct_appearances(keyed_appearances(appearances, "G", "P", "OG"))
    goals = (tokens(rows, "match_id", "team_initials").where(F.col("token").rlike(goal))
             .select("match_id", "team_initials", F.col("token").startswith("OG").alias("own"),
                     F.regexp_extract("token", goal, 2).cast("int").alias("minute"))
             .groupBy("match_id", "team_initials", "own", "minute").agg(F.count(F.lit(1)).alias("n")))
    tied = goals.join(current.select("match_id", "home_team_initials", "away_team_initials"), "match_id")

    def scored(side: str, other: str) -> Column:
        team = F.when(F.col("own"), F.col(other)).otherwise(F.col(side))
        return F.when(F.col("team_initials") == team, F.col("n")).otherwise(0)

    per_minute = tied.groupBy("match_id", "minute").agg(
        F.sum(scored("home_team_initials", "away_team_initials")).alias("home"),
        F.sum(scored("away_team_initials", "home_team_initials")).alias("away")).where("home + away > 0")
    match = Window.partitionBy("match_id").orderBy("minute")
    home, away = F.col("home_score"), F.col("away_score")
    leader = F.when(home > away, "home").when(home < away, "away").otherwise("level")
    return (per_minute.select("match_id", "minute", F.sum("home").over(match).alias("home_score"), F.sum("away").over(match).alias("away_score"))
            .withColumn("leader", leader)
            .withColumn("lead_taken", (F.col("leader") != "level") & (F.col("leader") != F.lag("leader", 1, "level").over(match))))


def match_lengths(current: DataFrame, *keep: str) -> DataFrame:
    """Minutes of each match as ``length``: 120 if it went to extra time, else 90."""
    long_ones = knockout_decisions(current).where(F.col("decision").isin("extra_time", "penalties")).select("match_id", F.lit(120).alias("_long"))
    return current.select("match_id", *keep).join(long_ones, "match_id", "left").withColumn("length", F.coalesce("_long", F.lit(90))).drop("_long")


def time_on_pitch(appearances: DataFrame, matches: DataFrame) -> DataFrame:
    """When the player of each distinct row enters and leaves the pitch, with the row's goals and the columns of ``matches``.

    Starters enter at the beginning, others when they come on (NULL if they never do). Players leave when they are taken off or sent off,
    or when the match ends. The rows of a match travel as one, each different one once, and meet the match where they are; a match has a few dozen.
    Columns that aren't returned travel as a 64-bit hash, which only tells rows apart that are otherwise the same.
    """
    events = F.coalesce(fb.event_tokens(F.col("event")), F.array().cast("array<string>"))

    def first(*codes: str) -> Column:
        pattern = _timed(*codes)
        return F.array_min(F.transform(F.filter(events, lambda t: t.rlike(pattern)), lambda t: F.regexp_extract(t, pattern, 2).cast("int")))

    row = F.struct("team_initials", "player_name", F.when(F.col("lineup") == "S", 0).otherwise(first("IH")).alias("enters"), first("OH", "R", "RSY").alias("leaves"),
                   F.size(F.filter(events, lambda t: t.rlike(_timed("G", "P")))).alias("goals"), F.xxhash64(F.struct(*(F.struct(F.col(c).isNull(), c) for c in appearances.columns))).alias("_rest"))
    squads = keyed_appearances(appearances).groupBy("match_id").agg(F.collect_set(row).alias("_rows"))
    others = [c for c in matches.columns if c != "match_id"]
    return squads.join(matches, "match_id").select("match_id", F.inline("_rows"), *others).drop("_rest").withColumn("leaves", F.least("leaves", "length"))


def player_minutes(appearances: DataFrame, current: DataFrame, repair: NameRepair) -> DataFrame:
    """Matches, minutes on the pitch and goals of each player per edition and team, under the repaired name."""
    minutes = F.greatest(F.lit(0), F.col("leaves") - F.col("enters"))
    played = time_on_pitch(appearances, match_lengths(current, "competition_id", "edition_year")) \
        .withColumn("minutes", F.when(F.col("enters").isNull(), 0).otherwise(minutes))
    keys = ["competition_id", "edition_year", "team_initials", "player_name"]
    named = repair.player(played.select(*keys, "match_id", "minutes", "goals"), "player_name", "team_initials", "player_name")
    # Two spellings of a player in one match count as one match.
    return (named.groupBy(*keys, "match_id").agg(F.sum("minutes").alias("minutes"), F.sum("goals").alias("goals"))
            .groupBy(*keys).agg(F.count(F.when(F.col("minutes") > 0, 1)).alias("matches"), F.sum("minutes").alias("minutes"), F.sum("goals").alias("goals"))
            .withColumn("goals_per_90", F.when(F.col("minutes") > 0, 90 * F.col("goals") / F.col("minutes"))))


def match_report_history(match_reports: DataFrame) -> DataFrame:
    """Every version of each match report with the time from which and until which it was the latest.

    A report that was sent again without a change opens no version. Of several reports of a match that landed at the same
    time, the one that ``current_match_reports`` prefers counts.
    """
    columns = [c for c in MATCH_COLUMNS if c != "match_id"]
    landed = (match_reports.where(F.col("match_id").isNotNull()).groupBy("match_id", "loaded_at")
              .agg(F.max(F.struct(*columns)).alias("report")))
    match = Window.partitionBy("match_id").orderBy("loaded_at")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"report.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in columns)))
    opened = (landed.withColumn("before", F.lag("report").over(match))
              .withColumn("changed_columns", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
              .where(F.col("before").isNull() | (F.size("changed_columns") > 0)))
    return opened.select("match_id", "report.*", F.row_number().over(match).alias("version"), F.col("loaded_at").alias("valid_from"),
                         F.lead("loaded_at").over(match).alias("valid_to"), "changed_columns")


def appearance_report_versions(appearances: DataFrame, match_reports: DataFrame) -> DataFrame:
    """Each appearance row with the version of its match report that was valid when the row landed.

    ``later_versions`` counts the versions that came after the row. A report has a few versions, so they travel as one row per match. Rows without
    a match id are spread over all tasks, and Spark splits the rows of a match that has very many.
    """
    versions = match_report_history(match_reports).groupBy("match_id").agg(F.array_sort(F.collect_list(
        F.struct("valid_from", "version", "home_team_goals", "away_team_goals"))).alias("versions")).withColumn("_spread", F.lit(0).cast("long"))
    rows = appearances.select("match_id", "team_initials", "player_name", "loaded_at") \
        .withColumn("_spread", F.when(F.col("match_id").isNull(), F.xxhash64("team_initials", "player_name", "loaded_at")).otherwise(F.lit(0)))
    known = F.coalesce(F.filter("versions", lambda v: v["valid_from"] <= F.col("loaded_at")), F.array())
    valid = F.try_element_at("known", F.lit(-1))
    return rows.join(versions, ["match_id", "_spread"], "left").withColumn("known", known).select(
        "match_id", "team_initials", "player_name", "loaded_at", *(valid[c].alias(c) for c in ("version", "home_team_goals", "away_team_goals")),
        F.coalesce(F.size("versions") - F.size("known"), F.lit(0)).cast("long").alias("later_versions"))


def first_goal_curve(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Chance that a match is still without a goal after each minute in which a first goal fell, by rank of its stage.

    Goalless matches count for as long as they lasted. Matches whose report has goals that no player's events show are left out.
    """
    first = score_progression(appearances, current).groupBy("match_id").agg(F.min("minute").alias("goal_at"))
    goalless = (F.col("home_team_goals") == 0) & (F.col("away_team_goals") == 0)
    ends = match_lengths(current, "stage", "home_team_goals", "away_team_goals").join(first, "match_id", "left").select(
        fb.stage_rank(F.col("stage")).alias("ranking_match"), F.coalesce("goal_at", F.when(goalless, F.col("length"))).alias("minute"), F.col("goal_at").isNotNull().alias("scored"))
    per_minute = ends.where(F.col("minute").isNotNull()).groupBy("ranking_match", "minute").agg(
        F.count(F.lit(1)).alias("matches"), F.count(F.when(F.col("scored"), 1)).alias("first_goals"))
    stage = Window.partitionBy("ranking_match").orderBy("minute")
    at_risk = per_minute.withColumn("at_risk", F.sum("matches").over(stage.rowsBetween(0, Window.unboundedFollowing)))
    # Minutes without a first goal would multiply by 1.
    return at_risk.where("first_goals > 0").select(
        "ranking_match", "minute", "at_risk", "first_goals", F.product(1 - F.col("first_goals") / F.col("at_risk")).over(stage).alias("no_goal_chance"))


def turnarounds(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Sides that were two or more goals behind and later took the lead, with the minutes, the largest deficit between them, and whether the lead lasted."""
    ahead = F.col("home_score") - F.col("away_score")
    scores = score_progression(appearances, current).select("match_id", "minute", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), ahead.alias("ahead")), F.struct(F.lit("away").alias("side"), (-ahead).alias("ahead")))))
    minute, match = F.col("minute"), Window.partitionBy("match_id", "side")
    behind = scores.withColumn("behind_at", F.min(F.when(F.col("ahead") <= -2, minute)).over(match))
    turned = behind.withColumn("ahead_at", F.min(F.when((F.col("ahead") > 0) & (minute > F.col("behind_at")), minute)).over(match)).where(F.col("ahead_at").isNotNull())
    found = turned.groupBy("match_id", "side", "behind_at", "ahead_at").agg(
        F.max(F.when(minute.between(F.col("behind_at"), F.col("ahead_at")), -F.col("ahead"))).alias("deficit"), (F.max_by("ahead", "minute") > 0).alias("led_at_end"))
    return found.join(current.select("match_id", "home_team_initials", "away_team_initials"), "match_id").select(
        "match_id", "side", F.when(F.col("side") == "home", F.col("home_team_initials")).otherwise(F.col("away_team_initials")).alias("team_initials"),
        "behind_at", "ahead_at", "deficit", "led_at_end")


# --- result SQL ------------------------------------------------------------------

SCORE_PROGRESSION_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {DISTINCT_APPEARANCES_CTE},
goals AS (
  SELECT match_id, team_initials, starts_with(token, 'OG') AS own, CAST(regexp_extract(token, '[0-9]+') AS INTEGER) AS minute
  FROM (SELECT match_id, team_initials, unnest(string_split(event, ' ')) AS token FROM distinct_appearances)
  WHERE regexp_full_match(token, '(G|P|OG)[0-9]{{1,3}}''')
),
sides AS (
  SELECT match_id, minute,
    count(*) FILTER (WHERE team_initials = CASE WHEN own THEN away_team_initials ELSE home_team_initials END) AS home,
    count(*) FILTER (WHERE team_initials = CASE WHEN own THEN home_team_initials ELSE away_team_initials END) AS away
  FROM goals JOIN current_matches USING (match_id) GROUP BY match_id, minute
),
scores AS (
  SELECT match_id, minute, CAST(sum(home) OVER w AS BIGINT) AS home_score, CAST(sum(away) OVER w AS BIGINT) AS away_score
  FROM sides WHERE home > 0 OR away > 0 WINDOW w AS (PARTITION BY match_id ORDER BY minute)
),
led AS (SELECT *, CASE sign(home_score - away_score) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'level' END AS leader FROM scores)
SELECT *, leader <> 'level' AND leader <> lag(leader, 1, 'level') OVER (PARTITION BY match_id ORDER BY minute) AS lead_taken FROM led"""

PLAYER_MINUTES_SQL = f"""WITH {CURRENT_MATCHES_CTE}, {DISTINCT_APPEARANCES_CTE},
decisions AS ({KNOCKOUT_DECISIONS_SQL}),
numbered AS (SELECT *, row_number() OVER () AS id FROM distinct_appearances WHERE match_id IN (SELECT match_id FROM current_matches)),
timed AS (
  SELECT id, regexp_extract(token, '^[A-Z]+') AS code, CAST(regexp_extract(token, '[0-9]+') AS INTEGER) AS minute
  FROM (SELECT id, unnest(string_split(event, ' ')) AS token FROM numbered) WHERE regexp_full_match(token, '[A-Z]+[0-9]{{1,3}}''')
),
spells AS (
  SELECT id, min(minute) FILTER (WHERE code = 'IH') AS came_on, min(minute) FILTER (WHERE code IN ('OH', 'R', 'RSY')) AS went_off,
    count(*) FILTER (WHERE code IN ('G', 'P')) AS goals
  FROM timed GROUP BY id
),
{repair_cte("player_fix", "appearances", "player", "player_name", "team_initials", "replace({v}, '?', 'C')")},
played AS (
  SELECT m.competition_id, m.edition_year, n.team_initials, f.repaired AS player_name, n.match_id, coalesce(s.goals, 0) AS goals,
    CASE WHEN n.lineup IS DISTINCT FROM 'S' AND s.came_on IS NULL THEN 0
         ELSE greatest(0, least(coalesce(s.went_off, 999), CASE WHEN d.decision IN ('extra_time', 'penalties') THEN 120 ELSE 90 END)
                          - CASE WHEN n.lineup = 'S' THEN 0 ELSE s.came_on END) END AS minutes
  FROM numbered n JOIN current_matches m USING (match_id) LEFT JOIN decisions d USING (match_id) LEFT JOIN spells s USING (id)
  JOIN player_fix f ON f.player_name = n.player_name AND f.team_initials = n.team_initials
)
SELECT competition_id, edition_year, team_initials, player_name, count(DISTINCT match_id) FILTER (WHERE minutes > 0) AS matches,
  CAST(sum(minutes) AS BIGINT) AS minutes, CAST(sum(goals) AS BIGINT) AS goals, 90 * sum(goals) / nullif(sum(minutes), 0) AS goals_per_90
FROM played GROUP BY ALL"""

_REPORT = ", ".join(c for c in MATCH_COLUMNS if c != "match_id")
_LATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in MATCH_COLUMNS if c != "match_id")
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in MATCH_COLUMNS if c != "match_id")

MATCH_REPORT_HISTORY_SQL = f"""WITH landed AS (
  SELECT * FROM match_reports WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, loaded_at ORDER BY {_LATEST_FIRST}) = 1
),
compared AS (
  SELECT *, lag({{{", ".join(f"'{c}': {c}" for c in MATCH_COLUMNS)}}}) OVER (PARTITION BY match_id ORDER BY loaded_at) AS before FROM landed
),
named AS (SELECT *, CASE WHEN before IS NULL THEN [] ELSE list_filter([{_CHANGED}], lambda c: c IS NOT NULL) END AS changed_columns FROM compared),
opened AS (SELECT * FROM named WHERE before IS NULL OR len(changed_columns) > 0)
SELECT match_id, {_REPORT}, row_number() OVER w AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, changed_columns
FROM opened WINDOW w AS (PARTITION BY match_id ORDER BY loaded_at)"""


APPEARANCE_REPORT_VERSIONS_SQL = f"""WITH versions AS ({MATCH_REPORT_HISTORY_SQL}),
numbered AS (SELECT *, row_number() OVER () AS id FROM appearances)
SELECT any_value(a.match_id) AS match_id, any_value(a.team_initials) AS team_initials, any_value(a.player_name) AS player_name, any_value(a.loaded_at) AS loaded_at,
  max(v.version) FILTER (WHERE v.valid_from <= a.loaded_at) AS version,
  max(v.home_team_goals) FILTER (WHERE v.valid_from <= a.loaded_at AND (v.valid_to IS NULL OR v.valid_to > a.loaded_at)) AS home_team_goals,
  max(v.away_team_goals) FILTER (WHERE v.valid_from <= a.loaded_at AND (v.valid_to IS NULL OR v.valid_to > a.loaded_at)) AS away_team_goals,
  count(v.version) FILTER (WHERE v.valid_from > a.loaded_at) AS later_versions
FROM numbered a LEFT JOIN versions v USING (match_id) GROUP BY a.id"""

FIRST_GOAL_CURVE_SQL = f"""WITH {CURRENT_MATCHES_CTE}, decisions AS ({KNOCKOUT_DECISIONS_SQL}), progress AS ({SCORE_PROGRESSION_SQL}),
firsts AS (SELECT match_id, min(minute) AS goal_at FROM progress GROUP BY match_id),
ends AS (
  SELECT {STAGE_RANK} AS ranking_match, goal_at IS NOT NULL AS scored,
    coalesce(goal_at, CASE WHEN m.home_team_goals = 0 AND m.away_team_goals = 0 THEN CASE WHEN decision IN ('extra_time', 'penalties') THEN 120 ELSE 90 END END) AS minute
  FROM current_matches m LEFT JOIN firsts USING (match_id) LEFT JOIN decisions USING (match_id)
),
minutes AS (
  SELECT ranking_match, minute, count(*) FILTER (WHERE scored) AS first_goals,
    (SELECT count(*) FROM ends o WHERE o.ranking_match IS NOT DISTINCT FROM e.ranking_match AND o.minute >= e.minute) AS at_risk
  FROM ends e WHERE minute IS NOT NULL GROUP BY ranking_match, minute
)
SELECT ranking_match, minute, at_risk, first_goals,
  (SELECT product(1 - o.first_goals / o.at_risk) FROM minutes o WHERE o.ranking_match IS NOT DISTINCT FROM m.ranking_match AND o.minute <= m.minute) AS no_goal_chance
FROM minutes m WHERE first_goals > 0"""

TURNAROUNDS_SQL = f"""WITH {CURRENT_MATCHES_CTE}, progress AS ({SCORE_PROGRESSION_SQL}),
scores AS (SELECT match_id, 'home' AS side, minute, home_score - away_score AS ahead FROM progress UNION ALL SELECT match_id, 'away', minute, away_score - home_score FROM progress),
behind AS (SELECT match_id, side, min(minute) AS behind_at FROM scores WHERE ahead <= -2 GROUP BY ALL),
turned AS (SELECT match_id, side, behind_at, min(minute) AS ahead_at FROM behind JOIN scores USING (match_id, side) WHERE minute > behind_at AND ahead > 0 GROUP BY ALL)
SELECT t.match_id, t.side, CASE t.side WHEN 'home' THEN home_team_initials ELSE away_team_initials END AS team_initials, behind_at, ahead_at,
  (SELECT -min(ahead) FROM scores s WHERE s.match_id = t.match_id AND s.side = t.side AND s.minute BETWEEN behind_at AND ahead_at) AS deficit,
  (SELECT arg_max(ahead, minute) > 0 FROM scores s WHERE s.match_id = t.match_id AND s.side = t.side) AS led_at_end
FROM turned t JOIN current_matches USING (match_id)"""
