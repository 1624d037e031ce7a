"""Player events: tokens, goals, cards and the scorer tables.

Event strings hold blank-separated tokens ``<code><minute>'``. Jobs that count
tokens over appearances treat rows repeated in every column as one row. The
largest table is appearances, so every job here

* filters rows to those whose event can hold a relevant token before any
  shuffle (the test is a cheap substring check, pushed into the scan stage);
* removes repeated rows with a distinct that collapses copies map-side,
  before any shuffle (a row copied many times costs one row per task); and
* aggregates to match or player level before joining to matches, editions
  or name repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.functions.rules import NameRepair
from touchline.operators.sql_parts import (
    APPEARANCE_TOKENS_CTE, CURRENT_MATCHES_CTE, DISTINCT_APPEARANCES_CTE, DISTINCT_MATCHES_CTE, MATCH_SIDES_CTE,
    repair_cte)


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def may_hold(event, *codes: str):
    """True when some token of ``event`` could start with one of ``codes``."""
    cond = None
    for code in codes:
        c = event.startswith(code) | event.contains(" " + code)
        cond = c if cond is None else cond | c
    return cond


def keyed_appearances(appearances: DataFrame, *codes: str) -> DataFrame:
    """Appearances with a match id, optionally only rows that may hold ``codes``."""
    rows = appearances.where(F.col("match_id").isNotNull())
    if codes:
        rows = rows.where(may_hold(F.col("event"), *codes))
    return rows


def distinct_appearances(appearances: DataFrame) -> DataFrame:
    """Rows repeated in every column kept once.

    A plain distinct aggregates map-side before it shuffles, so even a row
    copied many times leaves each task as one row and no reducer receives a
    pile of copies.
    """
    return appearances.distinct()


def tokens(df: DataFrame, *keep: str, outer: bool = False) -> DataFrame:
    """One row per event token of each row (empty tokens kept).

    With ``outer``, a row without an event still yields one row, with a NULL token.
    """
    explode = F.explode_outer if outer else F.explode
    return df.select(*keep, explode(fb.event_tokens(F.col("event"))).alias("token"))


def event_tokens(appearances: DataFrame) -> DataFrame:
    """One row per token of each keyed appearance, classified as goal / penalty goal."""
    t = F.col("token")
    return tokens(keyed_appearances(appearances), "match_id", "team_initials", "player_name", "event").select(
        "match_id", "team_initials", "player_name", "event", "token",
        F.when(fb.is_goal(t), 1).otherwise(0).alias("goal"),
        F.when(fb.is_penalty_goal(t), 1).otherwise(0).alias("goal_penalty"))


def goal_tokens(appearances: DataFrame, *keep: str) -> DataFrame:
    """Goal tokens (every token counted) of distinct keyed appearance rows, with minute."""
    rows = distinct_appearances(keyed_appearances(appearances, "G", "P"))
    t = F.col("token")
    return tokens(rows, *keep).where(fb.is_goal(t)).select(
        *keep, "token", fb.token_minute(t).alias("minute"),
        F.when(fb.is_penalty_goal(t), 1).otherwise(0).alias("penalty"))


def _with_match(df: DataFrame, current: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(current.select("match_id", "competition_id", "edition_year"), "match_id", how)


# --- scorer tables -----------------------------------------------------------

def edition_scorers(appearances: DataFrame, sides: DataFrame, editions: DataFrame, repair: NameRepair) -> DataFrame:
    """Goals and penalty goals per edition, team and repaired player, ranked.

    A goal token written twice in one event string, or an appearance row
    received twice, counts once. Goals are counted per (match, side, raw
    player) from distinct (event, token) pairs, joined to the side keys of
    the cleaned matches, summed per edition and raw names, and only then
    repaired and summed again under the repaired names.
    """
    rows = keyed_appearances(appearances, "G", "P")
    per_player = rows.groupBy("match_id", "team_initials", "player_name").agg(F.collect_set("event").alias("_events"))
    distinct_goals = lambda e: F.array_distinct(F.filter(fb.event_tokens(e), fb.is_goal))
    goals = F.aggregate(F.transform("_events", lambda e: F.size(distinct_goals(e))), F.lit(0), lambda a, b: a + b)
    pens = F.aggregate(F.transform("_events", lambda e: F.size(F.filter(distinct_goals(e), fb.is_penalty_goal))),
                       F.lit(0), lambda a, b: a + b)
    per_player = per_player.select("match_id", "team_initials", "player_name", goals.alias("g"), pens.alias("p"))
    side_keys = sides.select(F.col("wc_match_id").alias("match_id"), "team_initials", "competition_id", "wc_year",
                             "team_name").distinct()
    tied = per_player.join(side_keys, ["match_id", "team_initials"], "left")
    raw = tied.groupBy("competition_id", "wc_year", "team_name", "team_initials", "player_name").agg(
        F.sum("g").cast("long").alias("g"), F.sum("p").cast("long").alias("p"))
    raw = repair.team_rules.apply(raw, "team_name", "team_initials", "team_name")
    raw = repair.player_rules.apply(raw, "player_name", "team_initials", "player_name")
    names = editions.select("competition_id", F.col("edition_year").alias("wc_year"),
                            fb.label(F.col("country"), F.col("edition_year")).alias("wc_name"))
    raw = raw.join(names, ["competition_id", "wc_year"], "left")
    totals = (raw.groupBy("competition_id", "wc_name", "team_name", "team_initials", "player_name")
              .agg(F.sum("g").cast("long").alias("total_goals"), F.sum("p").cast("long").alias("total_penalty_goals"))
              .where(F.col("total_goals") > 0))
    order = Window.partitionBy("competition_id", "wc_name").orderBy(F.col("total_goals").desc(), F.col("team_initials").asc())
    return totals.withColumn("ranking", F.dense_rank().over(order))


def distinct_events(appearances: DataFrame, sides: DataFrame) -> DataFrame:
    """Event tokens tied to their match side, each distinct row once.

    One row per distinct (match_id, team_initials, raw player_name, event,
    token) with goal flags, and the competition, year and raw team name of
    the side (NULL when no side of a cleaned match has that match id and
    team code). A token written twice in one event string appears once. The
    side keys are deduplicated before the join, so the join adds no repeats.
    """
    side_keys = sides.select(F.col("wc_match_id").alias("match_id"), "team_initials", "competition_id", "wc_year",
                             "team_name").distinct()
    return event_tokens(appearances).distinct().join(side_keys, ["match_id", "team_initials"], "left")


def dense_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Global dense rank by ``value`` descending, without a single-partition sort.

    The distinct values are ranked (they are few) and joined back.
    """
    values = df.select(value).distinct()
    ranked = values.withColumn(out, F.dense_rank().over(Window.orderBy(F.col(value).desc())))
    return df.join(ranked, value, "left")


def career_scorers(scorers: DataFrame) -> DataFrame:
    """Goals per repaired player and team name over all editions, ranked overall."""
    totals = scorers.groupBy("player_name", "team_name").agg(
        F.sum("total_goals").cast("long").alias("total_goals"),
        F.sum("total_penalty_goals").cast("long").alias("total_penalty_goals"))
    return dense_rank_desc(totals, "total_goals", "ranking").select(
        "player_name", "team_name", "total_goals", "total_penalty_goals", "ranking")


def top_scorer_per_edition(scorers: DataFrame) -> DataFrame:
    """The leading scorer or scorers of each edition, ties kept."""
    best = scorers.where(F.col("wc_name").isNotNull()).groupBy("competition_id", "wc_name").agg(
        F.max("total_goals").alias("total_goals"))
    return scorers.join(best, ["competition_id", "wc_name", "total_goals"], "inner").select(
        "competition_id", "wc_name", "team_name", "team_initials", "player_name", "total_goals", "total_penalty_goals")


def rank_within(df: DataFrame, keys: list[str], value: str, out: str, ascending: bool, limit: int) -> DataFrame:
    """``1 + rows of the same keys with a better value``, kept while ``<= limit``.

    Rows are counted per (keys, value) first; the running count of better
    values is a window over those few distinct values, and the cut-off is
    joined back, so no task sorts all rows of a large group.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    better = F.sum("_n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys + [value]],
                          (F.coalesce(better, F.lit(0)) + 1).cast("int").alias(out)).where(F.col(out) <= limit)
    # Keys may be NULL (a match without a competition): NULL groups with NULL.
    cond = None
    for k in keys + [value]:
        c = df[k].eqNullSafe(ranks[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(ranks, cond, "inner").drop(*[f"_k_{k}" for k in keys + [value]])


def top_scorers_per_competition(scorers: DataFrame, limit: int = 10) -> DataFrame:
    """The ten leading scorers of each competition, ties at the boundary kept."""
    totals = scorers.where(F.col("competition_id").isNotNull()).groupBy("competition_id", "player_name", "team_name").agg(
        F.sum("total_goals").cast("long").alias("total_goals"),
        F.sum("total_penalty_goals").cast("long").alias("total_penalty_goals"))
    return rank_within(totals, ["competition_id"], "total_goals", "scorer_rank", False, limit).select(
        "competition_id", "player_name", "team_name", "total_goals", "total_penalty_goals", "scorer_rank")


def fastest_goals(appearances: DataFrame, current: DataFrame, limit: int = 10) -> DataFrame:
    """The earliest goals of each competition, a top ten with ties kept."""
    goals = _with_match(goal_tokens(appearances, "match_id", "team_initials", "player_name"), current)
    goals = goals.where(F.col("minute").isNotNull())
    return rank_within(goals, ["competition_id"], "minute", "goal_rank", True, limit).select(
        "competition_id", "match_id", "edition_year", "team_initials", "player_name", "minute", "goal_rank")


def hat_tricks(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Matches in which a player scored three or more goals, with their minutes."""
    goals = goal_tokens(appearances, "match_id", "team_initials", "player_name")
    per = goals.groupBy("match_id", "team_initials", "player_name").agg(
        F.count(F.lit(1)).alias("goals"), F.sort_array(F.collect_list("minute")).alias("goal_minutes")).where(
        F.col("goals") >= 3)
    return _with_match(per, current, "left").select(
        "match_id", "team_initials", "player_name", "competition_id", "edition_year", "goals", "goal_minutes")


def penalty_conversion(appearances: DataFrame) -> DataFrame:
    """Penalties scored ('P') and missed ('MP') per team code."""
    rows = distinct_appearances(keyed_appearances(appearances, "P", "MP"))
    t = F.col("token")
    out = tokens(rows, "team_initials").groupBy("team_initials").agg(
        _count_if(t.startswith("P")).alias("scored"), _count_if(t.startswith("MP")).alias("missed"))
    return out.where(F.col("scored") + F.col("missed") > 0).withColumn(
        "conversion", F.col("scored") / (F.col("scored") + F.col("missed")))


def _card_counts(t):
    yellow = t.startswith("Y")
    red = t.startswith("R") & ~t.startswith("RSY")
    second = t.startswith("RSY")
    return yellow, red, second


def discipline_by_team(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Cautions and dismissals per team and edition.

    Only rows that may hold a card are told apart; of the others, one per side of a match is enough.
    """
    rows = keyed_appearances(appearances)
    others = [c for c in rows.columns if c not in ("match_id", "team_initials")]
    rows = rows.select("match_id", "team_initials", F.when(may_hold(F.col("event"), "Y", "R"), F.struct(*others)).alias("_row")).distinct()
    yellow, red, second = _card_counts(F.col("token"))
    per_side = tokens(rows.select("match_id", "team_initials", "_row.event"), "match_id", "team_initials", outer=True).groupBy("match_id", "team_initials").agg(
        _count_if(yellow).alias("yellows"), _count_if(red).alias("reds"), _count_if(second).alias("second_yellows"))
    m = current.select("match_id", "competition_id", "edition_year", "home_team_initials", "away_team_initials")
    tied = per_side.join(m, "match_id", "inner").where(
        (F.col("team_initials") == F.col("home_team_initials")) | (F.col("team_initials") == F.col("away_team_initials")))
    return tied.groupBy("competition_id", "edition_year", "team_initials").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("yellows").cast("long").alias("yellows"),
        F.sum("reds").cast("long").alias("reds"), F.sum("second_yellows").cast("long").alias("second_yellows"))


def player_discipline(appearances: DataFrame, repair: NameRepair) -> DataFrame:
    """Cards per team code and repaired player name."""
    rows = distinct_appearances(keyed_appearances(appearances, "Y", "R"))
    yellow, red, second = _card_counts(F.col("token"))
    per_match = tokens(rows, "match_id", "team_initials", "player_name").groupBy(
        "match_id", "team_initials", "player_name").agg(
        _count_if(yellow).alias("y"), _count_if(red).alias("r"), _count_if(second).alias("s"))
    per_match = per_match.where(F.col("y") + F.col("r") + F.col("s") > 0)
    named = repair.player_rules.apply(per_match, "player_name", "team_initials", "player_name")
    sent_off = F.when((F.col("r") + F.col("s")) > 0, F.col("match_id"))
    return named.groupBy("team_initials", "player_name").agg(
        F.sum("y").cast("long").alias("yellows"), F.sum("r").cast("long").alias("reds"),
        F.sum("s").cast("long").alias("second_yellows"), F.countDistinct(sent_off).alias("matches_sent_off"))


def bench_goals(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Goals by starters, by substitutes and by others, per competition."""
    goals = _with_match(goal_tokens(appearances, "match_id", "lineup"), current)
    lineup = F.col("lineup")
    out = goals.groupBy("competition_id").agg(
        _count_if(lineup == "S").alias("starter_goals"), _count_if(lineup == "N").alias("bench_goals"),
        _count_if(lineup.isNull() | ~lineup.isin("S", "N")).alias("other_goals"))
    total = F.col("starter_goals") + F.col("bench_goals") + F.col("other_goals")
    return out.withColumn("bench_share", F.col("bench_goals") / total)


# Fifteen-minute bands of a match, as (label, first minute, last minute).
MINUTE_BANDS = [("1-15", 1, 15), ("16-30", 16, 30), ("31-45", 31, 45), ("46-60", 46, 60),
                ("61-75", 61, 75), ("76-90", 76, 90), ("91-105", 91, 105), ("106-120", 106, 120)]


def goals_by_minute_band(appearances: DataFrame, current: DataFrame) -> DataFrame:
    """Goals per fifteen-minute band of the match, per competition."""
    goals = _with_match(goal_tokens(appearances, "match_id"), current)
    minute = F.col("minute")
    band = None
    for name, lo, hi in MINUTE_BANDS:
        cond = minute.between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    counts = goals.groupBy("competition_id", band.otherwise(F.lit("other")).alias("band")).agg(
        F.count(F.lit(1)).alias("goals"))
    return counts.withColumn("share", F.col("goals") / F.sum("goals").over(Window.partitionBy("competition_id")))


def referee_card_rates(current: DataFrame, appearances: DataFrame) -> DataFrame:
    """Matches, cards, goals and seasons per referee."""
    rows = distinct_appearances(keyed_appearances(appearances, "Y", "R"))
    t = F.col("token")
    cards = tokens(rows, "match_id").groupBy("match_id").agg(_count_if(t.startswith("Y") | t.startswith("R")).alias("_cards"))
    refd = current.where(F.col("referee").isNotNull()).join(cards, "match_id", "left")
    goals = F.coalesce(F.col("home_team_goals"), F.lit(0)) + F.coalesce(F.col("away_team_goals"), F.lit(0))
    out = refd.groupBy("referee").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(F.coalesce(F.col("_cards"), F.lit(0))).cast("long").alias("cards"),
        F.sum(goals).cast("long").alias("goals"), F.countDistinct("competition_id").alias("competitions"),
        F.min("edition_year").alias("first_year"), F.max("edition_year").alias("last_year"))
    return out.select("referee", "matches", "cards", (F.col("cards") / F.col("matches")).alias("cards_per_match"),
                      "goals", "competitions", "first_year", "last_year")


def match_goal_reconciliation(current: DataFrame, appearances: DataFrame) -> DataFrame:
    """Each side's reported score against goals and own goals in the event strings."""
    rows = distinct_appearances(keyed_appearances(appearances, "G", "P", "OG"))
    t = F.col("token")
    per_side = tokens(rows, "match_id", "team_initials").groupBy("match_id", "team_initials").agg(
        _count_if(fb.is_goal(t)).alias("_goals"), _count_if(t.startswith("OG")).alias("_own"))
    home = F.struct(F.lit("home").alias("side"), F.col("home_team_initials").alias("team_initials"),
                    F.col("away_team_initials").alias("_opponent"), F.col("home_team_goals").alias("reported_goals"))
    away = F.struct(F.lit("away").alias("side"), F.col("away_team_initials").alias("team_initials"),
                    F.col("home_team_initials").alias("_opponent"), F.col("away_team_goals").alias("reported_goals"))
    sides = current.select("match_id", F.inline(F.array(home, away)))
    own = per_side.select("match_id", F.col("team_initials").alias("_opponent"), F.col("_own"))
    joined = sides.join(per_side.drop("_own"), ["match_id", "team_initials"], "left").join(
        own, ["match_id", "_opponent"], "left")
    zero = F.lit(0).cast("long")
    eg = F.coalesce(F.col("_goals"), zero)
    og = F.coalesce(F.col("_own"), zero)
    return joined.select("match_id", "side", "team_initials", "reported_goals", eg.alias("event_goals"),
                         og.alias("own_goals_for"), (F.col("reported_goals") == eg + og).alias("agrees"))


# --- result SQL ------------------------------------------------------------------

EVENT_TOKENS_SQL = """SELECT match_id, team_initials, player_name, event, token,
  CASE WHEN starts_with(token, 'G') OR starts_with(token, 'P') THEN 1 ELSE 0 END AS goal,
  CASE WHEN starts_with(token, 'P') THEN 1 ELSE 0 END AS goal_penalty
FROM (SELECT *, unnest(string_split(event, ' ')) AS token FROM appearances WHERE match_id IS NOT NULL)"""

EDITION_SCORERS_CTE = f"""{DISTINCT_MATCHES_CTE}, {MATCH_SIDES_CTE},
ev AS (
  SELECT DISTINCT t.match_id, t.team_initials, t.player_name, t.event, t.token, t.goal, t.goal_penalty,
    s.competition_id, s.wc_year, s.team_name
  FROM ({EVENT_TOKENS_SQL}) t
  LEFT JOIN match_sides s ON s.wc_match_id = t.match_id AND s.team_initials = t.team_initials
), """ + repair_cte("team_fix", "ev", "team", "team_name", "team_initials", "{v}") + """, """ + repair_cte(
    "player_fix", "ev", "player", "player_name", "team_initials", "replace({v}, '?', 'C')") + """,
totals AS (
  SELECT ev.competition_id, e.country || ' ' || CAST(e.edition_year AS VARCHAR) AS wc_name,
    tf.repaired AS team_name, ev.team_initials, pf.repaired AS player_name,
    CAST(sum(ev.goal) AS BIGINT) AS total_goals, CAST(sum(ev.goal_penalty) AS BIGINT) AS total_penalty_goals
  FROM ev
  LEFT JOIN team_fix tf ON tf.team_name IS NOT DISTINCT FROM ev.team_name AND tf.team_initials = ev.team_initials
  LEFT JOIN player_fix pf ON pf.player_name = ev.player_name AND pf.team_initials = ev.team_initials
  LEFT JOIN editions e ON e.competition_id = ev.competition_id AND e.edition_year = ev.wc_year
  GROUP BY ALL HAVING sum(ev.goal) > 0
),
edition_scorers AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY competition_id, wc_name
                                    ORDER BY total_goals DESC, team_initials ASC) AS INTEGER) AS ranking
  FROM totals
)"""

EDITION_SCORERS_SQL = f"WITH {EDITION_SCORERS_CTE}\nSELECT * FROM edition_scorers"

CAREER_SCORERS_SQL = f"""WITH {EDITION_SCORERS_CTE},
career AS (
  SELECT player_name, team_name, CAST(sum(total_goals) AS BIGINT) AS total_goals,
    CAST(sum(total_penalty_goals) AS BIGINT) AS total_penalty_goals
  FROM edition_scorers GROUP BY player_name, team_name
)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_goals DESC) AS INTEGER) AS ranking FROM career"""

TOP_SCORER_PER_EDITION_SQL = f"""WITH {EDITION_SCORERS_CTE}
SELECT competition_id, wc_name, team_name, team_initials, player_name, total_goals, total_penalty_goals
FROM (SELECT *, max(total_goals) OVER (PARTITION BY competition_id, wc_name) AS best
      FROM edition_scorers WHERE wc_name IS NOT NULL)
WHERE total_goals = best"""

TOP_SCORERS_PER_COMPETITION_SQL = f"""WITH {EDITION_SCORERS_CTE},
comp_totals AS (
  SELECT competition_id, player_name, team_name, CAST(sum(total_goals) AS BIGINT) AS total_goals,
    CAST(sum(total_penalty_goals) AS BIGINT) AS total_penalty_goals
  FROM edition_scorers WHERE competition_id IS NOT NULL GROUP BY competition_id, player_name, team_name
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY competition_id ORDER BY total_goals DESC) AS INTEGER) AS scorer_rank
  FROM comp_totals
) WHERE scorer_rank <= 10"""

_GOALS_CTE = f"""{DISTINCT_APPEARANCES_CTE}, {APPEARANCE_TOKENS_CTE}, {CURRENT_MATCHES_CTE},
goals AS (
  SELECT t.match_id, t.team_initials, t.player_name, t.lineup, t.token,
    TRY_CAST(nullif(regexp_extract(t.token, '^[A-Z]+([0-9]+)', 1), '') AS INTEGER) AS minute,
    c.competition_id, c.edition_year
  FROM appearance_tokens t LEFT JOIN current_matches c ON c.match_id = t.match_id
  WHERE starts_with(t.token, 'G') OR starts_with(t.token, 'P')
)"""

FASTEST_GOALS_SQL = f"""WITH {_GOALS_CTE}
SELECT competition_id, match_id, edition_year, team_initials, player_name, minute, goal_rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY competition_id ORDER BY minute) AS INTEGER) AS goal_rank
  FROM goals WHERE match_id IN (SELECT match_id FROM current_matches) AND minute IS NOT NULL
) WHERE goal_rank <= 10"""

HAT_TRICKS_SQL = f"""WITH {_GOALS_CTE}
SELECT match_id, team_initials, player_name, any_value(competition_id) AS competition_id,
  any_value(edition_year) AS edition_year, count(*) AS goals, list_sort(list(minute)) AS goal_minutes
FROM goals GROUP BY match_id, team_initials, player_name HAVING count(*) >= 3"""

PENALTY_CONVERSION_SQL = f"""WITH {DISTINCT_APPEARANCES_CTE}, {APPEARANCE_TOKENS_CTE},
c AS (
  SELECT team_initials, count(*) FILTER (WHERE starts_with(token, 'P')) AS scored,
    count(*) FILTER (WHERE starts_with(token, 'MP')) AS missed
  FROM appearance_tokens GROUP BY team_initials
)
SELECT team_initials, scored, missed, scored / (scored + missed) AS conversion FROM c WHERE scored + missed > 0"""

DISCIPLINE_BY_TEAM_SQL = f"""WITH {DISTINCT_APPEARANCES_CTE}, {CURRENT_MATCHES_CTE},
tied AS (
  SELECT a.match_id, a.event, c.competition_id, c.edition_year, a.team_initials
  FROM distinct_appearances a JOIN current_matches c ON c.match_id = a.match_id
    AND (a.team_initials = c.home_team_initials OR a.team_initials = c.away_team_initials)
),
tok AS (SELECT competition_id, edition_year, team_initials, unnest(string_split(event, ' ')) AS token FROM tied),
cards AS (
  SELECT competition_id, edition_year, team_initials,
    count(*) FILTER (WHERE starts_with(token, 'Y')) AS yellows,
    count(*) FILTER (WHERE starts_with(token, 'R') AND NOT starts_with(token, 'RSY')) AS reds,
    count(*) FILTER (WHERE starts_with(token, 'RSY')) AS second_yellows
  FROM tok GROUP BY ALL
),
m AS (SELECT competition_id, edition_year, team_initials, count(DISTINCT match_id) AS matches FROM tied GROUP BY ALL)
SELECT m.competition_id, m.edition_year, m.team_initials, m.matches, coalesce(cards.yellows, 0) AS yellows,
  coalesce(cards.reds, 0) AS reds, coalesce(cards.second_yellows, 0) AS second_yellows
FROM m LEFT JOIN cards ON cards.competition_id IS NOT DISTINCT FROM m.competition_id
  AND cards.edition_year IS NOT DISTINCT FROM m.edition_year AND cards.team_initials = m.team_initials"""

PLAYER_DISCIPLINE_SQL = f"""WITH {DISTINCT_APPEARANCES_CTE}, {APPEARANCE_TOKENS_CTE}, """ + repair_cte(
    "player_fix", "appearance_tokens", "player", "player_name", "team_initials", "replace({v}, '?', 'C')") + """,
cards AS (
  SELECT t.team_initials, f.repaired AS player_name, t.match_id,
    starts_with(t.token, 'Y') AS y, starts_with(t.token, 'R') AND NOT starts_with(t.token, 'RSY') AS r,
    starts_with(t.token, 'RSY') AS s
  FROM appearance_tokens t
  JOIN player_fix f ON f.player_name = t.player_name AND f.team_initials = t.team_initials
  WHERE starts_with(t.token, 'Y') OR starts_with(t.token, 'R')
)
SELECT team_initials, player_name, count(*) FILTER (WHERE y) AS yellows, count(*) FILTER (WHERE r) AS reds,
  count(*) FILTER (WHERE s) AS second_yellows, count(DISTINCT match_id) FILTER (WHERE r OR s) AS matches_sent_off
FROM cards GROUP BY team_initials, player_name"""

BENCH_GOALS_SQL = f"""WITH {_GOALS_CTE},
c AS (
  SELECT competition_id, count(*) FILTER (WHERE lineup = 'S') AS starter_goals,
    count(*) FILTER (WHERE lineup = 'N') AS bench_goals,
    count(*) FILTER (WHERE lineup IS NULL OR lineup NOT IN ('S', 'N')) AS other_goals
  FROM goals WHERE match_id IN (SELECT match_id FROM current_matches) GROUP BY competition_id
)
SELECT *, bench_goals / (starter_goals + bench_goals + other_goals) AS bench_share FROM c"""

GOALS_BY_MINUTE_BAND_SQL = f"""WITH {_GOALS_CTE},
b AS (
  SELECT competition_id, CASE
    WHEN minute BETWEEN 1 AND 15 THEN '1-15' WHEN minute BETWEEN 16 AND 30 THEN '16-30'
    WHEN minute BETWEEN 31 AND 45 THEN '31-45' WHEN minute BETWEEN 46 AND 60 THEN '46-60'
    WHEN minute BETWEEN 61 AND 75 THEN '61-75' WHEN minute BETWEEN 76 AND 90 THEN '76-90'
    WHEN minute BETWEEN 91 AND 105 THEN '91-105' WHEN minute BETWEEN 106 AND 120 THEN '106-120'
    ELSE 'other' END AS band
  FROM goals WHERE match_id IN (SELECT match_id FROM current_matches)
),
c AS (SELECT competition_id, band, count(*) AS goals FROM b GROUP BY ALL)
SELECT *, goals / sum(goals) OVER (PARTITION BY competition_id) AS share FROM c"""

REFEREE_CARD_RATES_SQL = f"""WITH {DISTINCT_APPEARANCES_CTE}, {APPEARANCE_TOKENS_CTE}, {CURRENT_MATCHES_CTE},
cards AS (
  SELECT match_id, count(*) AS n FROM appearance_tokens
  WHERE starts_with(token, 'Y') OR starts_with(token, 'R') GROUP BY match_id
),
r AS (
  SELECT c.referee, count(*) AS matches, CAST(sum(coalesce(k.n, 0)) AS BIGINT) AS cards,
    CAST(sum(coalesce(c.home_team_goals, 0) + coalesce(c.away_team_goals, 0)) AS BIGINT) AS goals,
    count(DISTINCT c.competition_id) AS competitions, min(c.edition_year) AS first_year,
    max(c.edition_year) AS last_year
  FROM current_matches c LEFT JOIN cards k ON k.match_id = c.match_id
  WHERE c.referee IS NOT NULL GROUP BY c.referee
)
SELECT referee, matches, cards, cards / matches AS cards_per_match, goals, competitions, first_year, last_year
FROM r"""

MATCH_GOAL_RECONCILIATION_SQL = f"""WITH {DISTINCT_APPEARANCES_CTE}, {APPEARANCE_TOKENS_CTE}, {CURRENT_MATCHES_CTE},
per_side AS (
  SELECT match_id, team_initials,
    count(*) FILTER (WHERE starts_with(token, 'G') OR starts_with(token, 'P')) AS g,
    count(*) FILTER (WHERE starts_with(token, 'OG')) AS og
  FROM appearance_tokens GROUP BY ALL
),
sides AS (
  SELECT match_id, 'home' AS side, home_team_initials AS team_initials, away_team_initials AS opponent,
    home_team_goals AS reported_goals FROM current_matches
  UNION ALL
  SELECT match_id, 'away', away_team_initials, home_team_initials, away_team_goals FROM current_matches
)
SELECT s.match_id, s.side, s.team_initials, s.reported_goals, coalesce(p.g, 0) AS event_goals,
  coalesce(o.og, 0) AS own_goals_for, s.reported_goals = coalesce(p.g, 0) + coalesce(o.og, 0) AS agrees
FROM sides s
LEFT JOIN per_side p ON p.match_id = s.match_id AND p.team_initials = s.team_initials
LEFT JOIN per_side o ON o.match_id = s.match_id AND o.team_initials = s.opponent"""

DISTINCT_EVENTS_SQL = f"""WITH {DISTINCT_MATCHES_CTE}, {MATCH_SIDES_CTE}
SELECT DISTINCT t.match_id, t.team_initials, t.player_name, t.event, t.token, t.goal, t.goal_penalty,
  s.competition_id, s.wc_year, s.team_name
FROM ({EVENT_TOKENS_SQL}) t
LEFT JOIN match_sides s ON s.wc_match_id = t.match_id AND s.team_initials = t.team_initials"""
