"""Edition-level tables: the edition summary and what is derived from it.

Editions are few compared with matches and appearances; windows here are
partitioned by competition, so no step moves all editions to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.functions.rules import NameRepair
from touchline.operators.matches import match_goals, sides_with_goals
from touchline.operators.sql_parts import CURRENT_MATCHES_CTE, repair_cte

PODIUM = ["winner", "runners_up", "third", "fourth"]


def edition_summary(editions: DataFrame, repair: NameRepair) -> DataFrame:
    """Each edition with its ordinal, display label, canonical podium and host-won flag."""
    order = Window.partitionBy("competition_id").orderBy("edition_year", "edition_id")
    out = editions.withColumn("ranking_wc", F.row_number().over(order))
    for column in PODIUM:
        out = repair.canonical_rules.apply(out, column, None, column)
    return out.select(
        *editions.columns,
        "ranking_wc",
        fb.label(F.col("country"), F.col("edition_year")).alias("wc_name"),
        F.when(F.col("winner") == F.col("country"), 1).otherwise(0).alias("champion_same_country"),
    )


def titles_per_country(summary: DataFrame) -> DataFrame:
    """Titles per competition and canonical winner (in-progress editions under NULL)."""
    return summary.groupBy("competition_id", "winner").agg(F.count(F.lit(1)).alias("total_titles"))


def _runs(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Maximal runs of consecutive ranking_wc values per ``keys``."""
    order = Window.partitionBy(*keys).orderBy("ranking_wc")
    island = F.col("ranking_wc") - F.row_number().over(order)
    return (
        df.withColumn("_island", island)
        .groupBy(*keys, "_island")
        .agg(F.min("edition_year").alias("first_year"), F.max("edition_year").alias("last_year"),
             F.count(F.lit(1)).alias(count_name))
        .drop("_island")
    )


def title_runs(summary: DataFrame) -> DataFrame:
    """Runs of consecutive titles of one canonical winner in a competition."""
    won = summary.where(F.col("winner").isNotNull()).select("competition_id", "winner", "ranking_wc", "edition_year")
    return _runs(won, ["competition_id", "winner"], "titles")


def appearance_streaks(current: DataFrame, summary: DataFrame) -> DataFrame:
    """Runs of consecutive editions in which a team played at least one match."""
    took_part = (
        sides_with_goals(current, "competition_id", "edition_year")
        .where(F.col("team_initials").isNotNull())
        .select("competition_id", "edition_year", "team_initials").distinct()
        .join(summary.select("competition_id", "edition_year", "ranking_wc"), ["competition_id", "edition_year"], "inner")
    )
    return _runs(took_part, ["competition_id", "team_initials"], "editions")


def edition_gap_years(editions: DataFrame) -> DataFrame:
    """Years since the previous edition of the same competition."""
    order = Window.partitionBy("competition_id").orderBy("edition_year")
    previous = F.lag("edition_year").over(order)
    return editions.select("edition_id", "competition_id", "edition_year", previous.alias("previous_year")).withColumn(
        "gap_years", F.col("edition_year") - F.col("previous_year"))


def attendance_parsed(editions: DataFrame) -> DataFrame:
    """Attendance text with dot thousands separators as a whole number."""
    text = F.col("attendance")
    digits = F.trim(F.replace(text, F.lit("."), F.lit("")))
    total = F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("long"))
    return editions.select("edition_id", text.alias("attendance_text"), total.alias("attendance_total")).withColumn(
        "parsed", F.when(F.col("attendance_text").isNotNull(), F.col("attendance_total").isNotNull()))


def edition_attendance(editions: DataFrame, current: DataFrame) -> DataFrame:
    """Reported crowd of each edition against the crowds of its current match reports.

    ``reported_attendance`` is the edition's attendance text read as a whole
    number (NULL when unreadable), ``reported_per_match`` divides it by the
    reported match count; ``counted_attendance`` sums the non-NULL match
    crowds and ``counted_per_match`` divides by the matches that have one.
    """
    parsed = attendance_parsed(editions).select("edition_id", F.col("attendance_total").alias("reported_attendance"))
    counted = current.groupBy("competition_id", "edition_year").agg(
        F.sum("attendance").cast("long").alias("counted_attendance"),
        F.count("attendance").alias("attended_matches"))
    out = editions.select("edition_id", "competition_id", "edition_year", "matches_played").join(
        parsed, "edition_id").join(counted, ["competition_id", "edition_year"], "left")
    attended = F.coalesce(F.col("attended_matches"), F.lit(0).cast("long"))
    return out.select(
        "edition_id", "competition_id", "edition_year", "reported_attendance",
        F.col("matches_played").alias("reported_matches"),
        F.when(F.col("matches_played") > 0, F.col("reported_attendance") / F.col("matches_played"))
        .alias("reported_per_match"),
        "counted_attendance", attended.alias("attended_matches"),
        F.when(attended > 0, F.col("counted_attendance") / attended).alias("counted_per_match"))


def edition_totals_check(editions: DataFrame, current: DataFrame) -> DataFrame:
    """Reported goals and match counts of each edition against its match reports."""
    counted = current.groupBy("competition_id", "edition_year").agg(
        F.count(F.lit(1)).alias("counted_matches"), F.sum(match_goals(current)).cast("long").alias("counted_goals"))
    joined = editions.join(counted, ["competition_id", "edition_year"], "left")
    cg = F.coalesce(F.col("counted_goals"), F.lit(0).cast("long"))
    cm = F.coalesce(F.col("counted_matches"), F.lit(0).cast("long"))
    return joined.select(
        "edition_id", "competition_id", "edition_year", F.col("goals_scored").alias("reported_goals"),
        cg.alias("counted_goals"), F.col("matches_played").alias("reported_matches"), cm.alias("counted_matches"),
        (F.col("goals_scored") == cg).alias("goals_agree"), (F.col("matches_played") == cm).alias("matches_agree"))


def competition_summary(competitions: DataFrame, editions: DataFrame, summary: DataFrame,
                        current: DataFrame) -> DataFrame:
    """One line per competition: editions, champions, matches and goals."""
    ed = editions.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("editions"), F.count("winner").alias("completed"),
        F.min("edition_year").alias("first_year"), F.max("edition_year").alias("last_year"))
    champs = summary.groupBy("competition_id").agg(F.countDistinct("winner").alias("champions"))
    played = current.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(match_goals(current)).cast("long").alias("goals"))
    zero = F.lit(0).cast("long")
    out = (competitions.select("competition_id", "competition_name")
           .join(ed, "competition_id", "left").join(champs, "competition_id", "left").join(played, "competition_id", "left"))
    matches = F.coalesce(F.col("matches"), zero)
    goals = F.coalesce(F.col("goals"), zero)
    return out.select(
        "competition_id", "competition_name", F.coalesce(F.col("editions"), zero).alias("editions"),
        F.coalesce(F.col("completed"), zero).alias("completed"), F.coalesce(F.col("champions"), zero).alias("champions"),
        "first_year", "last_year", matches.alias("matches"), goals.alias("goals"),
        F.when(matches > 0, goals / matches).alias("goals_per_match"))


# --- result SQL ------------------------------------------------------------------

_CANONICAL_PODIUM_CTE = """podium_names AS (
  SELECT winner AS name FROM editions UNION SELECT runners_up FROM editions
  UNION SELECT third FROM editions UNION SELECT fourth FROM editions
), """ + repair_cte("canon", "podium_names", "canonical", "name", None, "{v}")

EDITION_SUMMARY_CTE = f"""{_CANONICAL_PODIUM_CTE},
edition_summary AS (
  SELECT e.edition_id, e.competition_id, e.edition_year, e.country,
    c1.repaired AS winner, c2.repaired AS runners_up, c3.repaired AS third, c4.repaired AS fourth,
    e.goals_scored, e.qualified_teams, e.matches_played, e.attendance,
    CAST(row_number() OVER (PARTITION BY e.competition_id ORDER BY e.edition_year, e.edition_id) AS INTEGER) AS ranking_wc,
    e.country || ' ' || CAST(e.edition_year AS VARCHAR) AS wc_name,
    CASE WHEN c1.repaired = e.country THEN 1 ELSE 0 END AS champion_same_country
  FROM editions e
  LEFT JOIN canon c1 ON c1.name = e.winner
  LEFT JOIN canon c2 ON c2.name = e.runners_up
  LEFT JOIN canon c3 ON c3.name = e.third
  LEFT JOIN canon c4 ON c4.name = e.fourth
)"""

EDITION_SUMMARY_SQL = f"WITH {EDITION_SUMMARY_CTE}\nSELECT * FROM edition_summary"

TITLES_PER_COUNTRY_SQL = f"""WITH {EDITION_SUMMARY_CTE}
SELECT competition_id, winner, count(*) AS total_titles FROM edition_summary GROUP BY competition_id, winner"""

TITLE_RUNS_SQL = f"""WITH {EDITION_SUMMARY_CTE},
won AS (
  SELECT competition_id, winner, edition_year,
    ranking_wc - row_number() OVER (PARTITION BY competition_id, winner ORDER BY ranking_wc) AS island
  FROM edition_summary WHERE winner IS NOT NULL
)
SELECT competition_id, winner, min(edition_year) AS first_year, max(edition_year) AS last_year, count(*) AS titles
FROM won GROUP BY competition_id, winner, island"""

EDITION_GAP_YEARS_SQL = """SELECT edition_id, competition_id, edition_year,
  lag(edition_year) OVER (PARTITION BY competition_id ORDER BY edition_year) AS previous_year,
  edition_year - lag(edition_year) OVER (PARTITION BY competition_id ORDER BY edition_year) AS gap_years
FROM editions"""

ATTENDANCE_PARSED_SQL = """SELECT edition_id, attendance AS attendance_text,
  CASE WHEN regexp_full_match(trim(replace(attendance, '.', '')), '[0-9]+')
       THEN TRY_CAST(trim(replace(attendance, '.', '')) AS BIGINT) END AS attendance_total,
  CASE WHEN attendance IS NULL THEN NULL
       ELSE regexp_full_match(trim(replace(attendance, '.', '')), '[0-9]+')
            AND TRY_CAST(trim(replace(attendance, '.', '')) AS BIGINT) IS NOT NULL END AS parsed
FROM editions"""

EDITION_TOTALS_CHECK_SQL = f"""WITH {CURRENT_MATCHES_CTE},
counted AS (
  SELECT competition_id, edition_year, count(*) AS n,
    CAST(sum(coalesce(home_team_goals, 0) + coalesce(away_team_goals, 0)) AS BIGINT) AS g
  FROM current_matches GROUP BY competition_id, edition_year
)
SELECT e.edition_id, e.competition_id, e.edition_year, e.goals_scored AS reported_goals,
  coalesce(c.g, 0) AS counted_goals, e.matches_played AS reported_matches, coalesce(c.n, 0) AS counted_matches,
  e.goals_scored = coalesce(c.g, 0) AS goals_agree, e.matches_played = coalesce(c.n, 0) AS matches_agree
FROM editions e LEFT JOIN counted c ON c.competition_id = e.competition_id AND c.edition_year = e.edition_year"""

COMPETITION_SUMMARY_SQL = f"""WITH {EDITION_SUMMARY_CTE}, {CURRENT_MATCHES_CTE},
ed AS (
  SELECT competition_id, count(*) AS editions, count(winner) AS completed,
    min(edition_year) AS first_year, max(edition_year) AS last_year
  FROM editions GROUP BY competition_id
),
ch AS (SELECT competition_id, count(DISTINCT winner) AS champions FROM edition_summary GROUP BY competition_id),
pl AS (
  SELECT competition_id, count(*) AS matches,
    CAST(sum(coalesce(home_team_goals, 0) + coalesce(away_team_goals, 0)) AS BIGINT) AS goals
  FROM current_matches GROUP BY competition_id
)
SELECT c.competition_id, c.competition_name, coalesce(ed.editions, 0) AS editions,
  coalesce(ed.completed, 0) AS completed, coalesce(ch.champions, 0) AS champions,
  ed.first_year, ed.last_year, coalesce(pl.matches, 0) AS matches, coalesce(pl.goals, 0) AS goals,
  CASE WHEN coalesce(pl.matches, 0) > 0 THEN pl.goals / pl.matches END AS goals_per_match
FROM competitions c
LEFT JOIN ed ON ed.competition_id = c.competition_id
LEFT JOIN ch ON ch.competition_id = c.competition_id
LEFT JOIN pl ON pl.competition_id = c.competition_id"""

APPEARANCE_STREAKS_SQL = f"""WITH {EDITION_SUMMARY_CTE}, {CURRENT_MATCHES_CTE},
took_part AS (
  SELECT DISTINCT competition_id, edition_year, team_initials FROM (
    SELECT competition_id, edition_year, home_team_initials AS team_initials FROM current_matches
    UNION ALL SELECT competition_id, edition_year, away_team_initials FROM current_matches
  ) WHERE team_initials IS NOT NULL
),
ranked AS (
  SELECT t.competition_id, t.team_initials, t.edition_year, s.ranking_wc,
    s.ranking_wc - row_number() OVER (PARTITION BY t.competition_id, t.team_initials ORDER BY s.ranking_wc) AS island
  FROM took_part t JOIN edition_summary s ON s.competition_id = t.competition_id AND s.edition_year = t.edition_year
)
SELECT competition_id, team_initials, min(edition_year) AS first_year, max(edition_year) AS last_year,
  count(*) AS editions
FROM ranked GROUP BY competition_id, team_initials, island"""

EDITION_ATTENDANCE_SQL = f"""WITH {CURRENT_MATCHES_CTE},
parsed AS (""" + ATTENDANCE_PARSED_SQL + """),
counted AS (
  SELECT competition_id, edition_year, CAST(sum(attendance) AS BIGINT) AS counted_attendance,
    count(attendance) AS attended_matches
  FROM current_matches GROUP BY competition_id, edition_year
)
SELECT e.edition_id, e.competition_id, e.edition_year, p.attendance_total AS reported_attendance,
  e.matches_played AS reported_matches,
  CASE WHEN e.matches_played > 0 THEN p.attendance_total / e.matches_played END AS reported_per_match,
  c.counted_attendance, coalesce(c.attended_matches, 0) AS attended_matches,
  CASE WHEN coalesce(c.attended_matches, 0) > 0 THEN c.counted_attendance / c.attended_matches END
    AS counted_per_match
FROM editions e JOIN parsed p ON p.edition_id = e.edition_id
LEFT JOIN counted c ON c.competition_id = e.competition_id AND c.edition_year = e.edition_year"""
