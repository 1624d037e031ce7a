"""Knockout bracket consistency: who entered each round, and the final's podium."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.matches import match_sides
from touchline.operators.sql_parts import CURRENT_MATCHES_CTE, MATCH_SIDES_CTE

# Knockout stage ranks in bracket order: round of 16, quarter-finals,
# semi-finals, final (the third-place match is not part of the bracket).
KNOCKOUT_RANKS = [4, 5, 6, 8]


def knockout_bracket_check(current: DataFrame, editions: DataFrame) -> DataFrame:
    """One row per side of each knockout match of the current reports.

    ``previous_rank`` is the edition's preceding knockout round present in
    the data (NULL for its first knockout round); ``came_through`` says
    whether the side's team code won a match of that round (NULL without a
    previous round). For the final, ``podium_agrees`` says whether the
    winner equals the edition's raw winner and the loser its runner-up
    (NULL for other rounds or without an editions row). A side wins when its
    result is 'W' (by goals, or named by the win conditions).
    """
    sides = match_sides(current).where(F.col("ranking_match").isin(*KNOCKOUT_RANKS))
    sides = sides.withColumn("_won", F.col("result") == "W")
    keys = ["competition_id", "wc_year"]
    rounds = sides.select(*keys, "ranking_match").distinct()
    rounds = rounds.withColumn("previous_rank", F.lag("ranking_match").over(
        Window.partitionBy(*keys).orderBy("ranking_match")))
    winners = sides.where(F.col("_won")).select(
        *keys, F.col("ranking_match").alias("previous_rank"), "team_initials").distinct().withColumn("_through", F.lit(True))
    podium = editions.select("competition_id", F.col("edition_year").alias("wc_year"),
                             F.col("winner").alias("_winner"), F.col("runners_up").alias("_runner_up"))
    out = (sides.join(rounds, keys + ["ranking_match"], "left")
           .join(winners, keys + ["previous_rank", "team_initials"], "left")
           .join(podium, keys, "left"))
    came = F.when(F.col("previous_rank").isNotNull(), F.coalesce(F.col("_through"), F.lit(False)))
    expected = F.when(F.col("_won"), F.col("_winner")).otherwise(F.col("_runner_up"))
    agrees = F.when((F.col("ranking_match") == 8) & expected.isNotNull(), F.col("team_name") == expected)
    return out.select(
        "competition_id", F.col("wc_year").alias("edition_year"), F.col("wc_match_id").alias("match_id"),
        F.col("wc_stage").alias("stage"), "ranking_match", "team_initials", "team_name", "_won",
        "previous_rank", came.alias("came_through"), agrees.alias("podium_agrees")).withColumnRenamed("_won", "won")


# --- result SQL ------------------------------------------------------------------

KNOCKOUT_BRACKET_CHECK_SQL = f"""WITH {CURRENT_MATCHES_CTE},
distinct_matches AS (SELECT * EXCLUDE (loaded_at) FROM current_matches),
{MATCH_SIDES_CTE},
ko AS (SELECT *, result = 'W' AS won FROM match_sides WHERE ranking_match IN (4, 5, 6, 8)),
rounds AS (
  SELECT competition_id, wc_year, ranking_match,
    lag(ranking_match) OVER (PARTITION BY competition_id, wc_year ORDER BY ranking_match) AS previous_rank
  FROM (SELECT DISTINCT competition_id, wc_year, ranking_match FROM ko)
),
winners AS (SELECT DISTINCT competition_id, wc_year, ranking_match, team_initials FROM ko WHERE won)
SELECT k.competition_id, k.wc_year AS edition_year, k.wc_match_id AS match_id, k.wc_stage AS stage,
  k.ranking_match, k.team_initials, k.team_name, k.won, r.previous_rank,
  CASE WHEN r.previous_rank IS NOT NULL THEN w.team_initials IS NOT NULL END AS came_through,
  CASE WHEN k.ranking_match = 8 AND (CASE WHEN k.won THEN e.winner ELSE e.runners_up END) IS NOT NULL
       THEN k.team_name = (CASE WHEN k.won THEN e.winner ELSE e.runners_up END) END AS podium_agrees
FROM ko k
LEFT JOIN rounds r ON r.competition_id = k.competition_id AND r.wc_year = k.wc_year
  AND r.ranking_match = k.ranking_match
LEFT JOIN winners w ON w.competition_id = k.competition_id AND w.wc_year = k.wc_year
  AND w.ranking_match = r.previous_rank AND w.team_initials = k.team_initials
LEFT JOIN editions e ON e.competition_id = k.competition_id AND e.edition_year = k.wc_year"""
