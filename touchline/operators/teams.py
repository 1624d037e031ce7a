"""Team-per-edition records and what follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.functions.rules import NameRepair
from touchline.operators.editions import EDITION_SUMMARY_CTE
from touchline.operators.sql_parts import DISTINCT_MATCHES_CTE, MATCH_SIDES_CTE, repair_cte

TEAM_EDITION_COLUMNS = ["competition_id", "wc_name", "wc_year", "wc_country", "team_name", "team_initials",
                        "W", "D", "L", "WT", "LT", "team_goals", "final_stage"]


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def team_editions(sides: DataFrame, editions: DataFrame, repair: NameRepair) -> DataFrame:
    """How each team did in each edition.

    Sides are aggregated per (competition, year, raw team name, initials)
    first; the edition's raw podium and host are joined to the much smaller
    aggregate afterwards. The stage reached compares the raw team name with
    the raw podium; the team name is repaired only after that.
    """
    res, tie = F.col("result"), F.col("result_tiebreak")
    records = sides.groupBy("competition_id", "wc_year", "team_name", "team_initials").agg(
        _count_if(res == "W").alias("W"), _count_if(res == "D").alias("D"), _count_if(res == "L").alias("L"),
        _count_if(tie == "W").alias("WT"), _count_if(tie == "L").alias("LT"),
        F.sum("team_goals").cast("long").alias("team_goals"), F.max("ranking_match").alias("_best_rank"))
    ed = editions.select(
        "competition_id", F.col("edition_year").alias("wc_year"), F.col("country").alias("wc_country"),
        *[F.col(c).alias(f"_p_{c}") for c in ("winner", "runners_up", "third", "fourth")])
    joined = records.join(ed, ["competition_id", "wc_year"], "left")
    podium = {c: F.col(f"_p_{c}") for c in ("winner", "runners_up", "third", "fourth")}
    staged = joined.withColumn("final_stage", fb.final_stage(F.col("_best_rank"), F.col("team_name"), podium)).withColumn(
        "wc_name", fb.label(F.col("wc_country"), F.col("wc_year")))
    repaired = repair.team_rules.apply(staged, "team_name", "team_initials", "team_name")
    return repaired.select(*TEAM_EDITION_COLUMNS)


def final_stage_matrix(teams: DataFrame) -> DataFrame:
    """Per repaired team name, how many editions ended at each stage."""
    stage = F.col("final_stage")
    columns = [("champion", "Champion"), ("runner_up", "Runner Up"), ("third_place", "Third Place"),
               ("fourth_place", "Fourth Place"), ("quarter_finals", "Quarter Finals"), ("round_of_16", "Round of 16"),
               ("group_stage", "Group Stage")]
    aggs = [F.count(F.lit(1)).alias("editions")] + [_count_if(stage == lit).alias(name) for name, lit in columns]
    aggs.append(_count_if(stage.isNull()).alias("unplaced"))
    return teams.groupBy("team_name").agg(*aggs)


def _ranked_teams(teams: DataFrame, summary: DataFrame, repair: NameRepair) -> DataFrame:
    canon = repair.canonical_rules.apply(teams, "team_name", "team_initials", "team_name")
    ranks = summary.select("competition_id", F.col("edition_year").alias("wc_year"), "ranking_wc")
    return canon.join(ranks, ["competition_id", "wc_year"], "left")


def _last_ordinal(summary: DataFrame, last_edition: int | None = None) -> DataFrame:
    """Highest edition ordinal per competition, or a fixed ordinal when given."""
    last = F.max("ranking_wc") if last_edition is None else F.lit(last_edition)
    return summary.groupBy("competition_id").agg(last.alias("_last_wc"))


def champion_followup(teams: DataFrame, summary: DataFrame, repair: NameRepair,
                      last_edition: int | None = None) -> DataFrame:
    """How each champion did in the next edition of the same competition.

    With no next-edition row, the status is 'No WC Available' past the
    competition's last edition (its highest ordinal, or ``last_edition``
    when given) and 'Not Qualified' otherwise.
    """
    ranked = _ranked_teams(teams, summary, repair)
    champs = ranked.where(F.col("final_stage") == "Champion").withColumn("_next_wc", F.col("ranking_wc") + 1)
    nxt = ranked.select(F.col("competition_id").alias("_next_comp"), F.col("team_name").alias("_next_team"),
                        F.col("ranking_wc").alias("_next_rank"), F.col("final_stage").alias("_next_stage"),
                        F.lit(True).alias("_found"))
    joined = champs.join(
        nxt,
        (champs["competition_id"] == nxt["_next_comp"]) & (champs["_next_wc"] == nxt["_next_rank"])
        & (champs["team_name"] == nxt["_next_team"]),
        "left")
    joined = joined.join(_last_ordinal(summary, last_edition), "competition_id", "left")
    status = (F.when(F.col("_found"), F.col("_next_stage"))
              .when(F.col("_next_wc") > F.col("_last_wc"), F.lit("No WC Available"))
              .otherwise(F.lit("Not Qualified")))
    return joined.select("competition_id", "team_name", "WT", "team_goals", "wc_name", "wc_year", "final_stage",
                         status.alias("final_stage_next_wc"))


def champion_next_appearance(teams: DataFrame, summary: DataFrame, repair: NameRepair) -> DataFrame:
    """For each champion, the next edition it actually played, however much later.

    The next ordinal of a team is found with ``lead`` over the team's distinct
    ordinals in the competition, then joined back by equality, so no
    champion is paired with all of its team's later editions.
    """
    ranked = _ranked_teams(teams, summary, repair)
    keys = ["competition_id", "team_name"]
    ordinals = ranked.where(F.col("ranking_wc").isNotNull()).select(*keys, "ranking_wc").distinct()
    ordinals = ordinals.withColumn(
        "_next_r", F.lead("ranking_wc").over(Window.partitionBy(*keys).orderBy("ranking_wc")))
    champs = ranked.where(F.col("final_stage") == "Champion").select(*keys, "wc_year", "ranking_wc")
    champs = champs.join(ordinals, keys + ["ranking_wc"], "left")
    later = ranked.select(*keys, F.col("ranking_wc").alias("_next_r"), F.col("wc_year").alias("next_year"),
                          F.col("final_stage").alias("next_final_stage"))
    out = champs.join(later, keys + ["_next_r"], "left").join(_last_ordinal(summary), "competition_id", "left")
    missed = F.when(F.col("_next_r").isNotNull(), F.col("_next_r") - F.col("ranking_wc") - 1).otherwise(
        F.col("_last_wc") - F.col("ranking_wc"))
    return out.select("competition_id", "team_name", "wc_year", "next_year", "next_final_stage",
                      missed.cast("int").alias("editions_missed"))


# --- result SQL ------------------------------------------------------------------

TEAM_EDITIONS_CTE = f"""{DISTINCT_MATCHES_CTE}, {MATCH_SIDES_CTE},
records AS (
  SELECT competition_id, wc_year, team_name, team_initials,
    count(*) FILTER (WHERE result = 'W') AS "W", count(*) FILTER (WHERE result = 'D') AS "D",
    count(*) FILTER (WHERE result = 'L') AS "L", count(*) FILTER (WHERE result_tiebreak = 'W') AS "WT",
    count(*) FILTER (WHERE result_tiebreak = 'L') AS "LT", CAST(sum(team_goals) AS BIGINT) AS team_goals,
    max(ranking_match) AS best_rank
  FROM match_sides GROUP BY competition_id, wc_year, team_name, team_initials
), """ + repair_cte("team_fix", "records", "team", "team_name", "team_initials", "{v}") + """,
team_editions AS (
  SELECT r.competition_id, e.country || ' ' || CAST(r.wc_year AS VARCHAR) AS wc_name, r.wc_year,
    e.country AS wc_country, coalesce(f.repaired, r.team_name) AS team_name, r.team_initials,
    r."W", r."D", r."L", r."WT", r."LT", r.team_goals,
    CASE WHEN r.best_rank IN (1, 2, 3) THEN 'Group Stage'
         WHEN r.best_rank = 4 THEN 'Round of 16'
         WHEN r.best_rank = 5 THEN 'Quarter Finals'
         WHEN r.best_rank IN (6, 7, 8) THEN
           CASE WHEN e.winner = r.team_name THEN 'Champion' WHEN e.runners_up = r.team_name THEN 'Runner Up'
                WHEN e.third = r.team_name THEN 'Third Place' WHEN e.fourth = r.team_name THEN 'Fourth Place' END
    END AS final_stage
  FROM records r
  LEFT JOIN editions e ON e.competition_id = r.competition_id AND e.edition_year = r.wc_year
  LEFT JOIN team_fix f ON f.team_name = r.team_name AND f.team_initials IS NOT DISTINCT FROM r.team_initials
)"""

TEAM_EDITIONS_SQL = f"WITH {TEAM_EDITIONS_CTE}\nSELECT * FROM team_editions"

FINAL_STAGE_MATRIX_SQL = f"""WITH {TEAM_EDITIONS_CTE}
SELECT team_name, count(*) AS editions,
  count(*) FILTER (WHERE final_stage = 'Champion') AS champion,
  count(*) FILTER (WHERE final_stage = 'Runner Up') AS runner_up,
  count(*) FILTER (WHERE final_stage = 'Third Place') AS third_place,
  count(*) FILTER (WHERE final_stage = 'Fourth Place') AS fourth_place,
  count(*) FILTER (WHERE final_stage = 'Quarter Finals') AS quarter_finals,
  count(*) FILTER (WHERE final_stage = 'Round of 16') AS round_of_16,
  count(*) FILTER (WHERE final_stage = 'Group Stage') AS group_stage,
  count(*) FILTER (WHERE final_stage IS NULL) AS unplaced
FROM team_editions GROUP BY team_name"""

_RANKED_TEAMS_CTE = f"""{TEAM_EDITIONS_CTE}, {EDITION_SUMMARY_CTE},
""" + repair_cte("team_canon", "team_editions", "canonical", "team_name", "team_initials", "{v}") + """,
ranked AS (
  SELECT t.competition_id, c.repaired AS team_name, t."WT", t.team_goals, t.wc_name, t.wc_year, t.final_stage,
    s.ranking_wc
  FROM team_editions t
  LEFT JOIN team_canon c ON c.team_name IS NOT DISTINCT FROM t.team_name
    AND c.team_initials IS NOT DISTINCT FROM t.team_initials
  LEFT JOIN edition_summary s ON s.competition_id = t.competition_id AND s.edition_year = t.wc_year
),
last_wc AS (SELECT competition_id, max(ranking_wc) AS last_wc FROM edition_summary GROUP BY competition_id)"""

CHAMPION_FOLLOWUP_SQL = f"""WITH {_RANKED_TEAMS_CTE}
SELECT a.competition_id, a.team_name, a."WT", a.team_goals, a.wc_name, a.wc_year, a.final_stage,
  CASE WHEN b.competition_id IS NOT NULL THEN b.final_stage
       WHEN a.ranking_wc + 1 > l.last_wc THEN 'No WC Available' ELSE 'Not Qualified' END AS final_stage_next_wc
FROM ranked a
LEFT JOIN ranked b ON b.competition_id = a.competition_id AND b.ranking_wc = a.ranking_wc + 1
  AND b.team_name = a.team_name
LEFT JOIN last_wc l ON l.competition_id = a.competition_id
WHERE a.final_stage = 'Champion'"""

CHAMPION_NEXT_APPEARANCE_SQL = f"""WITH {_RANKED_TEAMS_CTE},
champs AS (
  SELECT a.competition_id, a.team_name, a.wc_year, a.ranking_wc,
    (SELECT min(b.ranking_wc) FROM ranked b WHERE b.competition_id = a.competition_id
       AND b.team_name = a.team_name AND b.ranking_wc > a.ranking_wc) AS next_r
  FROM ranked a WHERE a.final_stage = 'Champion'
)
SELECT c.competition_id, c.team_name, c.wc_year, b.wc_year AS next_year, b.final_stage AS next_final_stage,
  CAST(CASE WHEN c.next_r IS NOT NULL THEN c.next_r - c.ranking_wc - 1 ELSE l.last_wc - c.ranking_wc END AS INTEGER)
    AS editions_missed
FROM champs c
LEFT JOIN ranked b ON b.competition_id = c.competition_id AND b.team_name = c.team_name AND b.ranking_wc = c.next_r
LEFT JOIN last_wc l ON l.competition_id = c.competition_id"""
