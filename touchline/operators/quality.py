"""Validation of landed rows: quarantines with the first rule a row breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.operators.sql_parts import STAGE_RANK

# Event tokens: a known code, one to three digits, then an apostrophe.
EVENT_TOKEN_PATTERN = r"^(G|P|OG|MP|Y|R|RSY|IH|OH)[0-9]{1,3}'\z"


def _first_reason(rules: list[tuple[str, object]]):
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def match_report_reason(reports: DataFrame):
    """The first validation rule a match report breaks, or NULL."""
    hg, ag = F.col("home_team_goals"), F.col("away_team_goals")
    hh, ha = F.col("half_time_home_goals"), F.col("half_time_away_goals")
    rules = [
        ("no_match_id", F.col("match_id").isNull()),
        ("no_score", hg.isNull() | ag.isNull()),
        ("negative_score", (hg < 0) | (ag < 0) | (hh < 0) | (ha < 0)),
        ("unknown_stage", fb.stage_rank(F.col("stage")).isNull()),
        ("halftime_exceeds", (hh > hg) | (ha > ag)),
        ("same_team", F.col("home_team_initials") == F.col("away_team_initials")),
        ("unknown_edition", F.col("_edition_known").isNull()),
    ]
    return _first_reason(rules)


def validate_match_reports(match_reports: DataFrame, editions: DataFrame) -> DataFrame:
    """Every match report with ``reason`` (NULL when it passes all rules)."""
    known = editions.select("competition_id", "edition_year").distinct().withColumn("_edition_known", F.lit(True))
    joined = match_reports.join(known, ["competition_id", "edition_year"], "left")
    return joined.withColumn("reason", match_report_reason(joined)).drop("_edition_known")


def quarantine_match_reports(match_reports: DataFrame, editions: DataFrame) -> DataFrame:
    return validate_match_reports(match_reports, editions).where(F.col("reason").isNotNull()).select(
        "match_id", "loaded_at", "reason")


def appearance_reason():
    """The first validation rule an appearance row breaks, or NULL."""
    bad_token = F.exists(fb.event_tokens(F.col("event")),
                         lambda t: (t != F.lit("")) & ~t.rlike(EVENT_TOKEN_PATTERN))
    rules = [
        ("no_match_id", F.col("match_id").isNull()),
        ("bad_lineup", F.coalesce(~F.col("lineup").isin("S", "N"), F.lit(True))),
        ("bad_event", F.coalesce(bad_token, F.lit(False))),
    ]
    return _first_reason(rules)


def validate_appearances(appearances: DataFrame) -> DataFrame:
    return appearances.withColumn("reason", appearance_reason())


def quarantine_appearances(appearances: DataFrame) -> DataFrame:
    return validate_appearances(appearances).where(F.col("reason").isNotNull()).select(
        "match_id", "team_initials", "player_name", "event", "reason")


def orphan_appearances(appearances: DataFrame, match_reports: DataFrame) -> DataFrame:
    """Appearance rows that cannot be tied to a reported match side.

    The side codes of every reported match are gathered per match id (a
    handful per match) and joined to the keyed appearances once. Rows without
    a match id cannot match and skip the join, so they never pile up in one
    shuffle partition.
    """
    codes = (match_reports.where(F.col("match_id").isNotNull())
             .select("match_id", F.explode(F.array("home_team_initials", "away_team_initials")).alias("_code"))
             .groupBy("match_id").agg(F.collect_set("_code").alias("_codes")))
    keyed = appearances.where(F.col("match_id").isNotNull()).join(codes, "match_id", "left")
    reason = (F.when(F.col("_codes").isNull(), F.lit("unknown_match"))
              .when(~F.coalesce(F.array_contains(F.col("_codes"), F.col("team_initials")), F.lit(False)),
                    F.lit("unknown_side")))
    keyed = keyed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*appearances.columns, "reason")
    keyless = appearances.where(F.col("match_id").isNull()).withColumn("reason", F.lit("no_match_id"))
    return keyed.unionByName(keyless)


# --- result SQL ------------------------------------------------------------------

QUARANTINE_MATCH_REPORTS_SQL = f"""SELECT match_id, loaded_at, reason FROM (
  SELECT m.match_id, m.loaded_at, CASE
    WHEN m.match_id IS NULL THEN 'no_match_id'
    WHEN m.home_team_goals IS NULL OR m.away_team_goals IS NULL THEN 'no_score'
    WHEN m.home_team_goals < 0 OR m.away_team_goals < 0 OR m.half_time_home_goals < 0
      OR m.half_time_away_goals < 0 THEN 'negative_score'
    WHEN ({STAGE_RANK.replace("stage", "m.stage")}) IS NULL THEN 'unknown_stage'
    WHEN m.half_time_home_goals > m.home_team_goals OR m.half_time_away_goals > m.away_team_goals
      THEN 'halftime_exceeds'
    WHEN m.home_team_initials = m.away_team_initials THEN 'same_team'
    WHEN NOT EXISTS (SELECT 1 FROM editions e WHERE e.competition_id = m.competition_id
                     AND e.edition_year = m.edition_year) THEN 'unknown_edition'
  END AS reason
  FROM match_reports m
) WHERE reason IS NOT NULL"""

QUARANTINE_APPEARANCES_SQL = """SELECT match_id, team_initials, player_name, event, reason FROM (
  SELECT *, CASE
    WHEN match_id IS NULL THEN 'no_match_id'
    WHEN lineup IS NULL OR lineup NOT IN ('S', 'N') THEN 'bad_lineup'
    WHEN coalesce(list_bool_or(list_transform(string_split(event, ' '),
           lambda t: t <> '' AND NOT regexp_full_match(t, '(G|P|OG|MP|Y|R|RSY|IH|OH)[0-9]{1,3}'''))), false)
      THEN 'bad_event'
  END AS reason
  FROM appearances
) WHERE reason IS NOT NULL"""

ORPHAN_APPEARANCES_SQL = """SELECT a.*, CASE
    WHEN a.match_id IS NULL THEN 'no_match_id'
    WHEN NOT EXISTS (SELECT 1 FROM match_reports m WHERE m.match_id = a.match_id) THEN 'unknown_match'
    ELSE 'unknown_side'
  END AS reason
FROM appearances a
WHERE a.match_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM match_reports m WHERE m.match_id = a.match_id
                  AND (m.home_team_initials = a.team_initials OR m.away_team_initials = a.team_initials))"""
