"""Common table expressions used by the result SQL of the jobs.

The result SQL states, in plain DuckDB-compatible SQL over the raw tables
(registered as views under their table names), what each job must return.
Tests compare every job with its statement. The fragments here are the
shared cleaned views: they are written once so that every statement uses the
same definition of a current match or a distinct appearance.
"""

# Stage rank of a stage label (NULL for unknown labels), as a SQL expression
# over a column named ``stage``.
STAGE_RANK = """CASE
  WHEN starts_with(stage, 'Preliminary') THEN 1
  WHEN starts_with(stage, 'Group') THEN 2
  WHEN stage = 'First round' THEN 3
  WHEN stage = 'Round of 16' THEN 4
  WHEN stage = 'Quarter-finals' THEN 5
  WHEN stage = 'Semi-finals' THEN 6
  WHEN starts_with(stage, 'Match for third') OR starts_with(stage, 'Play-off for thir') OR stage = 'Third place' THEN 7
  WHEN stage = 'Final' THEN 8
END"""

MATCH_COLUMN_LIST = """match_id, round_id, competition_id, edition_year, kickoff, stage, stadium, city,
  home_team_name, home_team_goals, away_team_goals, away_team_name, win_conditions, attendance,
  half_time_home_goals, half_time_away_goals, referee, assistant_1, assistant_2,
  home_team_initials, away_team_initials"""

DISTINCT_MATCHES_CTE = f"""distinct_matches AS (
  SELECT DISTINCT {MATCH_COLUMN_LIST}
  FROM match_reports WHERE match_id IS NOT NULL
)"""

CURRENT_MATCHES_CTE = f"""current_matches AS (
  SELECT {MATCH_COLUMN_LIST}, loaded_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY loaded_at DESC NULLS LAST, round_id DESC NULLS LAST, competition_id DESC NULLS LAST,
        edition_year DESC NULLS LAST, kickoff DESC NULLS LAST, stage DESC NULLS LAST, stadium DESC NULLS LAST,
        city DESC NULLS LAST, home_team_name DESC NULLS LAST, home_team_goals DESC NULLS LAST,
        away_team_goals DESC NULLS LAST, away_team_name DESC NULLS LAST, win_conditions DESC NULLS LAST,
        attendance DESC NULLS LAST, half_time_home_goals DESC NULLS LAST, half_time_away_goals DESC NULLS LAST,
        referee DESC NULLS LAST, assistant_1 DESC NULLS LAST, assistant_2 DESC NULLS LAST,
        home_team_initials DESC NULLS LAST, away_team_initials DESC NULLS LAST) AS rn
    FROM match_reports WHERE match_id IS NOT NULL
  ) WHERE rn = 1
)"""

MATCH_SIDES_CTE = f"""match_sides AS (
  SELECT wc_match_id, competition_id, wc_year, wc_stage, ranking_match, team_name, team_initials, team_goals,
    CASE
      WHEN ranking_match IN (2, 3) OR tok = '' THEN
        CASE WHEN team_goals > other_goals THEN 'W' WHEN team_goals = other_goals THEN 'D' ELSE 'L' END
      WHEN tok IS NULL THEN 'L'
      WHEN team_name = tok THEN 'W'
      ELSE 'L'
    END AS result,
    CASE WHEN length(tok) > 0 THEN CASE WHEN team_name = tok THEN 'W' ELSE 'L' END END AS result_tiebreak
  FROM (
    SELECT match_id AS wc_match_id, competition_id, edition_year AS wc_year, stage AS wc_stage,
      {STAGE_RANK} AS ranking_match, split_part(win_conditions, ' ', 1) AS tok,
      home_team_name AS team_name, home_team_initials AS team_initials,
      home_team_goals AS team_goals, away_team_goals AS other_goals
    FROM distinct_matches
    UNION ALL
    SELECT match_id, competition_id, edition_year, stage, {STAGE_RANK}, split_part(win_conditions, ' ', 1),
      away_team_name, away_team_initials, away_team_goals, home_team_goals
    FROM distinct_matches
  )
)"""

DISTINCT_APPEARANCES_CTE = """distinct_appearances AS (
  SELECT DISTINCT * FROM appearances WHERE match_id IS NOT NULL
)"""

# Every token of every distinct keyed appearance row.
APPEARANCE_TOKENS_CTE = """appearance_tokens AS (
  SELECT match_id, team_initials, player_name, lineup, event, unnest(string_split(event, ' ')) AS token
  FROM distinct_appearances
)"""


def repair_cte(name: str, source: str, target: str, value: str, initials: str | None, fallback: str) -> str:
    """A CTE ``name`` mapping distinct (value, initials) of ``source`` to ``repaired``."""
    init_test = f"(r.team_initials IS NULL OR r.team_initials = k.{initials})" if initials else "r.team_initials IS NULL"
    init_col = f", k.{initials}" if initials else ""
    init_sel = f", {initials}" if initials else ""
    return f"""{name} AS (
  SELECT k.{value}{init_col},
    coalesce((
      SELECT r.replacement FROM name_fixes r
      WHERE r.target = '{target}' AND {init_test} AND (
        (r.match_kind = 'exact' AND k.{value} = r.pattern)
        OR (r.match_kind = 'prefix' AND starts_with(k.{value}, r.pattern))
        OR (r.match_kind = 'contains' AND contains(k.{value}, r.pattern)))
      ORDER BY r.priority LIMIT 1), {fallback.format(v='k.' + value)}) AS repaired
  FROM (SELECT DISTINCT {value}{init_sel} FROM {source}) k
)"""
