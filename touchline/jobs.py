"""Query entry points: each takes a session and the folder of raw tables.

Every function reads the raw tables it needs (``<root>/<table>.parquet``) with
their declared schemas and returns the result as a lazy DataFrame. Jobs that
write tables (landing, refresh, upserts, streams) keep their written tables in
the session's lake root (see ``touchline.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.rules import NameRepair
from touchline.operators import audits as au
from touchline.operators import brackets as br
from touchline.operators import editions as ed
from touchline.operators import events as ev
from touchline.operators import graphs as gr
from touchline.operators import matches as mt
from touchline.operators import models as ml
from touchline.operators import names as nm
from touchline.operators import partners as pa
from touchline.operators import players as pl
from touchline.operators import quality as qa
from touchline.operators import ratings as rt
from touchline.operators import sketches as sk
from touchline.operators import strengths as st
from touchline.operators import teams as tm
from touchline.operators import timelines as tl
from touchline.plans import changes as ch
from touchline.plans import incremental as inc
from touchline.plans import pipeline as pipe
from touchline.sources.landing import land
from touchline.sources.tables import Tables


class Context:
    """Raw tables and the shared intermediate tables of one job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.t = Tables(spark, root)
        self._repair = None

    @property
    def repair(self) -> NameRepair:
        if self._repair is None:
            self._repair = NameRepair(self.t.name_fixes)
        return self._repair

    def distinct_matches(self) -> DataFrame:
        return mt.distinct_matches(self.t.match_reports)

    def current(self) -> DataFrame:
        return mt.current_match_reports(self.t.match_reports)

    def sides(self) -> DataFrame:
        return mt.match_sides(self.distinct_matches())

    def summary(self) -> DataFrame:
        return ed.edition_summary(self.t.editions, self.repair)

    def team_editions(self) -> DataFrame:
        return tm.team_editions(self.sides(), self.t.editions, self.repair)

    def edition_scorers(self) -> DataFrame:
        return ev.edition_scorers(self.t.appearances, self.sides(), self.t.editions, self.repair)


# --- landing and the layered pipeline ------------------------------------------

def land_editions(spark: SparkSession, root: str) -> DataFrame:
    """Land the edition summary file in the raw zone, unchanged."""
    return land(spark, root, "editions", pipe.lake_for(spark, root))


def land_match_reports(spark: SparkSession, root: str) -> DataFrame:
    """Land the match reports in the raw zone, blanks, repeats and keyless rows kept."""
    return land(spark, root, "match_reports", pipe.lake_for(spark, root))


def land_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Land the appearance rows in the raw zone, unchanged."""
    return land(spark, root, "appearances", pipe.lake_for(spark, root))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild raw, transformed and output layers; one row per written dataset."""
    return pipe.run_full_refresh(spark, root, pipe.lake_for(spark, root))


def published_changes(spark: SparkSession, root: str, since: str = "2025-03-01 00:00:00") -> DataFrame:
    """Rows of the published scorer and champion tables that reports landed from ``since`` on have changed."""
    c = Context(spark, root)
    return ch.published_changes(c.t.editions, c.t.match_reports, c.t.appearances, c.repair, since)


# --- edition tables -------------------------------------------------------------

def edition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Written as the transformed edition table and republished as the general output."""
    lake = pipe.lake_for(spark, root)
    written = pipe.publish(lake, Context(spark, root).summary(), f"{pipe.TRANSFORMED}/edition_summary")
    pipe.publish(lake, written, f"{pipe.OUTPUTS}/edition_summary")
    return written


def titles_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Titles per competition and canonical winner; in-progress editions count under NULL."""
    return ed.titles_per_country(Context(spark, root).summary())


def title_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive titles of one canonical winner in a competition."""
    return ed.title_runs(Context(spark, root).summary())


def edition_gap_years(spark: SparkSession, root: str) -> DataFrame:
    """Years since the previous edition of the same competition."""
    return ed.edition_gap_years(Tables(spark, root).editions)


def attendance_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Edition attendance text with dot thousands separators read as a whole number."""
    return ed.attendance_parsed(Tables(spark, root).editions)


def edition_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Reported crowd of each edition against the crowds of its current match reports."""
    c = Context(spark, root)
    return ed.edition_attendance(c.t.editions, c.current())


def edition_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Reported goals and match counts of each edition against its current match reports."""
    c = Context(spark, root)
    return ed.edition_totals_check(c.t.editions, c.current())


def competition_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per competition: editions, completed editions, champions, matches and goals."""
    c = Context(spark, root)
    return ed.competition_summary(c.t.competitions, c.t.editions, c.summary(), c.current())


def appearance_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive editions in which a team played at least one match."""
    c = Context(spark, root)
    return ed.appearance_streaks(c.current(), c.summary())


# --- match tables ---------------------------------------------------------------

def distinct_matches(spark: SparkSession, root: str) -> DataFrame:
    """Keyed match reports, one row per distinct version (loaded_at ignored)."""
    return Context(spark, root).distinct_matches()


def current_match_reports(spark: SparkSession, root: str) -> DataFrame:
    """Upsert all match reports into the curated match table and return it."""
    lake = pipe.lake_for(spark, root)
    stored = lake.read(inc.CURATED_MATCHES) if lake.exists(inc.CURATED_MATCHES) else None
    merged = inc.merge_current(stored, Tables(spark, root).match_reports)
    return pipe.publish(lake, merged, inc.CURATED_MATCHES)


def incremental_team_editions(spark: SparkSession, root: str) -> DataFrame:
    """Replay match reports in yearly loaded_at batches into the team table."""
    c = Context(spark, root)
    lake = pipe.lake_for(spark, root)
    job = inc.IncrementalTeamEditions(spark, pipe.Lake(spark, f"{lake.root}/incremental"), c.t.editions, c.repair)
    reports = c.t.match_reports
    return job.run(reports, inc.monthly_boundaries(reports, 12))


def match_sides(spark: SparkSession, root: str) -> DataFrame:
    """A home and an away row per cleaned match, with stage rank, result and tie-break result."""
    return Context(spark, root).sides()


def stage_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every stage label seen with its rank and match counts; unknown labels get no rank."""
    return mt.stage_label_audit(Context(spark, root).distinct_matches())


def repaired_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Each (team name, code) pair of the match reports with its repaired name and row count."""
    c = Context(spark, root)
    return pl.repaired_team_names(mt.team_name_pairs(c.t.match_reports), c.repair)


def group_standings(spark: SparkSession, root: str) -> DataFrame:
    """Group tables per edition and group from the current match reports."""
    return mt.group_standings(Context(spark, root).current())


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """All-time record of every pair of teams that have met."""
    return mt.head_to_head(Context(spark, root).current())


def team_all_time_records(spark: SparkSession, root: str) -> DataFrame:
    """Each team's editions, matches, wins, draws, losses and goals over all competitions."""
    return mt.team_all_time_records(Context(spark, root).current())


def comeback_wins(spark: SparkSession, root: str) -> DataFrame:
    """Matches won by the side that trailed at half-time."""
    return mt.comeback_wins(Context(spark, root).current())


def scoreline_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each final score occurs per competition, higher score first."""
    return mt.scoreline_frequencies(Context(spark, root).current())


def stadium_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Matches, total, average and largest crowds per venue."""
    return mt.stadium_attendance(Context(spark, root).current())


def goals_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Goals and matches by competition, edition and stage, with subtotals and a grand total."""
    return mt.goals_rollup(Context(spark, root).current())


def knockout_decisions(spark: SparkSession, root: str) -> DataFrame:
    """How each level match was decided (extra time or penalties), read from the win-conditions text."""
    return mt.knockout_decisions(Context(spark, root).current())


def landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Minutes between kick-off and landing of each current match report."""
    return mt.landing_lag(Context(spark, root).current())


def host_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Win rates of host sides against all other sides, per competition."""
    c = Context(spark, root)
    return mt.host_advantage(c.current(), c.t.editions)


def team_rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Points from each team's last five matches, this one included."""
    return mt.team_rolling_form(Context(spark, root).current())


# --- team tables ----------------------------------------------------------------

def team_editions(spark: SparkSession, root: str) -> DataFrame:
    """Written as the transformed team table."""
    teams = Context(spark, root).team_editions()
    return pipe.publish(pipe.lake_for(spark, root), teams, f"{pipe.TRANSFORMED}/team_editions")


def final_stage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per repaired team name, how many editions ended at each stage."""
    return tm.final_stage_matrix(Context(spark, root).team_editions())


def champion_followup(spark: SparkSession, root: str) -> DataFrame:
    """Published as the team output."""
    c = Context(spark, root)
    out = tm.champion_followup(c.team_editions(), c.summary(), c.repair)
    return pipe.publish(pipe.lake_for(spark, root), out, f"{pipe.OUTPUTS}/champion_followup")


def champion_next_appearance(spark: SparkSession, root: str) -> DataFrame:
    """For each champion, the next edition it actually played and how it did there."""
    c = Context(spark, root)
    return tm.champion_next_appearance(c.team_editions(), c.summary(), c.repair)


# --- player events ----------------------------------------------------------------

def event_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each keyed appearance's event string, classified as goal / penalty goal."""
    return ev.event_tokens(Tables(spark, root).appearances)


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Event tokens tied to their match side, each distinct row once; the input of the scorer sums."""
    c = Context(spark, root)
    return ev.distinct_events(c.t.appearances, c.sides())


def edition_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Written as the transformed scorer table."""
    return pipe.publish(pipe.lake_for(spark, root), Context(spark, root).edition_scorers(),
                        f"{pipe.TRANSFORMED}/edition_scorers")


def career_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Published as the scorer output."""
    out = ev.career_scorers(Context(spark, root).edition_scorers())
    return pipe.publish(pipe.lake_for(spark, root), out, f"{pipe.OUTPUTS}/career_scorers")


def top_scorer_per_edition(spark: SparkSession, root: str) -> DataFrame:
    """The leading scorer or scorers of each edition, ties kept."""
    return ev.top_scorer_per_edition(Context(spark, root).edition_scorers())


def top_scorers_per_competition(spark: SparkSession, root: str) -> DataFrame:
    """The ten leading scorers of each competition, ties at the boundary kept."""
    return ev.top_scorers_per_competition(Context(spark, root).edition_scorers())


def fastest_goals(spark: SparkSession, root: str) -> DataFrame:
    """The earliest goals of each competition, a top ten with ties kept."""
    c = Context(spark, root)
    return ev.fastest_goals(c.t.appearances, c.current())


def hat_tricks(spark: SparkSession, root: str) -> DataFrame:
    """Matches in which a player scored three or more goals, with the minutes."""
    c = Context(spark, root)
    return ev.hat_tricks(c.t.appearances, c.current())


def penalty_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Penalties scored and missed per team code, with the conversion rate."""
    return ev.penalty_conversion(Tables(spark, root).appearances)


def discipline_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Cautions and dismissals per team and edition."""
    c = Context(spark, root)
    return ev.discipline_by_team(c.t.appearances, c.current())


def player_discipline(spark: SparkSession, root: str) -> DataFrame:
    """Cards per team code and repaired player name."""
    c = Context(spark, root)
    return ev.player_discipline(c.t.appearances, c.repair)


def bench_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals by starters, by substitutes and by others, per competition."""
    c = Context(spark, root)
    return ev.bench_goals(c.t.appearances, c.current())


def goals_by_minute_band(spark: SparkSession, root: str) -> DataFrame:
    """Goals per fifteen-minute band of the match, per competition."""
    c = Context(spark, root)
    return ev.goals_by_minute_band(c.t.appearances, c.current())


def referee_card_rates(spark: SparkSession, root: str) -> DataFrame:
    """Matches, cards, goals and seasons per referee."""
    c = Context(spark, root)
    return ev.referee_card_rates(c.current(), c.t.appearances)


def match_goal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each side's reported score against the goals in its players' event strings."""
    c = Context(spark, root)
    return ev.match_goal_reconciliation(c.current(), c.t.appearances)


# --- players and coaches ------------------------------------------------------------

def repaired_player_names(spark: SparkSession, root: str) -> DataFrame:
    """Each (player name, team code) pair with its repaired name."""
    c = Context(spark, root)
    return pl.repaired_player_names(c.t.appearances, c.repair)


def most_capped_players(spark: SparkSession, root: str) -> DataFrame:
    """Matches played (started or came on) per team and repaired player, ranked."""
    c = Context(spark, root)
    return pl.most_capped_players(c.t.appearances, c.repair)


def player_career_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last year, editions and matches of each player for a team."""
    c = Context(spark, root)
    return pl.player_career_span(c.t.appearances, c.current(), c.repair)


def coach_records(spark: SparkSession, root: str) -> DataFrame:
    """Each coach's results with each team."""
    c = Context(spark, root)
    return pl.coach_records(c.t.appearances, c.current())


def coach_tenures(spark: SparkSession, root: str) -> DataFrame:
    """Spells of a coach in charge of a team: runs of consecutive matches."""
    c = Context(spark, root)
    return pl.coach_tenures(c.t.appearances, c.current())


def player_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes on the pitch and goals of each player per edition."""
    c = Context(spark, root)
    return tl.player_minutes(c.t.appearances, c.current(), c.repair)


def teammate_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes that each two players of a team spent on the pitch together."""
    c = Context(spark, root)
    return pa.teammate_minutes(c.t.appearances, c.current(), c.repair)


def scoring_partners(spark: SparkSession, root: str) -> DataFrame:
    """Sets of teammates who often score in the same matches."""
    c = Context(spark, root)
    return pa.scoring_partners(c.t.appearances, c.repair)


# --- timelines and audits -----------------------------------------------------------

def score_progression(spark: SparkSession, root: str) -> DataFrame:
    """How the score of each match developed, by minute."""
    c = Context(spark, root)
    return tl.score_progression(c.t.appearances, c.current())


def match_report_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each match report with the time it was valid."""
    return tl.match_report_history(Tables(spark, root).match_reports)


def appearance_report_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version of its match report that was valid when each appearance row landed."""
    t = Tables(spark, root)
    return tl.appearance_report_versions(t.appearances, t.match_reports)


def first_goal_curve(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a match is still without a goal after each minute, by rank of its stage."""
    c = Context(spark, root)
    return tl.first_goal_curve(c.t.appearances, c.current())


def turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Matches in which a side was two or more goals behind and later took the lead."""
    c = Context(spark, root)
    return tl.turnarounds(c.t.appearances, c.current())


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, different values and damaged text in every column of the raw tables."""
    t = Tables(spark, root)
    return au.column_profile({name: getattr(t, name) for name in ("editions", "match_reports", "appearances")})


def squad_registration_check(spark: SparkSession, root: str) -> DataFrame:
    """Players listed for matches against the squad lists of their teams."""
    c = Context(spark, root)
    return au.squad_registration_check(c.t.appearances, c.current(), c.t.squad_lists)


# --- validation ---------------------------------------------------------------------

def quarantine_match_reports(spark: SparkSession, root: str) -> DataFrame:
    """Validate match reports: passing rows to the validated table, failing rows to quarantine.

    Each table has its own pass over the reports, since checking a row again costs less than storing it in between.
    """
    t = Tables(spark, root)
    lake = pipe.lake_for(spark, root)
    checked = qa.validate_match_reports(t.match_reports, t.editions)
    pipe.publish(lake, checked.where(F.col("reason").isNull()).drop("reason"), "validated/match_reports")
    out = pipe.publish(lake, checked.where(F.col("reason").isNotNull()), "quarantine/match_reports")
    return out.select("match_id", "loaded_at", "reason")


def quarantine_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Validate appearance rows: passing rows to the validated table, failing rows to quarantine, in one pass each."""
    lake = pipe.lake_for(spark, root)
    checked = qa.validate_appearances(Tables(spark, root).appearances)
    pipe.publish(lake, checked.where(F.col("reason").isNull()).drop("reason"), "validated/appearances")
    out = pipe.publish(lake, checked.where(F.col("reason").isNotNull()), "quarantine/appearances")
    return out.select("match_id", "team_initials", "player_name", "event", "reason")


def orphan_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Appearance rows not tied to a reported match side, written to a quarantine table."""
    t = Tables(spark, root)
    return pipe.publish(pipe.lake_for(spark, root), qa.orphan_appearances(t.appearances, t.match_reports),
                        "quarantine/orphan_appearances")


# --- graphs and ratings ---------------------------------------------------------------

def opponent_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of team codes linked by having played each other, directly or through others."""
    return gr.opponent_components(Context(spark, root).current())


def result_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Trios of teams that lead one another in a circle in their all-time records."""
    return gr.result_cycles(mt.head_to_head(Context(spark, root).current()))


def team_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Strength of every team by paired comparison, whatever the order of the matches."""
    return st.team_strengths(Context(spark, root).current())


def team_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of teams on the graph where losing passes credit to the winner."""
    return gr.team_pagerank(Context(spark, root).current())


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each team's Elo rating after replaying all matches in kick-off order."""
    return rt.team_elo_ratings(Context(spark, root).current(), pipe.lake_for(spark, root))


def elo_upsets(spark: SparkSession, root: str) -> DataFrame:
    """Matches won by the side rated lower going into the match."""
    return rt.elo_upsets(Context(spark, root).current(), pipe.lake_for(spark, root))


# --- estimates and samples ------------------------------------------------------------

def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per competition (within 5%), with exact matched row counts."""
    c = Context(spark, root)
    return sk.approx_distinct_players(c.t.appearances, c.current())


def approx_attendance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile match attendance per competition."""
    return sk.approx_attendance_quantiles(Context(spark, root).current())


def heavy_hitter_scorers(spark: SparkSession, root: str) -> DataFrame:
    """The top twenty scorers overall, ties at the boundary kept."""
    return sk.heavy_hitter_scorers(Tables(spark, root).appearances)


def match_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of current matches, independent per match."""
    return sk.match_sample(Context(spark, root).current())


# --- models ------------------------------------------------------------------------------

def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Home win / draw / away win probabilities for matches from 2018 on, from both teams' earlier records."""
    return ml.match_outcome_model(Context(spark, root).current())


def title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Each team's chance to win its edition, judged after the group stage, for editions from 2018 on."""
    return st.title_odds(Context(spark, root).current())


def goal_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a starting player scores, from earlier matches only."""
    c = Context(spark, root)
    return ml.goal_propensity_model(c.t.appearances, c.current())


# --- bracket and name checks ----------------------------------------------------------------

def knockout_bracket_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each knockout side came through the previous round, and the final against the podium."""
    c = Context(spark, root)
    return br.knockout_bracket_check(c.current(), c.t.editions)


def player_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of raw spellings of one player within a team code."""
    return nm.player_name_clusters(Tables(spark, root).appearances)


def name_rule_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Proposed exact repair rules for damaged names that no existing rule repairs."""
    c = Context(spark, root)
    return nm.name_rule_suggestions(c.t.appearances, c.t.match_reports, c.t.editions, c.repair)
