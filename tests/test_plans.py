"""Physical plans: no Python evaluation where built-in functions suffice, filters pushed to scans."""

import pytest

from touchline import jobs

PURE = ["titles_per_country", "match_sides", "stage_label_audit", "repaired_team_names", "group_standings",
        "head_to_head", "team_all_time_records", "knockout_decisions", "landing_lag", "host_advantage",
        "team_rolling_form", "final_stage_matrix", "champion_next_appearance", "event_tokens",
        "top_scorer_per_edition", "top_scorers_per_competition", "fastest_goals", "hat_tricks",
        "penalty_conversion", "discipline_by_team", "player_discipline", "bench_goals", "goals_by_minute_band",
        "referee_card_rates", "match_goal_reconciliation", "repaired_player_names", "most_capped_players",
        "player_career_span", "coach_records", "coach_tenures", "quarantine_match_reports",
        "quarantine_appearances", "orphan_appearances", "approx_distinct_players", "approx_attendance_quantiles",
        "heavy_hitter_scorers", "match_sample", "knockout_bracket_check"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plan(spark, data_dir, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_token_filters_reach_the_appearance_scan(spark, data_dir, capsys):
    plan = _plan(jobs.hat_tricks(spark, f"{data_dir}/sf0.001"), capsys)
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(match_id)" in scan
    assert "StringStartsWith(event,G)" in scan


def test_projection_is_pruned_at_the_scan(spark, data_dir, capsys):
    plan = _plan(jobs.edition_gap_years(spark, f"{data_dir}/sf0.001"), capsys)
    assert "ReadSchema: struct<edition_id:bigint,competition_id:bigint,edition_year:int>" in plan


@pytest.mark.parametrize("name", ["most_capped_players", "player_career_span"])
def test_players_are_counted_without_copies_of_rows(spark, data_dir, capsys, name):
    """Several distinct counts at once would copy each row for each of them."""
    assert "Expand" not in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys)


@pytest.mark.parametrize("name", ["discipline_by_team", "player_minutes"])
def test_whole_appearance_rows_are_not_shuffled(spark, data_dir, capsys, name):
    """Repeated rows are told apart without grouping by all ten columns."""
    assert "Keys [10]" not in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"), capsys)
