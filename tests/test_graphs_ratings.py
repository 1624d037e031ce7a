"""Graph, rating, estimate and model jobs against brute-force versions."""

import math

import numpy as np
import pytest

from tests.compare import duck_connection
from touchline import jobs
from touchline.operators.matches import CURRENT_MATCH_REPORTS_SQL, LANDING_LAG_SQL


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duck_connection(root)
    current = con.execute(CURRENT_MATCH_REPORTS_SQL).fetchdf()
    return root, con, current


def test_components_match_union_find(spark, tables):
    root, _, current = tables
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, a in zip(current.home_team_initials, current.away_team_initials):
        for c in (h, a):
            if isinstance(c, str):
                parent.setdefault(c, c)
        if isinstance(h, str) and isinstance(a, str):
            rh, ra = find(h), find(a)
            if rh != ra:
                parent[max(rh, ra)] = min(rh, ra)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.team_initials: (r.component, r.component_size) for r in jobs.opponent_components(spark, root).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, tables):
    root, _, current = tables
    m = current.dropna(subset=["home_team_initials", "away_team_initials", "home_team_goals", "away_team_goals"])
    nodes = sorted(set(m.home_team_initials) | set(m.away_team_initials))
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for h, a, hg, ag in zip(m.home_team_initials, m.away_team_initials, m.home_team_goals, m.away_team_goals):
        if hg > ag:
            w[idx[a], idx[h]] += 1
        elif hg < ag:
            w[idx[h], idx[a]] += 1
        else:
            w[idx[h], idx[a]] += 0.5
            w[idx[a], idx[h]] += 0.5
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        nz = out > 0
        flow = (r[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + r[~nz].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {x.team_initials: (x.score, x.score_rank) for x in jobs.team_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    for c in nodes:
        assert got[c][0] == pytest.approx(r[idx[c]], abs=1e-9)


def _replay(con):
    lag = con.execute(LANDING_LAG_SQL).fetchdf()[["match_id", "kickoff_at"]]
    cur = con.execute(CURRENT_MATCH_REPORTS_SQL).fetchdf().merge(lag, on="match_id")
    cur = cur.dropna(subset=["home_team_goals", "away_team_goals", "home_team_initials", "away_team_initials",
                             "kickoff_at"]).sort_values(["kickoff_at", "match_id"])
    ratings, played, upsets = {}, {}, {}
    for r in cur.itertuples():
        a, b = ratings.get(r.home_team_initials, 1500.0), ratings.get(r.away_team_initials, 1500.0)
        e = 1 / (1 + 10 ** ((b - a) / 400))
        s = 1.0 if r.home_team_goals > r.away_team_goals else 0.5 if r.home_team_goals == r.away_team_goals else 0.0
        if s == 1.0 and a < b:
            upsets[r.match_id] = (r.home_team_initials, a, b)
        if s == 0.0 and b < a:
            upsets[r.match_id] = (r.away_team_initials, b, a)
        ratings[r.home_team_initials] = ratings.get(r.home_team_initials, 1500.0) + 20 * (s - e)
        ratings[r.away_team_initials] = ratings.get(r.away_team_initials, 1500.0) - 20 * (s - e)
        for t in {r.home_team_initials, r.away_team_initials}:
            played[t] = played.get(t, 0) + 1
    return ratings, played, upsets


def test_elo_matches_sequential_replay(spark, tables):
    root, con, _ = tables
    ratings, played, upsets = _replay(con)
    got = {r.team_initials: (r.rating, r.matches) for r in jobs.team_elo_ratings(spark, root).collect()}
    assert set(got) == set(ratings)
    for t, v in ratings.items():
        assert got[t][0] == pytest.approx(v, abs=1e-6)
        assert got[t][1] == played[t]
    assert sum(v[0] for v in got.values()) == pytest.approx(1500.0 * len(got))
    ups = {r.match_id: (r.winner_initials, r.winner_rating, r.loser_rating, r.rating_gap)
           for r in jobs.elo_upsets(spark, root).collect()}
    assert set(ups) == set(upsets)
    for k, (w, wr, lr) in upsets.items():
        assert ups[k][0] == w and ups[k][1] == pytest.approx(wr) and ups[k][2] == pytest.approx(lr)
        assert ups[k][3] == pytest.approx(lr - wr)


def test_estimates_within_stated_error(spark, tables):
    root, con, _ = tables
    exact = dict(con.execute(f"""WITH cm AS ({CURRENT_MATCH_REPORTS_SQL})
        SELECT cm.competition_id, count(DISTINCT (a.team_initials, a.player_name))
        FROM appearances a JOIN cm ON cm.match_id = a.match_id GROUP BY 1""").fetchall())
    rows = dict(con.execute(f"""WITH cm AS ({CURRENT_MATCH_REPORTS_SQL})
        SELECT cm.competition_id, count(*) FROM appearances a JOIN cm ON cm.match_id = a.match_id GROUP BY 1""").fetchall())
    got = jobs.approx_distinct_players(spark, root).collect()
    assert {r.competition_id for r in got} == set(exact)
    for r in got:
        assert abs(r.players_estimate - exact[r.competition_id]) <= 0.05 * exact[r.competition_id]
        assert r.matched_rows == rows[r.competition_id]
    values = {}
    for c, v in con.execute(f"WITH cm AS ({CURRENT_MATCH_REPORTS_SQL}) SELECT competition_id, attendance FROM cm "
                            "WHERE attendance IS NOT NULL").fetchall():
        values.setdefault(c, []).append(v)
    for r in jobs.approx_attendance_quantiles(spark, root).collect():
        v = sorted(values[r.competition_id])
        n = len(v)
        assert r.n == n
        for est, q in ((r.median_estimate, 0.5), (r.p90_estimate, 0.9)):
            positions = [i + 1 for i, x in enumerate(v) if x == est]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_hold_the_true_top(spark, tables):
    root, con, _ = tables
    truth = dict(((t, p), g) for t, p, g in con.execute("""
        SELECT team_initials, player_name, count(*) FROM (
          SELECT team_initials, player_name, unnest(string_split(event, ' ')) AS tok
          FROM appearances WHERE match_id IS NOT NULL)
        WHERE starts_with(tok, 'G') OR starts_with(tok, 'P') GROUP BY 1, 2""").fetchall())
    tokens = sum(truth.values())
    top = sorted(truth.values(), reverse=True)
    t = top[19] if len(top) >= 20 else 0
    e = 0.001 * tokens
    got = {(r.team_initials, r.player_name): r.goals_estimate for r in jobs.heavy_hitter_scorers(spark, root).collect()}
    for k, est in got.items():
        assert truth[k] <= est <= truth[k] + e
        assert truth[k] >= t - e
    for k, g in truth.items():
        if g > t + e:
            assert k in got


def test_sample_is_reproducible_and_proportional(spark, tables):
    root, con, current = tables
    a = sorted(r.match_id for r in jobs.match_sample(spark, root).collect())
    b = sorted(r.match_id for r in jobs.match_sample(spark, root).collect())
    assert a == b and len(set(a)) == len(a)
    assert set(a) <= set(current.match_id)
    for comp, grp in current.groupby("competition_id", dropna=False):
        n = len(grp)
        k = len(set(a) & set(grp.match_id))
        assert 0.01 * n - 4 * math.sqrt(0.0099 * n) - 1 <= k <= 0.01 * n + 4 * math.sqrt(0.0099 * n) + 1


def test_models_beat_baselines(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = jobs.match_outcome_model(spark, root).toPandas()
    assert len(out) > 0
    assert ((out.p_home + out.p_draw + out.p_away - 1).abs() < 1e-6).all()
    con = duck_connection(root)
    train = con.execute(f"""WITH cm AS ({CURRENT_MATCH_REPORTS_SQL})
        SELECT CASE WHEN home_team_goals > away_team_goals THEN 'H' WHEN home_team_goals = away_team_goals THEN 'D'
        ELSE 'A' END AS l, count(*) FROM cm WHERE home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
        AND edition_year < 2018 GROUP BY 1""").fetchall()
    total = sum(c for _, c in train)
    freq = {k: c / total for k, c in train}
    col = {"H": "p_home", "D": "p_draw", "A": "p_away"}
    loss = -np.mean([math.log(max(getattr(r, col[r.label]), 1e-15)) for r in out.itertuples()])
    base = -np.mean([math.log(freq[r.label]) for r in out.itertuples()])
    assert loss < base
    g = jobs.goal_propensity_model(spark, root).toPandas()
    assert g.p_score.between(0, 1).all()
    ranks = g.p_score.rank().to_numpy()
    y = g.label.to_numpy()
    n1, n0 = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.55


def test_elo_replay_in_ranges_equals_one_pass(spark, data_dir):
    from touchline.operators import ratings
    from touchline.sources.lake import Lake, new_run_id

    root = f"{data_dir}/sf0.001"
    current = jobs.Context(spark, root).current()
    lake = Lake(spark, f"{spark.conf.get('touchline.lake.root')}/elo-tests/{new_run_id()}")
    one = {r.match_id: (r.home_before, r.away_before, r.seq) for r in ratings.replayed_matches(current).collect()}
    ranged = {r.match_id: (r.home_before, r.away_before, r.seq)
              for r in ratings.replayed_matches(current, lake, max_chunk=40).collect()}
    assert set(one) == set(ranged)
    for k, v in one.items():
        assert ranged[k][0] == pytest.approx(v[0]) and ranged[k][1] == pytest.approx(v[1])
