"""Estimates against exact counts, and ratings against a plain sequential replay."""

from starforge.plans import reports
from starforge.plans.common import MATCHES_SQL, league_match_rows
from tests.oracle import data_root, duckdb_rows


def test_distinct_estimates_within_five_percent(spark):
    root = data_root("sf0.01")
    est = {(r["league_code"], r["season"]): (r["teams_est"], r["players_est"])
           for r in reports.approx_distinct_counts(spark, root).collect()}
    _, exact = duckdb_rows("WITH " + MATCHES_SQL + """,
        t AS (SELECT league_code, season, count(DISTINCT team) AS teams FROM (
              SELECT league_code, season, home_team AS team FROM matches UNION ALL
              SELECT league_code, season, away_team FROM matches) GROUP BY ALL),
        p AS (SELECT league_code, season, count(DISTINCT (player, jersey_no)) AS players
              FROM player_feed GROUP BY ALL)
        SELECT t.league_code, t.season, t.teams, coalesce(p.players, 0)
        FROM t LEFT JOIN p USING (league_code, season)""", root)
    assert len(exact) == len(est)
    for code, season, teams, players in exact:
        t_est, p_est = est[(code, season)]
        assert abs(t_est - teams) <= 0.05 * teams
        assert abs(p_est - players) <= 0.05 * players
        assert (players == 0) == (p_est == 0)


def test_goal_quantiles_within_one_percent_rank_error(spark):
    root = data_root("sf0.01")
    got = {r["league_code"]: r for r in reports.approx_goal_quantiles(spark, root).collect()}
    _, goals = duckdb_rows("WITH " + MATCHES_SQL +
                           " SELECT league_code, home_goals + away_goals FROM matches", root)
    by_league = {}
    for code, g in goals:
        by_league.setdefault(code, []).append(g)
    for code, values in by_league.items():
        row = got[code]
        n = len(values)
        assert row["n"] == n
        for f, v in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
            assert sum(1 for x in values if x <= v) >= f * n - 0.01 * n
            assert sum(1 for x in values if x < v) <= f * n + 0.01 * n


def _replay(matches):
    rating, played, peak = {}, {}, {}
    for _, home, away, hg, ag in sorted(matches, key=lambda m: (m[0], m[1], m[2])):
        rh, ra = rating.get(home, 1500.0), rating.get(away, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if hg > ag else 0.5 if hg == ag else 0.0
        rating[home], rating[away] = rh + 20 * (s - e), ra - 20 * (s - e)
        for t in (home, away):
            played[t] = played.get(t, 0) + 1
            peak[t] = max(peak.get(t, rating[t]), rating[t])
    return {t: (rating[t], played[t], peak[t]) for t in rating}


def test_ratings_equal_a_sequential_replay(spark):
    root = data_root("sf0.001")
    m = league_match_rows(spark, root).select("league_code", "match_date", "home_team",
                                              "away_team", "home_goals", "away_goals").collect()
    per_league = {}
    for r in m:
        per_league.setdefault(r[0], []).append(tuple(r[1:]))
    got = reports.team_elo_ratings(spark, root).collect()
    assert len(got) == sum(len({t for x in ms for t in x[1:3]}) for ms in per_league.values())
    for r in got:
        rating, played, peak = _replay(per_league[r["league_code"]])[r["team"]]
        assert abs(r["rating"] - rating) < 1e-9 and r["matches"] == played
        assert abs(r["peak_rating"] - peak) < 1e-9
