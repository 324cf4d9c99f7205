"""Elo-style team ratings, replayed match by match within each league.

A rating update depends on the ratings left by every earlier match, so the
replay is sequential within a league. Spark groups the matches by league
(one league's history is bounded by its fixtures, not by the data size) and
each group is replayed with pandas inside ``applyInPandas``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

# Rating every team starts from, and the update factor of each match.
START_RATING = 1500.0
K_FACTOR = 20.0

RATING_SCHEMA = ("league_code string, team string, rating double, matches long, "
                 "peak_rating double")


def team_elo_ratings(league_match_rows: DataFrame) -> DataFrame:
    """Rating after each team's last match, matches played and peak rating, per league."""
    # Defined here so the function travels to the Python workers by value.
    def _replay(league: pd.DataFrame) -> pd.DataFrame:
        ordered = league.sort_values(["match_date", "home_team", "away_team"], kind="mergesort")
        rating: dict[str, float] = {}
        played: dict[str, int] = {}
        peak: dict[str, float] = {}
        for home, away, hg, ag in zip(ordered["home_team"], ordered["away_team"],
                                      ordered["home_goals"], ordered["away_goals"]):
            rh = rating.get(home, START_RATING)
            ra = rating.get(away, START_RATING)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            score = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
            delta = K_FACTOR * (score - expected)
            rating[home] = rh + delta
            rating[away] = ra - delta
            for t in (home, away):
                played[t] = played.get(t, 0) + 1
                peak[t] = max(peak.get(t, rating[t]), rating[t])
        code = league["league_code"].iloc[0] if len(league) else None
        return pd.DataFrame({
            "league_code": [code] * len(rating),
            "team": list(rating.keys()),
            "rating": [rating[t] for t in rating],
            "matches": [played[t] for t in rating],
            "peak_rating": [peak[t] for t in rating],
        })

    m = league_match_rows.select("league_code", "match_date", "home_team", "away_team",
                                 "home_goals", "away_goals")
    return m.groupBy("league_code").applyInPandas(_replay, RATING_SCHEMA)
