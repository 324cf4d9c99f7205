"""A small invented league used by the unit tests (made up for the tests, not real results)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.feeds import COMPETITIONS, MATCH_FEED, PLAYER_FEED, STANDINGS_FEED

# Invented fixtures: a two-digit score, a goalless draw and a change of year.
MATCHES = [
    ("07-Aug-2021", "Alder", "2:0", "Birch"),
    ("07-Aug-2021", "Cedar", "1:1", "Dunes"),
    ("14-Aug-2021", "Birch", "10:2", "Cedar"),
    ("14-Aug-2021", "Dunes", "0:0", "Alder"),
    ("01-Jan-2022", "Alder", "1:3", "Cedar"),
    ("01-Jan-2022", "Birch", "0:1", "Dunes"),
]

# Expected final table of the invented league: pos, team and the eight totals.
STANDINGS = [
    (1, "Dunes", 3, 1, 2, 0, 2, 1, 1, 5),
    (2, "Alder", 3, 1, 1, 1, 3, 3, 0, 4),
    (3, "Cedar", 3, 1, 1, 1, 6, 12, -6, 4),
    (4, "Birch", 3, 1, 0, 2, 10, 5, 5, 3),
]

# Invented player lines with dirty numbers, a player who never appeared and
# one name and jersey in two positions.
PLAYERS = [
    ("Alder", "9", "Ana Ruiz", "Forward", "3", "0", "2", "1", "0", "0"),
    ("Alder", " 4 ", "Ben Oda", "Defender", "3", "", "1", "0", "1.0", "0"),
    ("Birch", "", "Cy Lund", "Forward", "2", "1", "10", "n/a", "0", "0"),
    ("Cedar", "7", "Dee Park", "Midfielder", "3", "0", "6", "0", "2", "0"),
    ("Dunes", "7", "Dee Park", "Forward", "1", "2", "2", "0", "0", "0"),
    ("Dunes", "1", "Eli Moss", "Goalkeeper", "0", "0", "0", "0", "0", "0"),
]

LEAGUE = "TST1-00000"


def match_feed(spark: SparkSession, rows=MATCHES, start_id: int = 1) -> DataFrame:
    data = []
    for i, (d, h, r, a) in enumerate(rows):
        when = dt.datetime(2022, 1, 2, 3, 0) + dt.timedelta(minutes=i)
        data.append((start_id + i, "results_test.csv", dt.date(2022, 1, 2), when, LEAGUE, d, h, r, a))
    return spark.createDataFrame(data, MATCH_FEED)


def competitions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(LEAGUE, "Test League", "Testland", "league", 1, 4),
                                  ("OPENCUP", "Open Cup", None, "cup", None, None)], COMPETITIONS)


def standings_feed(spark: SparkSession, snapshots: dict[dt.date, list[tuple]],
                   start_id: int = 1000) -> DataFrame:
    """Snapshot lines from (pos, team, played, won, drawn, lost, gf, ga, gd, points) tuples."""
    data = []
    i = start_id
    for day, rows in snapshots.items():
        received = dt.datetime.combine(day, dt.time(2, 0))
        for pos, team, pl, w, d, lo, gf, ga, gd, pts in rows:
            data.append((i, day, received, LEAGUE, None if pos is None else str(pos), team,
                         *[None if v is None else str(v) for v in (pl, w, d, lo, gf, ga, gd, pts)]))
            i += 1
    return spark.createDataFrame(data, STANDINGS_FEED)


def player_feed(spark: SparkSession, season: str = "2021-2022") -> DataFrame:
    data = [(i + 1, dt.date(2022, 6, 5), LEAGUE, season, *row) for i, row in enumerate(PLAYERS)]
    return spark.createDataFrame(data, PLAYER_FEED)
