"""Star schema: dimensions, key lookups and facts.

Lookups are plain equi-joins; Spark chooses broadcast or sort-merge from the
measured size of the dimension at run time (adaptive execution), so no side
is broadcast on trust. Fact keys reuse a unique source id (the line id of the
row's winning line) instead of a global numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import (
    dated_key,
    date_key_of_season,
    integer_text,
    season_of,
    season_start,
    trimmed,
)
from starforge.operators.keys import assign_dense_keys, key_of_first_line
from starforge.operators.lines import distinct_lines, nonblank
from starforge.sources.feeds import PLAYER_COUNTS, STANDINGS_NUMBERS


class LookupError_(LookupError):
    """A natural key without a dimension member, or a dimension that is not unique."""


def team_surrogate_keys(standings: DataFrame) -> DataFrame:
    """Dense team keys 1, 2, ... in binary order of the trimmed, non-empty name."""
    teams = (standings.select(trimmed("team").alias("team"))
             .filter(F.col("team").isNotNull()).distinct())
    return assign_dense_keys(teams, ["team"], "team_key").select("team_key", "team")


def dim_season(usable_lines: DataFrame) -> DataFrame:
    """One row per season holding a usable match date, keyed by its first day."""
    y = (usable_lines.select(season_start("match_date").alias("y")).distinct())
    return y.select(
        (F.col("y") * 10000 + 801).cast("int").alias("date_key"),
        F.make_date(F.col("y"), F.lit(8), F.lit(1)).alias("full_date"),
        F.format_string("%d-%d", F.col("y"), F.col("y") + 1).alias("season_name"),
        F.col("y").cast("int").alias("season_year_start"),
        (F.col("y") + 1).cast("int").alias("season_year_end"))


def dim_league(usable_lines: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per competition and season with usable matches, with its name and country."""
    ls = usable_lines.select("league_code", "line_id",
                             season_of("match_date").alias("season_name"))
    keyed = key_of_first_line(ls, ["league_code", "season_name"], "league_key")
    comp = competitions.select(F.col("competition_code").alias("league_code"),
                               F.col("competition_name").alias("league_name"), "country")
    return keyed.join(comp, "league_code").select(
        "league_key", "league_code", "league_name", "country", "season_name")


def dim_team(standings: DataFrame, team_keys: DataFrame) -> DataFrame:
    """Each team's latest reported standings line (latest snapshot, then highest line id)."""
    numbers = [integer_text(c).alias(c) for c in STANDINGS_NUMBERS]
    lines = standings.select("line_id", "snapshot_date", "league_code",
                             trimmed("team").alias("team"), *numbers)
    ok = F.col("team").isNotNull()
    for c in STANDINGS_NUMBERS:
        ok = ok & F.col(c).isNotNull()
    key = dated_key("snapshot_date", "line_id")
    latest = (lines.filter(ok).groupBy("team")
              .agg(F.max_by(F.struct("league_code", *STANDINGS_NUMBERS), key).alias("line"))
              .filter(F.col("line").isNotNull()).select("team", "line.*"))
    return latest.join(team_keys, "team").select(
        "team_key", F.col("team").alias("team_name"), "league_code", *STANDINGS_NUMBERS)


def dim_player(players_feed: DataFrame) -> DataFrame:
    """Distinct (player, cleaned jersey, position) of lines with a name and a position."""
    lines = players_feed.filter(nonblank("player") & nonblank("position")).select(
        "line_id", F.col("player").alias("player_name"),
        F.coalesce(integer_text("jersey_no"), F.lit(0)).alias("jersey_no"),
        F.col("position").alias("full_position_text"))
    keyed = key_of_first_line(lines, ["player_name", "jersey_no", "full_position_text"],
                              "player_key")
    return keyed.select("player_key", "player_name", "jersey_no", "full_position_text")


def dim_position(players_feed: DataFrame) -> DataFrame:
    """Every distinct position text as delivered; the position group is left NULL."""
    lines = players_feed.filter(nonblank("position")).select(
        "line_id", F.col("position").alias("position_name"))
    keyed = key_of_first_line(lines, ["position_name"], "position_key")
    return keyed.select("position_key", "position_name",
                        F.lit(None).cast("string").alias("position_group"))


def _fold(c):
    return F.lower(F.rtrim(c))


def lookup_keys(df: DataFrame, dim: DataFrame, on: list[tuple[str, str]], key: str,
                alias: str | None = None, on_missing: str = "error",
                fold_case: bool = False) -> DataFrame:
    """Swap natural key columns of ``df`` for the dimension's surrogate ``key``.

    ``on`` pairs a column of ``df`` with a column of ``dim``. ``on_missing``:
    ``"error"`` raises when a row has no member, ``"drop"`` keeps only hits,
    ``"keep"`` keeps misses with a NULL key. A left join never repeats or loses
    a row as long as the dimension is unique on ``on`` (checked with
    :func:`check_unique`). Names match exactly unless ``fold_case``, which
    ignores letter case and trailing spaces on both sides.
    """
    out_key = alias or key
    wrap = _fold if fold_case else (lambda c: c)
    d = dim.select(*[wrap(F.col(dc)).alias(f"_sf_{i}") for i, (_, dc) in enumerate(on)],
                   F.col(key).alias(out_key))
    cond = None
    for i, (c, _) in enumerate(on):
        term = wrap(df[c]) == d[f"_sf_{i}"]
        cond = term if cond is None else cond & term
    how = "inner" if on_missing == "drop" else "left"
    joined = df.join(d, cond, how).drop(*[f"_sf_{i}" for i in range(len(on))])
    if on_missing == "error":
        if not joined.filter(F.col(out_key).isNull()).isEmpty():
            raise LookupError_(f"rows without a member for {key}")
    return joined


def check_unique(dim: DataFrame, cols: list[str]) -> None:
    """Refuse a dimension with two members for one natural key."""
    if not dim.groupBy(*cols).count().filter(F.col("count") > 1).isEmpty():
        raise LookupError_(f"dimension is not unique on {cols}")


def player_team_lookup(players_feed: DataFrame, team_keys: DataFrame,
                       on_missing: str = "error") -> DataFrame:
    """Each distinct player line with its trimmed team and that team's key."""
    lines = distinct_lines(players_feed).select("line_id", trimmed("team").alias("team"))
    return lookup_keys(lines, team_keys, [("team", "team")], "team_key",
                       on_missing=on_missing).select("line_id", "team", "team_key")


def match_team_roles(match_rows: DataFrame, team_keys: DataFrame) -> DataFrame:
    """Look up the team dimension as home and as away team; matches lacking either drop."""
    home = lookup_keys(match_rows, team_keys, [("home_team", "team")], "team_key",
                       alias="home_team_key", on_missing="drop")
    both = lookup_keys(home, team_keys, [("away_team", "team")], "team_key",
                       alias="away_team_key", on_missing="drop")
    return both


def attach_constant_member(df: DataFrame, dim: DataFrame, match: dict[str, object],
                           join_on: list[str]) -> DataFrame:
    """Attach the one dimension member selected by literal values to every row.

    Exactly one member must match; zero or several is an error rather than
    an empty or doubled result. The member is joined on ``join_on`` (an
    equi-join), never as a cross join.
    """
    cond = F.lit(True)
    for c, v in match.items():
        cond = cond & (F.col(c) == F.lit(v))
    member = dim.filter(cond)
    n = member.limit(2).count()
    if n != 1:
        raise LookupError_(f"expected one member for {match}, found {'none' if n == 0 else 'several'}")
    return df.join(member, join_on)


def fact_match_results(roles: DataFrame, competitions: DataFrame) -> DataFrame:
    """One fact row per match with known teams and competition; key = winning line id."""
    comp = competitions.select(F.col("competition_code").alias("league_code"))
    f = roles.join(comp, "league_code", "left_semi")
    return f.select(F.col("line_id").alias("match_key"), "date_key", "league_code",
                    "match_date", "home_team_key", "away_team_key", "home_goals",
                    "away_goals")


PLAYER_FACT_COUNTS = PLAYER_COUNTS


def player_fact_rows(lines: DataFrame) -> DataFrame:
    """Columns of the player season fact, from cleaned player lines."""
    return lines.select("line_id", "league_code", "season",
                        date_key_of_season("season").cast("int").alias("date_key"),
                        "team", "player", "jersey_no", "position", *PLAYER_FACT_COUNTS)


def first_snapshot_rows(standings: DataFrame) -> DataFrame:
    """Teams of each league's earliest snapshot; a doubled team keeps its higher line id.

    The earliest date comes from a partial aggregate per league joined back,
    so no task ever holds a whole league's lines.
    """
    first = standings.groupBy("league_code").agg(F.min("snapshot_date").alias("snapshot_date"))
    lines = distinct_lines(standings).join(first, ["league_code", "snapshot_date"], "left_semi")
    typed = lines.select("line_id", "league_code", trimmed("team").alias("team"),
                         *[integer_text(c).alias(c) for c in STANDINGS_NUMBERS])
    best = (typed.filter(F.col("team").isNotNull()).groupBy("team")
            .agg(F.max_by(F.struct("league_code", *STANDINGS_NUMBERS), "line_id").alias("v")))
    return best.select("team", "v.league_code", *[F.col(f"v.{c}").alias(c)
                                                   for c in STANDINGS_NUMBERS])
