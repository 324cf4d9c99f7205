"""Typing delivered feed lines: parse, clean and split into usable rows and rejects.

A replayed file repeats whole lines, id included, so "one row per distinct
line_id" is a ``dropDuplicates`` on the id; every copy is identical, so which
copy survives does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import (
    integer_text,
    match_date_text,
    score_goals,
    season_of,
    trimmed,
)
from starforge.sources.feeds import PLAYER_COUNTS, STANDINGS_NUMBERS
from starforge.sources.tables import stored_once

# Reject reasons of a result line, in the order they are tested.
MATCH_REJECT_REASONS = ["bad_date", "bad_result", "bad_team"]


def distinct_lines(df: DataFrame, key: str = "line_id", together: list[str] | None = None) -> DataFrame:
    """One row per line id; replayed copies are identical, so any copy will do.

    Copies are rare and come in other files, so lines are moved to their id
    first and not sorted for it twice. With ``together`` they are moved to these
    columns instead, which copies share, so that a later step by them moves nothing.
    """
    by = together or [key]
    return df.repartition(*by).dropDuplicates(list(dict.fromkeys([*by, key])))


def without_copies(df: DataFrame, key: str = "line_id") -> DataFrame:
    """The same rows as :func:`distinct_lines`, moving none but the lines that have copies.

    Only the ids are counted over all lines; a line whose id occurs once stays where it was read.
    """
    copied = df.groupBy(F.col(key).alias("_sf_id")).count().filter("count > 1").select("_sf_id").transform(stored_once)
    has_copies = F.col(key).eqNullSafe(F.col("_sf_id"))
    return df.join(copied, has_copies, "left_anti").unionByName(distinct_lines(df.join(copied, has_copies, "left_semi"), key))


def match_reject_reason(match_date: Column, home_goals: Column, home: Column,
                        away: Column) -> Column:
    """The first failing check of a typed result line, or NULL for a usable line."""
    return (F.when(match_date.isNull(), F.lit("bad_date"))
            .when(home_goals.isNull(), F.lit("bad_result"))
            .when(home.isNull() | away.isNull() | (home == away), F.lit("bad_team")))


def typed_match_lines(feed: DataFrame) -> DataFrame:
    """Type result lines without removing copies.

    Adds the parsed ``match_date``, trimmed teams (NULL if empty), the goals of
    a ``h:a`` score and ``reject_reason``. Copies of a line stay, so callers
    that pick one line per match need no extra shuffle to remove them.
    """
    home_goals, away_goals = score_goals("result")
    typed = feed.select(
        "line_id", "feed_date", "received_at", "league_code",
        match_date_text("match_date").alias("match_date"),
        trimmed("home_team").alias("home_team"),
        trimmed("away_team").alias("away_team"),
        home_goals.alias("home_goals"), away_goals.alias("away_goals"),
    )
    return typed.withColumn(
        "reject_reason",
        match_reject_reason(F.col("match_date"), F.col("home_goals"),
                            F.col("home_team"), F.col("away_team")))


def match_lines_typed(feed: DataFrame) -> DataFrame:
    """One typed row per distinct result line, usable or rejected with its reason."""
    return distinct_lines(typed_match_lines(feed)).select(
        "line_id", "feed_date", "received_at", "league_code", "match_date",
        "home_team", "away_team", "home_goals", "away_goals", "reject_reason")


def usable_match_lines(feed: DataFrame) -> DataFrame:
    """Typed result lines that pass every check (copies kept)."""
    return typed_match_lines(feed).filter(F.col("reject_reason").isNull())


def split_usable(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed lines into usable rows and rejects (line_id and reason kept)."""
    ok = typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = typed.filter(F.col("reject_reason").isNotNull())
    return ok, rejects


def standings_lines_typed(feed: DataFrame, together: list[str] | None = None) -> DataFrame:
    """One typed row per distinct standings line, moved to the columns ``together`` if given.

    The team is trimmed (NULL if empty); the nine numbers are integer text or
    NULL. ``reject_reason`` is NULL when the team and all nine numbers are
    present, ``bad_team`` without a team, else ``bad_number``.
    """
    numbers = [integer_text(c).alias(c) for c in STANDINGS_NUMBERS]
    columns = ["line_id", "snapshot_date", "received_at", "league_code"]
    typed = distinct_lines(feed, together=together).select(
        *columns, *[c for c in together or [] if c not in columns], trimmed("team").alias("team"), *numbers)
    all_present = F.lit(True)
    for c in STANDINGS_NUMBERS:
        all_present = all_present & F.col(c).isNotNull()
    return typed.withColumn(
        "reject_reason",
        F.when(F.col("team").isNull(), F.lit("bad_team"))
        .when(~all_present, F.lit("bad_number")))


def player_lines_staged(feed: DataFrame) -> DataFrame:
    """Player lines exactly as delivered, one per distinct line id."""
    return distinct_lines(feed)


PLAYER_INTEGERS = ["jersey_no", *PLAYER_COUNTS]


def clean_integers(df: DataFrame, columns: list[str], default: int = 0) -> DataFrame:
    """Replace each text column by the integer it denotes, or ``default``.

    Adds a boolean ``<column>_replaced`` flag per column so callers can count
    substitutions; use :func:`replacement_counts` or ``DataFrame.observe``.
    """
    out = df
    for c in columns:
        v = integer_text(c)
        out = out.withColumn(f"{c}_replaced", v.isNull()).withColumn(
            c, F.coalesce(v, F.lit(default)))
    return out


def replacement_counts(cleaned: DataFrame, columns: list[str]) -> list[Column]:
    """Aggregate expressions counting the substituted values of each column."""
    return [F.count_if(F.col(f"{c}_replaced")).alias(c) for c in columns]


def clean_player_integers(staged: DataFrame) -> DataFrame:
    """Player lines with the seven numeric fields as integers, unreadable ones 0."""
    cleaned = clean_integers(distinct_lines(staged), PLAYER_INTEGERS)
    return cleaned.select("line_id", "team", "player", "position", *PLAYER_INTEGERS,
                          *[f"{c}_replaced" for c in PLAYER_INTEGERS])


def nonblank(c: str) -> Column:
    """Neither NULL nor empty after trimming spaces."""
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")


def player_fact_lines(staged: DataFrame, together: list[str] | None = None) -> DataFrame:
    """Distinct player lines with a name and position, numbers cleaned.

    Player, team and position stay as delivered; the team is also given
    trimmed in ``team_trimmed`` for lookups. Lines are moved to the columns
    ``together`` if given.
    """
    lines = distinct_lines(staged, together=together).filter(nonblank("player") & nonblank("position"))
    cleaned = lines.select(
        "line_id", "feed_date", "league_code", "season", "team",
        F.trim(F.col("team")).alias("team_trimmed"), "player", "position",
        *[F.coalesce(integer_text(c), F.lit(0)).alias(c) for c in PLAYER_INTEGERS])
    return cleaned


def match_season(df: DataFrame, date_col: str = "match_date") -> DataFrame:
    """Add the ``season`` of a date column."""
    return df.withColumn("season", season_of(date_col))


def conform_columns(df: DataFrame, spec: list[tuple[str, str, str]]) -> DataFrame:
    """Project, rename and retype columns: ``spec`` holds (source, target, type) triples.

    Casts use ``try_cast``, so an unreadable value becomes NULL instead of
    failing the load; the column rules report it afterwards.
    """
    return df.select(*[F.col(src).try_cast(typ).alias(dst) for src, dst, typ in spec])
