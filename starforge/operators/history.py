"""Team history as a Type 6 slowly changing dimension.

A version is (team, valid_from) with the snapshot's nine standings numbers,
``valid_to`` (``9999-12-31`` while open), ``is_current`` and the team's latest
points and position copied onto every version (``current_points``,
``current_pos``). Tracked columns are points and position; a change to any
other column alone does not open a version.

Two equivalent ways to build it:

* :func:`replay_history` rebuilds the whole history from accepted snapshots
  with two window passes partitioned by team (a team's rows are bounded by the
  number of snapshots, so no partition grows with the data);
* :func:`merge_snapshot` applies one more snapshot to a stored history as a
  pure function (detect, close, open, overwrite) for incremental loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.parsing import OPEN_END, integer_text, ntz_literal, trimmed
from starforge.sources.feeds import STANDINGS_NUMBERS

HISTORY_COLUMNS = ["team", "league_code", *STANDINGS_NUMBERS, "valid_from", "valid_to",
                   "is_current", "current_points", "current_pos"]
TRACKED = ["points", "pos"]


class HistoryError(ValueError):
    """A load date or snapshot that the history must refuse."""


def _same(a: Column, b: Column, null_safe: bool) -> Column:
    return a.eqNullSafe(b) if null_safe else (a == b)


def _tracked_equal(prefix_a: str, prefix_b: str, null_safe: bool = True) -> Column:
    cond = F.lit(True)
    for c in TRACKED:
        eq = _same(F.col(f"{prefix_a}{c}"), F.col(f"{prefix_b}{c}"), null_safe)
        cond = cond & (eq if null_safe else F.coalesce(eq, F.lit(True)))
    return cond


def snapshot_team_rows(standings: DataFrame, up_to: dt.date | Column | None = None,
                       received_before: dt.date | None = None,
                       together: tuple[str, ...] = ("league_code", "snapshot_date")) -> DataFrame:
    """One row per (league_code, snapshot_date, trimmed team) of accepted snapshots.

    Copies of a line change nothing. A snapshot is refused when a team occurs in
    it twice with different values, or any of its points or pos values is not
    integer text. ``up_to`` keeps snapshots dated on or before it;
    ``received_before`` keeps only lines received before that day. With
    ``together`` just the league, all its snapshots come into one task.
    """
    s = standings
    if up_to is not None:
        s = s.filter(F.col("snapshot_date") <= (up_to if isinstance(up_to, Column)
                                                 else F.lit(up_to)))
    if received_before is not None:
        s = s.filter(F.col("received_at") < ntz_literal(dt.datetime.combine(received_before,
                                                                            dt.time())))
    snap = ["league_code", "snapshot_date"]
    typed = s.filter(F.col("league_code").isNotNull() & F.col("snapshot_date").isNotNull()).select(
        *snap, "line_id", trimmed("team").alias("team"), *[integer_text(c).alias(c) for c in STANDINGS_NUMBERS])
    sig = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("~"))
                              for c in STANDINGS_NUMBERS])
    # One shuffle brings a snapshot together; its teams and its verdict come from there.
    teams = (typed.repartition(*together).groupBy(*snap, "team")
             .agg(F.max(F.col("points").isNull() | F.col("pos").isNull()).alias("bad_number"),
                  (F.col("team").isNotNull() & (F.min(sig) != F.max(sig))).alias("conflict"),
                  F.max_by(F.struct(*STANDINGS_NUMBERS), F.col("line_id")).alias("v")))
    fault = F.max(F.col("bad_number") | F.col("conflict")).over(Window.partitionBy(*snap))
    return (teams.withColumn("fault", fault).filter(~F.col("fault") & F.col("team").isNotNull())
            .select(*snap, "team", *[F.col(f"v.{c}").alias(c) for c in STANDINGS_NUMBERS]))


def accepted_snapshots(standings: DataFrame, up_to=None, received_before=None) -> DataFrame:
    """The accepted (league_code, snapshot_date) pairs, including ones without named teams."""
    rows = snapshot_team_rows(standings, up_to, received_before)
    return rows.select("league_code", "snapshot_date").distinct()


def _finish_versions(starts: DataFrame) -> DataFrame:
    """From version starts (team, league_code, numbers, valid_from) derive the rest."""
    w = Window.partitionBy("team").orderBy("valid_from")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nxt = F.lead("valid_from").over(w)
    return starts.select(
        "team", "league_code", *STANDINGS_NUMBERS, "valid_from",
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)).alias("valid_to"),
        nxt.isNull().alias("is_current"),
        F.last("points").over(whole).alias("current_points"),
        F.last("pos").over(whole).alias("current_pos"))


def replay_history(team_rows: DataFrame, null_safe: bool = True) -> DataFrame:
    """Build the full Type 6 history from accepted snapshot team rows.

    Applying snapshots in date order opens a version at a team's first row and
    wherever points or position differ from its previous row (the current
    version always carries the previous row's points and position). So the
    whole sequential merge is one ``lag`` and one ``lead`` per team.
    """
    w = Window.partitionBy("team").orderBy("snapshot_date", "league_code")
    rows = team_rows.select(
        "team", "league_code", "snapshot_date", *STANDINGS_NUMBERS,
        F.lag("points").over(w).alias("prev_points"),
        F.lag("pos").over(w).alias("prev_pos"),
        F.row_number().over(w).alias("n"))
    starts = rows.filter((F.col("n") == 1) | ~_tracked_equal("", "prev_", null_safe))
    return _finish_versions(starts.withColumnRenamed("snapshot_date", "valid_from")
                            .select("team", "league_code", *STANDINGS_NUMBERS, "valid_from"))


def initialize_history(first_rows: DataFrame, start: dt.date) -> DataFrame:
    """One open version per team of ``first_rows``, valid from ``start``."""
    return first_rows.select(
        "team", "league_code", *STANDINGS_NUMBERS,
        F.lit(start).alias("valid_from"), F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.col("points").alias("current_points"), F.col("pos").alias("current_pos"))


def detect_changes(history: DataFrame, source: DataFrame, null_safe: bool = True) -> DataFrame:
    """Source teams whose current version differs in points or position.

    ``source`` has one row per team with the nine numbers. New teams and teams
    absent from the source are not changes.
    """
    cur = history.filter(F.col("is_current")).select(
        "team", F.col("points").alias("old_points"), F.col("pos").alias("old_pos"))
    src = source.select("team", "league_code", F.col("points").alias("new_points"),
                        F.col("pos").alias("new_pos"))
    joined = src.join(cur, "team")
    return joined.filter(~_tracked_equal("old_", "new_", null_safe)).select(
        "team", "league_code", "old_points", "new_points", "old_pos", "new_pos")


def close_versions(history: DataFrame, changes: DataFrame, load_date: dt.date) -> DataFrame:
    """End each changed team's current version on the day before ``load_date``."""
    hit = changes.select("team", F.lit(True).alias("_sf_hit"))
    h = history.join(hit, "team", "left")
    closing = F.col("is_current") & F.col("_sf_hit").isNotNull()
    return h.select(
        "team", "league_code", *STANDINGS_NUMBERS, "valid_from",
        F.when(closing, F.date_sub(F.lit(load_date), 1)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "current_points", "current_pos")


def open_versions(source: DataFrame, changes: DataFrame, history: DataFrame,
                  load_date: dt.date, insert_new: bool = True, carry: str = "source") -> DataFrame:
    """New current versions for changed teams and (optionally) teams with no version yet.

    With ``carry="source"`` the nine numbers come from the source snapshot.
    With ``carry="previous"`` only points and position are new and the other
    seven columns are copied from the team's previous current version.
    """
    changed = source.join(changes.select("team"), "team", "left_semi")
    if carry == "previous":
        old = history.filter(F.col("is_current")).select(
            "team", *[F.col(c).alias(f"_sf_old_{c}") for c in STANDINGS_NUMBERS])
        kept = [c for c in STANDINGS_NUMBERS if c not in TRACKED]
        changed = changed.join(old, "team").select(
            "team", "league_code",
            *[F.col(f"_sf_old_{c}").alias(c) if c in kept else F.col(c) for c in STANDINGS_NUMBERS])
    elif carry != "source":
        raise ValueError("carry must be 'source' or 'previous'")
    parts = changed
    if insert_new:
        new = source.join(history.select("team"), "team", "left_anti")
        parts = changed.unionByName(new)
    return parts.select(
        "team", "league_code", *STANDINGS_NUMBERS,
        F.lit(load_date).alias("valid_from"), F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.col("points").alias("current_points"), F.col("pos").alias("current_pos"))


def overwrite_current(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 1: write each changed team's new points and position onto all its versions.

    Uses the change flag, not ``coalesce``, because the new value may be NULL.
    """
    new = changes.select("team", F.lit(True).alias("_sf_hit"), "new_points", "new_pos")
    h = history.join(new, "team", "left")
    hit = F.col("_sf_hit").isNotNull()
    return h.select(
        "team", "league_code", *STANDINGS_NUMBERS, "valid_from", "valid_to", "is_current",
        F.when(hit, F.col("new_points")).otherwise(F.col("current_points")).alias("current_points"),
        F.when(hit, F.col("new_pos")).otherwise(F.col("current_pos")).alias("current_pos"))


def check_load_date(history: DataFrame, load_date: dt.date) -> None:
    """Refuse a load date earlier than the start of a current version."""
    latest = history.filter(F.col("is_current")).agg(F.max("valid_from")).first()[0]
    if latest is not None and load_date < latest:
        raise HistoryError(f"load date {load_date} is before the current version start {latest}")


def merge_snapshot(history: DataFrame, source: DataFrame, load_date: dt.date,
                   null_safe: bool = True, insert_new: bool = True,
                   check: bool = True, carry: str = "source") -> tuple[DataFrame, bool]:
    """Apply one snapshot (one row per team) dated ``load_date`` to a stored history.

    Returns the new history and whether anything changed; when nothing did,
    the stored history is returned as is so the caller can skip the write. A
    second change on the same day replaces that day's version in place
    instead of opening a second current row.
    """
    if check:
        check_load_date(history, load_date)
    changes = detect_changes(history, source, null_safe)
    new_teams = source.join(history.select("team"), "team", "left_anti") if insert_new else None
    if changes.isEmpty() and (new_teams is None or new_teams.isEmpty()):
        return history, False
    same_day = (F.col("is_current") & (F.col("valid_from") == F.lit(load_date)))
    replaced = history.join(changes.select("team"), "team", "left_semi").filter(same_day)
    kept = history.join(replaced.select("team", "valid_from"), ["team", "valid_from"], "left_anti")
    closed = close_versions(kept, changes, load_date)
    opened = open_versions(source, changes, history, load_date, insert_new, carry)
    merged = overwrite_current(closed.unionByName(opened), changes)
    return merged.select(*HISTORY_COLUMNS), True


def same_versions(a: DataFrame, b: DataFrame) -> bool:
    """Whether two histories hold exactly the same versions (NULLs compared as values).

    One full outer join on the version key; any unmatched side or differing
    column is a difference.
    """
    cols = [c for c in HISTORY_COLUMNS if c not in ("team", "valid_from")]
    left = a.select("team", "valid_from", *[F.col(c).alias(f"_sf_a_{c}") for c in cols],
                    F.lit(True).alias("_sf_a"))
    right = b.select("team", "valid_from", *[F.col(c).alias(f"_sf_b_{c}") for c in cols],
                     F.lit(True).alias("_sf_b"))
    j = left.join(right, ["team", "valid_from"], "full")
    same = F.col("_sf_a").isNotNull() & F.col("_sf_b").isNotNull()
    for c in cols:
        same = same & F.col(f"_sf_a_{c}").eqNullSafe(F.col(f"_sf_b_{c}"))
    return j.filter(~same).isEmpty()


def history_as_of(sides: DataFrame, history: DataFrame, team_col: str, date_col: str,
                  prefix: str) -> DataFrame:
    """Attach the version of ``team_col`` valid on ``date_col``, else the current one.

    Closed versions are spread over the months they cover so the lookup is an
    equi-join on (team, month) plus a range check, with about one candidate
    per row; the current version comes from a second equi-join on the team.
    A team without any version gets NULLs.
    """
    closed = history.filter(~F.col("is_current")).select(
        F.col("team").alias("_sf_c_team"), F.col("valid_from").alias("_sf_c_from"),
        F.col("valid_to").alias("_sf_c_to"), F.col("points").alias("_sf_c_points"),
        F.explode(F.sequence(F.trunc("valid_from", "MM"), F.trunc("valid_to", "MM"),
                             F.expr("INTERVAL 1 MONTH"))).alias("_sf_c_month"))
    current = history.filter(F.col("is_current")).select(
        F.col("team").alias("_sf_k_team"), F.col("valid_from").alias("_sf_k_from"),
        F.col("points").alias("_sf_k_points"))
    keyed = sides.withColumn("_sf_month", F.trunc(F.col(date_col), "MM"))
    d = F.col(date_col)
    hit = keyed.join(
        closed, (F.col(team_col) == F.col("_sf_c_team"))
        & (F.col("_sf_month") == F.col("_sf_c_month"))
        & (d >= F.col("_sf_c_from")) & (d <= F.col("_sf_c_to")), "left")
    full = hit.join(current, F.col(team_col) == F.col("_sf_k_team"), "left")
    found = F.col("_sf_c_from").isNotNull()
    return full.select(
        *sides.columns,
        F.when(found, F.col("_sf_c_from")).otherwise(F.col("_sf_k_from"))
        .alias(f"{prefix}_valid_from"),
        F.when(found, F.col("_sf_c_points")).otherwise(F.col("_sf_k_points"))
        .alias(f"{prefix}_points_then"))


def previous_values(history: DataFrame) -> DataFrame:
    """Type 3 view: each version's points and position next to the version before it."""
    w = Window.partitionBy("team").orderBy("valid_from")
    prev_points = F.lag("points").over(w)
    return history.select(
        "team", "valid_from", "points", "pos",
        prev_points.alias("previous_points"), F.lag("pos").over(w).alias("previous_pos"),
        (F.col("points") - prev_points).alias("points_change"))


def team_history(history: DataFrame, team: str) -> DataFrame:
    """One team's versions in date order, numbered from 1."""
    w = Window.partitionBy("team").orderBy("valid_from")
    return (history.filter(F.col("team") == F.trim(F.lit(team)))
            .withColumn("version_number", F.row_number().over(w)))
