"""Declared schemas and readers for the raw feeds.

Every feed is read with its declared schema, never inferred. Text fields stay
text: trimming, casting and validation happen in the operators, so a dirty
value can never fail a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starforge.session import table_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MATCH_FEED = _schema(
    ("line_id", LongType()), ("feed_file", StringType()), ("feed_date", DateType()),
    ("received_at", TimestampNTZType()), ("league_code", StringType()),
    ("match_date", StringType()), ("home_team", StringType()), ("result", StringType()),
    ("away_team", StringType()),
)

STANDINGS_NUMBERS = ["pos", "played", "won", "drawn", "lost",
                     "goals_for", "goals_against", "goal_diff", "points"]

STANDINGS_FEED = _schema(
    ("line_id", LongType()), ("snapshot_date", DateType()),
    ("received_at", TimestampNTZType()), ("league_code", StringType()),
    ("pos", StringType()), ("team", StringType()),
    *[(c, StringType()) for c in STANDINGS_NUMBERS[1:]],
)

PLAYER_COUNTS = ["appearances", "substitutions", "goals", "penalties",
                 "yellow_cards", "red_cards"]

PLAYER_FEED = _schema(
    ("line_id", LongType()), ("feed_date", DateType()), ("league_code", StringType()),
    ("season", StringType()), ("team", StringType()), ("jersey_no", StringType()),
    ("player", StringType()), ("position", StringType()),
    *[(c, StringType()) for c in PLAYER_COUNTS],
)

COMPETITIONS = _schema(
    ("competition_code", StringType()), ("competition_name", StringType()),
    ("country", StringType()), ("kind", StringType()), ("tier", IntegerType()),
    ("team_count", IntegerType()),
)

LOAD_RUNS = _schema(
    ("load_id", LongType()), ("warehouse", StringType()),
    ("load_start", TimestampNTZType()), ("load_end", TimestampNTZType()),
    ("status", StringType()), ("error_message", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "match_feed": MATCH_FEED,
    "standings_feed": STANDINGS_FEED,
    "player_feed": PLAYER_FEED,
    "competitions": COMPETITIONS,
    "load_runs": LOAD_RUNS,
}

# Column order of the delivered CSV files; every field is read as text.
CSV_TEXT_SCHEMAS: dict[str, StructType] = {
    name: _schema(*[(f.name, StringType()) for f in schema.fields])
    for name, schema in SCHEMAS.items()
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read delivered CSV files of feed ``name`` with one header line, all fields as text.

    Fields bind by position; quotes are honoured and both LF and CRLF endings
    are accepted. Typing is left to the operators, so a bad value never
    aborts the read.
    """
    return (spark.read.schema(CSV_TEXT_SCHEMAS[name])
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("enforceSchema", "true")
            .option("multiLine", "false")
            .csv(path))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``name`` arriving in ``folder``.

    Every file or folder named ``name*.parquet`` counts, so ``folder`` can hold
    one file per delivery (``match_feed.parquet``,
    ``match_feed_2021-08-07.parquet``, ...) or a table that Spark wrote as a
    folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
