"""Column expressions shared by the operators (all JVM-side built-ins)."""

from starforge.functions.parsing import (
    OPEN_END,
    date_key_of_season,
    integer_text,
    match_date_text,
    score_goals,
    season_date_key,
    season_of,
    season_start,
    trimmed,
)
