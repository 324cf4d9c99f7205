"""Edge cases of the text parsers: integer text, match dates and scores."""

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions.parsing import (
    date_key_of_season,
    integer_text,
    match_date_text,
    score_goals,
    season_of,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integer_text_accepts_sign_padding_and_zeros(spark):
    got = _one_column(spark, ["7", "+7", "007", " 7 ", "-3"], integer_text)
    assert got == [7, 7, 7, 7, -3]


def test_integer_text_refuses_everything_else(spark):
    values = ["", None, "n/a", "1.5", "3.0", "1e2", "1,000", "2147483648", "\t7"]
    assert _one_column(spark, values, integer_text) == [None] * len(values)


def test_match_dates(spark):
    values = ["13-Aug-2021", "13-AUG-2021", "3-Aug-2021", " 07-aug-2021 ", "29-Feb-2024"]
    assert _one_column(spark, values, match_date_text) == [
        dt.date(2021, 8, 13), dt.date(2021, 8, 13), dt.date(2021, 8, 3), dt.date(2021, 8, 7),
        dt.date(2024, 2, 29)]


def test_match_dates_that_do_not_exist_or_have_another_shape(spark):
    values = ["31-Feb-2022", "29-Feb-2023", "13-Aug-21", "2021-08-13", "13-August-2021",
              "13-Aug-02021", None]
    assert _one_column(spark, values, match_date_text) == [None] * len(values)


def test_scores_without_upper_limit(spark):
    df = spark.createDataFrame([(v,) for v in ["2:0", "10:2", "24:0", " 3:1 ", "P-P", "2-1", "2",
                                               "", None, "99999999999:1"]], "s string")
    h, a = score_goals("s")
    got = [tuple(r) for r in df.select(h, a).collect()]
    assert got == [(2, 0), (10, 2), (24, 0), (3, 1)] + [(None, None)] * 6


def test_seasons_start_on_the_first_of_august(spark):
    df = spark.createDataFrame([(dt.date(2021, 7, 31),), (dt.date(2021, 8, 1),),
                                (dt.date(2022, 1, 1),)], "d date")
    got = [tuple(r) for r in df.select(season_of("d"), date_key_of_season(season_of("d"))).collect()]
    assert got == [("2020-2021", 20200801), ("2021-2022", 20210801), ("2021-2022", 20210801)]
