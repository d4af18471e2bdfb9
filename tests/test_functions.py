from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlens.functions import labels, numbers, text, times
from orderlens.functions.expressions import quoted
from orderlens.schemas import conform_to_schema, create_summary_df


def assert_column_results(spark, dtype, expr, expected):
    """Assert that ``expr`` maps each key of ``expected``, passed as column ``x``, to its value."""
    df = create_summary_df(spark, [[value] for value in expected], {"x": dtype})
    assert (
        dict(zip(expected, (value for (value,) in df.select(expr).collect())))
        == expected
    )


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    valid = {
        "2022-05-10 10:15:00": datetime(2022, 5, 10, 10, 15),
        "2022-05-10T10:15:00": datetime(2022, 5, 10, 10, 15),
        "2020-02-29": datetime(2020, 2, 29),
        # This timestamp falls in a DST gap in the session time zone.
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    invalid = [
        None,
        "",
        "2022",
        "2022-02-30",
        "0000-01-01",
        "2022-05-10 24:00:00",
        "2022-05-10\n",
    ]
    assert_column_results(
        spark, "string", times.parse_time("x"), valid | dict.fromkeys(invalid)
    )


def test_parse_time_requires_exact_format_match(spark):
    valid = {"04/11/2018 00:30": datetime(2018, 11, 4, 0, 30)}
    invalid = [
        None,
        "",
        "4/11/2018 00:30",
        "30/02/2022 10:00",
        "01/01/2022 24:00",
        "2022-01-01",
    ]
    assert_column_results(
        spark,
        "string",
        times.parse_time("x", "dd/MM/yyyy HH:mm"),
        valid | dict.fromkeys(invalid),
    )

    valid = {"2022-05-10T10:15:59.000120": datetime(2022, 5, 10, 10, 15, 59, 120)}
    invalid = [
        "2022-05-10T10:15:59.12",
        "2022-05-10T10:15:60.000000",
        "2022-05-10T10:15:59,000120",
    ]
    microsecond_expr = times.parse_time("x", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    assert_column_results(
        spark, "string", microsecond_expr, valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize(
    "time_format", ["dd/MM/yy", "HH:mm", "yyyy-MM-dd dd", "yyyy-MM-dd hh"]
)
def test_parse_time_rejects_unsupported_format(time_format):
    with pytest.raises(ValueError, match="time format"):
        times.parse_time("x", time_format)


def test_calendar_and_elapsed_time_differ(spark):
    intervals = [
        (datetime(2021, 12, 31, 23), datetime(2022, 1, 1, 1)),
        # DST skips an hour within this interval in the session time zone.
        (datetime(2018, 11, 3, 12), datetime(2018, 11, 4, 12)),
    ]
    df = create_summary_df(
        spark, intervals, {"a": "timestamp_ntz", "b": "timestamp_ntz"}
    )
    calendar_df = df.select(
        times.calendar_days("a", "b"), times.calendar_months("a", "b")
    )
    assert calendar_df.collect() == [(1, 1), (1, 0)]
    elapsed_df = df.select(
        times.elapsed_days("a", "b"), times.elapsed_seconds("a", "b")
    )
    assert elapsed_df.collect() == [(0, 7200), (1, 86400)]
    assert df.select(times.month_start("a")).first() == (date(2021, 12, 1),)


def test_rounds_half_to_even_after_scaling(spark):
    assert_column_results(
        spark, "double", numbers.round_half_even(F.col("x"), 1), {0.25: 0.2, 0.75: 0.8}
    )
    assert_column_results(
        spark,
        "double",
        numbers.round_half_even(F.col("x"), 3),
        {0.5015: 0.501, None: None},
    )


def test_formats_percentages_and_counts(spark):
    assert_column_results(
        spark, "double", numbers.format_percent(F.col("x")), {0.71: "71.0%", None: None}
    )
    changes = {-4.5: "12,345 (-4.5%)", -0.0: "12,345 (+0.0%)", None: "12,345"}
    assert_column_results(
        spark,
        "double",
        numbers.format_count_with_change(F.lit(12345), F.col("x")),
        changes,
    )


def test_only_unicode_spaces_are_blank(spark):
    expected = {
        None: None,
        "": False,
        "  \u3000": False,
        "\n": True,
        "\t": True,
        "NA": True,
    }
    assert_column_results(spark, "string", text.has_text("x"), expected)


def test_tokens_keep_accents_and_split_at_combining_marks(spark):
    expected = {
        "É ÓTIMO, x_1!": ["ótimo", "x_1"],
        "pe\u0301ssimo": ["pe", "ssimo"],
        "😠 a": [],
    }
    assert_column_results(spark, "string", text.tokens("x"), expected)


def test_null_score_maps_to_negative_sentiment(spark):
    expected = {
        None: "negative",
        2: "negative",
        3: "neutral",
        4: "positive",
        9: "positive",
    }
    assert_column_results(spark, "int", labels.sentiment_from_stars("x"), expected)


def test_formats_and_parses_star_labels(spark):
    assert_column_results(
        spark, "int", labels.star_label("x"), {1: "1 star", 5: "5 stars", None: None}
    )
    assert_column_results(
        spark,
        "string",
        labels.parse_star_label("x"),
        {"1 star": 1, "5 stars": 5, None: None},
    )


def test_quoted_literal_round_trips_through_sql(spark):
    raw_text = "d'água \\n \\' \"ok\"\n"
    assert spark.sql(f"SELECT {quoted(raw_text)}").first()[0] == raw_text


def test_conform_to_schema_matches_by_name_and_converts_nan_to_null(spark):
    input_schema = {
        "extra": "int",
        "weight": "double",
        "score": "string",
        "won": "timestamp_ntz",
    }
    df = create_summary_df(
        spark, [(1, float("nan"), "2.0", datetime(2022, 1, 2, 23))], input_schema
    )
    conformed_df = conform_to_schema(
        df, {"score": "int", "won": "date", "weight": "int"}
    )
    assert conformed_df.collect() == [(2, date(2022, 1, 2), None)]
