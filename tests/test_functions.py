"""Tests for column expressions, compared with exact arithmetic in Python. The malformed values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugebook.functions import numbers, text, times
from gaugebook.functions.conditions import any_of, first_match
from tests.rows import create_df, collect_tuples


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate a column expression and return a mapping from each input value to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return {
        value: result
        for value, (result,) in zip(
            values, collect_tuples(df.select(expression(F.col("value"))))
        )
    }


def format_two_decimals(value):
    return str(value.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_try_decimal_parses_only_feed_format(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "1.005": "1.01",
        "-0.005": "-0.01",
        "-0.004": "0.00",
        " +.5 ": "0.50",
        "5.": "5.00",
        "007": "7.00",
    }
    valid["9999999999.994"] = "9999999999.99"
    invalid = [
        None,
        "",
        " ",
        ".",
        "+",
        "1e2",
        "1,5",
        "1 0",
        "1.2.3",
        "NaN",
        "\t1",
        "1\n",
        "٣",
        "9999999999.995",
        "9" * 50,
    ]
    assert evaluate_expression(
        spark, numbers.try_decimal, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_try_timestamp_parses_only_feed_format(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "2026-01-02": "2026-01-02 00:00:00",
        " 2026-01-02T03:04 ": "2026-01-02 03:04:00",
        "2024-02-29 23:59:59": "2024-02-29 23:59:59",
        "2026-03-08 02:30:00": "2026-03-08 02:30:00",
        "0001-01-01": "0001-01-01 00:00:00",
    }
    invalid = [
        None,
        "",
        "2026",
        "2026-1-2",
        "2026-02-29",
        "0000-01-01",
        "2026-01-02 24:00",
        "2026-01-02 03",
        "now",
    ]
    invalid += [
        "2026-01-02 03:04:60",
        "2026-01-02 03:04Z",
        "2026-01-02 03:04:05.6",
        "2026-01-02\n",
    ]
    assert evaluate_expression(
        spark, times.try_timestamp, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_normalize_name_only_trims_spaces_and_uppercases(spark):
    expected = {
        "  w-1 ": "W-1",
        "a b": "A B",
        "\tw": "\tW",
        "\xa0w": "\xa0W",
        "é": "É",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.normalize_name, list(expected)) == expected


def test_planned_flag_is_set_only_for_affirmative_values(spark):
    planned = ["Y", " yes", "True ", "1"]
    unplanned = ["N", "T", "01", "Y\t", "", None]
    expected = dict.fromkeys(planned, "Y") | dict.fromkeys(unplanned, "N")
    assert evaluate_expression(spark, text.planned_flag, list(expected)) == expected


def test_duration_hours_matches_decimal_rounding(spark):
    start = times.time_literal(datetime(2026, 3, 8, 1, 0))
    end = start + F.col("id").cast("interval second")
    for seconds, hours in collect_tuples(
        spark.range(20_000).select("id", numbers.duration_hours(start, end))
    ):
        assert hours == format_two_decimals(Decimal(seconds) / 3600)


def test_uptime_pct_matches_decimal_rounding(spark):
    downtimes = [Decimal(hundredths) / 100 for hundredths in range(6_000)]
    expected = {
        hours: format_two_decimals((24 - hours) * 100 / 24) for hours in downtimes
    }
    assert (
        evaluate_expression(spark, numbers.uptime_pct, downtimes, "decimal(10,2)")
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="uptime_pct does not fit"):
        evaluate_expression(spark, numbers.uptime_pct, [2424], "decimal(10,2)")


def test_volume_sum_is_exact_for_a_month_of_max_readings(spark):
    max_volume = Decimal("9999999999.99")
    seconds = 31 * times.DAY_SECONDS
    readings_df = spark.range(seconds).select(F.lit(max_volume).alias("oil_bbl"))
    assert (
        readings_df.agg(numbers.volume_sum("oil_bbl")).first().oil_bbl
        == max_volume * seconds
    )


def test_rounded_mean_rounds_half_up_without_double_rounding(spark):
    cases = {
        ("0.01", 2): "0.01",
        ("-0.01", 2): "-0.01",
        ("49999.99", 10_000_000): "0.00",
        ("0.00", 0): None,
    }
    df = create_df(spark, "total decimal(38,2), count bigint", cases)
    mean = numbers.rounded_mean(F.col("total"), F.col("count"), "decimal(6,2)")
    assert [value for (value,) in collect_tuples(df.select(mean))] == list(
        cases.values()
    )


def test_time_conversions_round_trip_in_dst_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime.min,
        datetime(9999, 12, 31),
    ]
    seconds = times.epoch_seconds("moment")
    df = create_df(spark, "moment timestamp_ntz", [(ts,) for ts in timestamps])
    converted_df = df.withColumn("key", times.to_date_key("moment")).select(
        seconds,
        times.from_epoch_seconds(seconds),
        "key",
        times.from_date_key("key"),
        times.from_epoch_days(times.period_number(seconds, times.DAY_SECONDS)),
    )
    assert collect_tuples(converted_df) == [
        (
            (ts - datetime(1970, 1, 1)) // timedelta(seconds=1),
            str(ts),
            times.date_to_key(ts),
            day,
            day,
        )
        for ts in timestamps
        for day in [str(ts.date())]
    ]
    assert times.key_to_date(20260308) == date(2026, 3, 8)


def test_labelled_text_round_trips(spark):
    df = create_df(
        spark,
        "a string, b string",
        [("x; y", "p; b=q"), (None, None), ("line\nbreak", "=")],
    )
    formatted_df = df.select(
        text.format_labelled_text({"a": "a", "b": "b"}).alias("text")
    )
    assert collect_tuples(formatted_df) == [
        ("a=x; y; b=p; b=q",),
        ("a=; b=",),
        ("a=line\nbreak; b==",),
    ]
    malformed_df = create_df(spark, "text string", [("b=1; a=2",), (None,)])
    parsed_df = formatted_df.union(malformed_df).select(
        *text.parse_labelled_text(F.col("text"), ["a", "b"])
    )
    assert collect_tuples(parsed_df) == [
        ("x; y", "p; b=q"),
        ("", ""),
        ("line\nbreak", "="),
        (None, None),
        (None, None),
    ]


def test_first_match_returns_label_of_first_true_condition(spark):
    def classify(value):
        return first_match(
            {"NEVER": any_of([]), "SMALL": value < 2, "ODD": value % 2 == 1},
            otherwise="FINE",
        )

    assert evaluate_expression(spark, classify, [1, 2, 3, None], "bigint") == {
        1: "SMALL",
        2: "FINE",
        3: "ODD",
        None: "FINE",
    }
