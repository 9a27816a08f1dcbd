"""Unit tests for column functions on hand-picked values."""

from decimal import Decimal
from functools import partial

import pytest

from tests.rows import at, day
from tests.support import create_df
from tillbook.functions import formatting, text, times


def assert_column_results(spark, function, data_type, cases):
    df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert [result for (result,) in df.select(function("value")).collect()] == list(
        cases.values()
    )


def test_feed_timestamps_are_parsed_strictly_and_truncated_to_seconds(harsh_spark):
    valid = {
        "2024-02-29T23:59:59.999Z": at("2024-02-29 23:59:59"),
        "2025-03-09T02:30:00Z": at("2025-03-09 02:30"),
    }
    invalid = (
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00.Z",
        "2025-01-01T00:00:00Z\n",
        " 2025-01-01T00:00:00Z",
        "0000-01-01T00:00:00Z",
        None,
    )
    assert_column_results(
        harsh_spark, times.read_feed_time, "string", valid | dict.fromkeys(invalid)
    )


def test_only_valid_full_iso_dates_are_parsed(spark):
    invalid = dict.fromkeys(["2025-7-1", "2025-06-31", "2025-07", "2025-07-01 "])
    assert_column_results(
        spark, times.read_date, "string", {"2025-07-01": day("2025-07-01")} | invalid
    )


def test_only_plain_decimal_amounts_are_parsed(spark):
    valid = {amount: Decimal(amount) for amount in ("-0.5", "007", "99999999999.99")}
    invalid = dict.fromkeys(
        ["+1", "1.", ".5", "1.234", "1e2", "1,000", "100000000000", "٣", ""]
    )
    assert_column_results(spark, text.read_amount, "string", valid | invalid)


@pytest.mark.parametrize(
    "zone, texts",
    [
        (
            "America/New_York",
            {
                "2025-03-09 06:59:59": "2025-03-09 01:59:59 EST",
                "2025-03-09 07:00:00": "2025-03-09 03:00:00 EDT",
                "2025-11-02 05:30:00": "2025-11-02 01:30:00 EDT",
                "2025-11-02 06:30:00": "2025-11-02 01:30:00 EST",
            },
        ),
        ("Europe/Berlin", {"2025-07-01 22:30:00": "2025-07-02 00:30:00 CEST"}),
    ],
)
def test_site_time_follows_daylight_saving(harsh_spark, zone, texts):
    cases = {at(utc): local for utc, local in texts.items()} | {None: None}
    assert_column_results(
        harsh_spark, partial(times.site_time_text, zone=zone), "timestamp_ntz", cases
    )


def test_in_month_handles_year_boundary(spark):
    cases = {
        at("2024-12-01"): True,
        at("2024-12-31 23:59:59.999999"): True,
        at("2025-01-01"): False,
    }
    assert_column_results(
        spark, partial(times.in_month, year=2024, month=12), "timestamp_ntz", cases
    )


@pytest.mark.parametrize(
    "function, texts",
    [
        (
            formatting.number_text,
            {"2.5": "3", "-2.5": "-3", "-0.4": "0", "1234567": "1,234,567"},
        ),
        (partial(formatting.number_text, places=3), {"1.05": "1.050"}),
        (
            formatting.dollar_text,
            {"-1234.5": "-$1,234.50", "-0.004": "$0.00", "0.125": "$0.13"},
        ),
        (partial(formatting.dollar_text, places=0), {"999.5": "$1,000"}),
    ],
)
def test_numbers_round_half_away_from_zero(spark, function, texts):
    assert_column_results(
        spark,
        function,
        "decimal(13,3)",
        {Decimal(number): expected for number, expected in texts.items()},
    )


def test_format_percent_avoids_double_rounding(spark):
    pairs = [
        ("49999999.99", "100000000000"),
        ("5", "10000"),
        ("-5", "10000"),
        ("5", "0"),
    ]
    df = create_df(
        spark,
        "part decimal(38,2), whole decimal(38,2)",
        [map(Decimal, pair) for pair in pairs],
    )
    percentages = df.select(
        formatting.format_percent("part", "whole", places=1)
    ).collect()
    assert [percentage for (percentage,) in percentages] == [
        "0.0%",
        "0.1%",
        "-0.1%",
        "0.0%",
    ]


def test_alignment_pads_or_truncates_to_fixed_width(spark):
    assert_column_results(
        spark,
        partial(formatting.left_aligned, width=3),
        "string",
        {"ä": "ä  ", "long": "lon"},
    )
    assert_column_results(
        spark,
        partial(formatting.right_aligned, width=3),
        "string",
        {None: "   ", "long": "lon"},
    )


def test_html_cells_escape_their_text(spark):
    header_cell = partial(formatting.html_cell, header=True, css_id="top")
    assert_column_results(
        spark, header_cell, "string", {"<b> & c": '<th id="top">&lt;b&gt; &amp; c</th>'}
    )


def test_utc_and_local_timestamps_are_formatted_in_site_time_zone(spark):
    same_instant = (
        "2025-06-01T12:00:00Z",
        "2025-06-01T12:00:00.5Z",
        "2025-06-01 08:00:00",
    )
    cases = dict.fromkeys(same_instant, "2025-06-01 08:00:00 EDT") | {
        "06/01/2025": None
    }
    assert_column_results(
        spark, partial(formatting.date_text, zone="America/New_York"), "string", cases
    )


def test_durations_are_formatted_as_human_readable_text(spark):
    cases = {
        0: "0 seconds",
        1: "1 second",
        3605: "1 hour and 5 seconds",
        176520: "2 days, 1 hour, 2 minutes and 0 seconds",
    }
    assert_column_results(spark, formatting.duration_text, "bigint", cases)


def test_format_report_applies_per_column_formatters(spark):
    report_df = create_df(spark, "sku string, units int, sales int", [("a", 1204, -5)])
    formatters = {"units": formatting.number_text, "sales": formatting.dollar_text}
    assert formatting.format_report(report_df, formatters).collect() == [
        ("a", "1,204", "-$5.00")
    ]
