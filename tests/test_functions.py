"""Tests comparing column expressions with Python's string and datetime handling."""

import math
import sys
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creektally.functions import clocks, geo, numbers, text, times
from tests.awkward_data import TIMESTAMPS
from tests.comparing import collect_rows, settings
from tests.records import at, point


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values):
        schema = "value timestamp_ntz" if isinstance(values[0], datetime) else None
        df = spark.createDataFrame(pa.table({"value": values}), schema)
        return [
            result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))
        ]

    return apply


def test_strip_matches_python_strip(evaluate):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    values = [
        f"{pad}a{pad}b{pad}{pad}" for pad in [*whitespace, "\u200b", "\ufeff"]
    ] + ["", " \n "]
    assert evaluate(text.strip, values) == [value.strip() for value in values]


def test_strip_handles_long_internal_whitespace(evaluate):
    expected = "a" + " " * 200_000 + "b"
    assert evaluate(text.strip, [f" {expected} "]) == [expected]


def test_case_conversion_affects_only_ascii(evaluate):
    assert evaluate(text.ascii_lower, ["ÉLAN İ", None]) == ["Élan İ", None]
    assert evaluate(text.ascii_upper, ["élan ß"]) == ["éLAN ß"]


def test_clock_minutes(evaluate):
    valid = {"0:0": 0, "9:05": 545, "09:5": 545, "23:59": 1439}
    invalid = [
        "24:00",
        "9:60",
        "noon",
        "",
        " 9:05",
        "9:05\n",
        "٩:٠٥",
        "009:05",
        "9:05:00",
        None,
    ]
    assert evaluate(clocks.clock_minutes, list(valid)) == list(valid.values())
    assert evaluate(clocks.clock_minutes, invalid) == [None] * len(invalid)


def test_combine_date_and_time_preserves_time_in_dst_gap(evaluate):
    def combine_with_dst_date(time_col):
        return clocks.combine_date_and_time(F.lit(date(2021, 3, 14)), time_col)

    assert evaluate(combine_with_dst_date, ["2:30", "25:00", None]) == [
        at("2021-03-14 02:30"),
        None,
        None,
    ]


def test_duration_text_matches_pandas(evaluate):
    seconds = [0, 1, 9_000, 86_399, 86_400, 200_000, -1, -79_200, -86_400, -90_000]
    expected = [str(pd.Timedelta(seconds=value)) for value in seconds]
    assert evaluate(clocks.duration_text, [*seconds, None]) == [*expected, "NaT"]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"]
)
@pytest.mark.parametrize("zone", ["UTC", "US/Pacific", "US/Alaska"])
def test_timestamp_formatting_ignores_session_time_zone(
    spark, evaluate, session_zone, zone
):
    utc_times = [at(ts) for ts in TIMESTAMPS if ts > "2000"]
    local_times = [
        ts.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(zone)) for ts in utc_times
    ]
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        zone_strings = evaluate(
            lambda value: times.format_in_zone(value, zone), [*utc_times, None]
        )
        offset_strings = evaluate(
            lambda value: times.format_with_offset(value, zone), utc_times
        )
    assert zone_strings == [
        ts.strftime("%m/%d/%Y %H:%M:%S %Z%z") for ts in local_times
    ] + [None]
    assert offset_strings == [ts.isoformat(" ") for ts in local_times]


def test_format_and_parse_round_trip_truncates_to_seconds(evaluate):
    timestamps = [at(ts) for ts in TIMESTAMPS] + [datetime(1, 1, 1), datetime.max]
    parsed = evaluate(
        lambda utc: times.parse_utc_text(times.format_in_zone(utc, "UTC")), timestamps
    )
    assert parsed == [ts.replace(microsecond=0) for ts in timestamps]


def test_epoch_milliseconds(evaluate):
    millis = [0, -1, 1_615_689_000_123]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(milliseconds=value) for value in millis
    ]
    assert evaluate(times.from_epoch_ms, [*millis, None]) == [*timestamps, None]
    assert evaluate(times.to_epoch_ms, timestamps) == millis


def test_extreme_timestamps_round_trip(evaluate):
    def round_trip(value):
        formatted = times.format_in_zone(times.from_epoch_ms(value), "UTC")
        return times.to_epoch_ms(times.parse_utc_text(formatted))

    millis = [
        1_636_095_600_000_000,
        -1_636_095_600_000_000,
        9_223_371 * 10**9,
        -9_223_371 * 10**9,
    ]
    assert evaluate(round_trip, millis) == millis
    assert all(
        evaluate(lambda value: times.format_in_zone(times.from_epoch_ms(value)), millis)
    )


def test_nonexistent_and_ambiguous_local_times_convert_to_null(evaluate):
    expected = {
        "2021-03-14 01:59": "2021-03-14 09:59",
        "2021-03-14 02:00": None,
        "2021-03-14 03:00": "2021-03-14 10:00",
        "2021-11-07 00:59": "2021-11-07 07:59",
        "2021-11-07 01:00": None,
        "2021-11-07 01:59": None,
        "2021-11-07 02:00": "2021-11-07 10:00",
    }
    assert evaluate(times.unambiguous_utc, [*map(at, expected)]) == [
        *map(at, expected.values())
    ]


def test_usable_points(evaluate):
    usable = [point(-180.0, 90.0), point(0.0, 1.0)]
    unusable = [
        point(0.0, -0.0),
        point(180.1, 0.0),
        point(None, 1.0),
        point(math.nan, 1.0),
        None,
    ]
    assert evaluate(geo.is_usable, usable + unusable) == [True] * 2 + [False] * 5


def test_distance_across_date_line_and_to_antipode(evaluate):
    def compute_distance_to(longitude):
        return geo.distance_m(F.lit(179.5), F.lit(0.0), longitude, F.lit(0.0))

    degree_m = math.pi * geo.EARTH_RADIUS_M / 180
    assert evaluate(compute_distance_to, [-179.5, -0.5]) == pytest.approx(
        [degree_m, 180 * degree_m]
    )


def test_nulls_count_as_zero(evaluate):
    assert evaluate(lambda value: numbers.row_sum(value, F.lit(2)), [1, None]) == [3, 2]
    assert evaluate(
        lambda value: numbers.total(F.when(value > 5, value)), [1, None]
    ) == [0]
    assert evaluate(lambda value: numbers.ratio_or_zero(F.lit(1), value), [2, 0]) == [
        0.5,
        0,
    ]
