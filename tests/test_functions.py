"""Tests for timestamp parsing, calendar arithmetic and rounding."""

import datetime
import math
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.functions import clock, geo, measures, periods
from skyledger.schemas import DATE, DOUBLE, STRING, TIME, struct
from tests.builders import parse_datetime, make_df, parse_date, settings


def evaluate(spark, column_fn, values, data_type) -> list:
    df = make_df(spark, [{"value": value} for value in values], struct(value=data_type))
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


VALID_TIMESTAMPS = {
    "2024-02-29": "2024-02-29 00:00",
    "2024-01-31 23:30": "2024-01-31 23:30",
    "2024-01-31T23:59:59": "2024-01-31 23:59:59",
    "2024-01-31 23:30:00.5": "2024-01-31 23:30:00.5",
    "2024-01-31 23:30:00.000001Z": "2024-01-31 23:30:00.000001",
    "2024-01-31 23:30:00-02:00": "2024-01-31 23:30",
    "2024-01-31T00:30:00+14:00": "2024-01-31 00:30",
    "  2024-03-10 02:30:00 ": "2024-03-10 02:30",
    "0001-01-01": "0001-01-01 00:00",
    "1582-10-10": "1582-10-10 00:00",
    "9999-12-31 23:59:59.999999": "9999-12-31 23:59:59.999999",
}
# Deliberately malformed inputs.
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "junk",
        "2024",
        "2024-01",
        "2024-1-01",
        "+2024-01-01",
        "0000-01-01",
        "2023-02-29",
    ],
    *[
        "2024-01-01T",
        "2024-01-01 10",
        "2024-01-01t10:00",
        "2024-01-01  10:00",
        "2024-01-01 24:00",
    ],
    *[
        "2024-01-01 10:60",
        "2024-01-01 23:59:60",
        "2024-01-01 10:00Z",
        "2024-01-01 10:00:00.",
    ],
    *[
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00+15:00",
        "2024-01-01 10:00:00z",
    ],
    *[
        "2024-01-01 10:00:00 UTC",
        "2024-01-01\n",
        "\t2024-01-01",
        "２０２４-01-01",
        "10:00:00",
    ],
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_valid_timestamps_preserve_wall_clock_time(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed = evaluate(spark, clock.parse_timestamp, VALID_TIMESTAMPS, STRING)
    assert parsed == [parse_datetime(time) for time in VALID_TIMESTAMPS.values()]


def test_invalid_timestamps_parse_to_null(spark):
    parsed = evaluate(spark, clock.parse_timestamp, INVALID_TIMESTAMPS, STRING)
    assert dict(zip(INVALID_TIMESTAMPS, parsed)) == dict.fromkeys(INVALID_TIMESTAMPS)


@pytest.mark.parametrize("text", ["junk", None])
def test_strict_parsing_raises_on_invalid_timestamp(spark, text):
    with pytest.raises(PySparkException, match="Unreadable time"):
        evaluate(
            spark,
            lambda value: clock.parse_timestamp(value, strict=True),
            [text],
            STRING,
        )


def test_timestamp_arithmetic_is_exact_and_ignores_daylight_saving(spark):
    times = [
        parse_datetime(time)
        for time in (*VALID_TIMESTAMPS.values(), "1969-12-31 23:59:59.25")
    ]
    since_epoch = [time - parse_datetime("1970-01-01") for time in times]
    assert evaluate(spark, clock.to_micros, times, TIME) == [
        delta // datetime.timedelta(microseconds=1) for delta in since_epoch
    ]
    assert evaluate(spark, clock.hour_number, times, TIME) == [
        delta // datetime.timedelta(hours=1) for delta in since_epoch
    ]
    assert (
        evaluate(spark, lambda t: clock.from_micros(clock.to_micros(t)), times, TIME)
        == times
    )


def test_date_parts_are_zero_padded(spark):
    def get_date_parts(time):
        return F.array(*periods.date_parts_padded(time).values())

    assert evaluate(
        spark,
        get_date_parts,
        [parse_datetime("2024-03-10 02:30"), parse_datetime("0987-11-01 00:00")],
        TIME,
    ) == [
        ["2024", "03", "10", "02"],
        ["0987", "11", "01", "00"],
    ]


def test_previous_month_and_its_length(spark):
    def get_previous_month_and_length(as_of):
        month = periods.previous_month(as_of)
        return F.array(month, periods.days_in_month(month))

    run_dates = map(
        parse_date, ["2024-01-15", "2024-03-31", "2023-03-01", "2100-03-01"]
    )
    assert evaluate(spark, get_previous_month_and_length, run_dates, DATE) == [
        [202312, 31],
        [202402, 29],
        [202302, 28],
        [210002, 28],
    ]


def test_rounding_uses_floating_point_scaling(spark):
    values = [0.25, 0.35, (0.8 + 0.9) / 2, -0.04]
    rounded = evaluate(
        spark, lambda value: measures.round_half_even(value, 1), values, DOUBLE
    )
    assert rounded == [0.2, 0.4, 0.8, 0.0]
    assert math.copysign(1, rounded[-1]) == 1


def test_rounding_matches_numpy_at_every_midpoint(spark):
    tenths = np.arange(-400, 500) / 10
    midpoints = ((tenths[1:] + tenths[:-1]) / 2).tolist()
    rounded = evaluate(
        spark, lambda value: measures.round_half_even(value, 1), midpoints, DOUBLE
    )
    assert rounded == np.round(midpoints, 1).tolist()


def test_distance_across_antimeridian(spark):
    def compute_distance_to(longitude):
        return geo.distance_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), longitude)

    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    distances = evaluate(spark, compute_distance_to, [179.5, -179.5, -0.5], DOUBLE)
    assert distances == pytest.approx([0, km_per_degree, 180 * km_per_degree])


def test_fast_path_skips_regex_for_common_formats_and_rejects_invalid_input(
    spark, monkeypatch
):
    def parse_with_regex(text):
        return F.when(text.rlike(clock.READABLE_TIME), text.try_cast("timestamp_ntz"))

    common_timestamps = [
        "1000-11-11 11:11:11",
        "2024-01-01T01:01:01Z",
        "2024-11-11 11:11:11.101",
    ]
    # Deliberately corrupt each timestamp at every pair of character positions.
    mutated_timestamps = [
        text[:i] + a + text[i + 1 : j] + b + text[j + 1 :]
        for text in common_timestamps
        for i, j in combinations(range(len(text)), 2)
        for a, b in product("01 T:-+.Z\t\x7f", repeat=2)
    ]
    parsed = evaluate(spark, clock.parse_timestamp, mutated_timestamps, STRING)
    assert parsed == evaluate(spark, parse_with_regex, mutated_timestamps, STRING)
    monkeypatch.setattr(clock, "READABLE_TIME", "^$")
    assert None not in evaluate(spark, clock.parse_timestamp, common_timestamps, STRING)
