"""Test the data quality checks against hand-computed results."""

from skyledger.quality.clipping import clipped_monthly_mean
from skyledger.quality.feed import late_arrival_report
from skyledger.quality.gauges import rain_counter_carryover
from skyledger.quality.thermometers import checked_daily_temperature, stuck_sensor_runs
from tests.builders import (
    parse_datetime,
    parse_date,
    collect_single_row,
    get_physical_plan,
    reading,
    collect_tuples,
    typed,
)


def series(spark, measure: str, values: dict[str, float | None]):
    """Build readings of one measure from values keyed by day and time in January 2024."""
    return typed(
        spark,
        [reading(f"2024-01-{time}", **{measure: values[time]}) for time in values],
    )


def test_rejected_readings_are_quarantined_with_reason(spark, tmp_path):
    temperatures = {
        "01 21:00": 1,
        "01 23:00": 85,
        "02 00:00": 20,
        "02 03:00": 2,
        "03 00:00": -127,
    }
    quarantine_path = str(tmp_path / "rejected")
    daily_df = checked_daily_temperature(
        series(spark, "temp_c", temperatures), quarantine_path
    )
    assert collect_tuples(
        daily_df, "obs_date", "n_out_of_range", "n_spikes", "n_kept", "temp_med"
    ) == [
        (parse_date("2024-01-01"), 1, 0, 1, 1),
        (parse_date("2024-01-02"), 0, 1, 1, 2),
        (parse_date("2024-01-03"), 1, 0, 0, None),
    ]
    assert collect_tuples(spark.read.parquet(quarantine_path)) == [
        (1, parse_datetime("2024-01-01 23:00"), 85, "out_of_range"),
        (1, parse_datetime("2024-01-02 00:00"), 20, "spike"),
        (1, parse_datetime("2024-01-03 00:00"), -127, "out_of_range"),
    ]


def test_stuck_run_spans_gaps_but_ends_on_value_change(spark):
    stuck_values = {
        "01 22:00": 5,
        "01 23:00": 5,
        "02 01:00": None,
        "09 01:00": 5,
        "09 02:00": 5,
    }
    later_values = {"09 03:00": 6, "09 04:00": 5, "10 04:00": 5}
    runs = stuck_sensor_runs(series(spark, "temp_c", stuck_values | later_values))
    assert collect_tuples(runs) == [
        (
            1,
            parse_datetime("2024-01-01 22:00"),
            parse_datetime("2024-01-09 02:00"),
            4,
            5,
        )
    ]


def test_late_counter_reset_is_corrected(spark):
    counter = {
        "01 23:00": 8,
        "02 00:10": 8.25,
        "02 00:20": 0,
        "02 18:00": 1.5,
        "02 19:00": 0,
    }
    carryover_df = rain_counter_carryover(series(spark, "rain_day", counter))
    assert collect_tuples(carryover_df) == [
        (1, parse_date("2024-01-02"), 8, parse_datetime("2024-01-02 00:20"), 8.25, 1.5)
    ]


def test_rows_with_same_arrival_time_are_not_mutually_out_of_order(spark):
    rows = [
        *[
            reading(f"2024-01-01 {hour}:00", received="2024-01-01 12:00")
            for hour in (10, 12)
        ],
        *[
            reading(f"2024-01-01 {hour}:00", received="2024-01-01 13:00")
            for hour in (11, 12, 13)
        ],
    ]
    report = collect_single_row(late_arrival_report(typed(spark, rows)))
    assert (report["out_of_order"], report["over_1_hour"]) == (1, 2)


def test_clipping_distinguishes_values_in_same_bin(spark):
    values = [*[10.0] * 30, 10.00001, 10.001, 85.0]
    readings = typed(spark, [reading("2024-01-01", temp_c=value) for value in values])
    assert collect_tuples(clipped_monthly_mean(readings)) == [
        (1, 202401, 3, 30, 3, 10, 0)
    ]


def test_out_of_order_rows_are_detected_without_self_join(spark):
    arrivals = {
        "01 12:00": ["01 09:00", "01 11:00"],
        "01 13:00": ["01 10:00", "01 11:00"],
    }
    arrivals["05 00:00"] = ["01 08:00", "01 08:00", "04 00:00", "03 00:00"]
    rows = [
        reading(f"2024-01-{event_time}", received=f"2024-01-{arrival_time}")
        for arrival_time, event_times in arrivals.items()
        for event_time in event_times
    ]
    report = late_arrival_report(typed(spark, rows))
    assert "Join" not in get_physical_plan(report)
    assert collect_tuples(report, "n_readings", "out_of_order") == [(8, 3)]
