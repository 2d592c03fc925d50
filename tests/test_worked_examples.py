"""Boundary-case tests for the analytical queries, checked against hand-calculated results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from gaugebook import schema
from gaugebook.queries import downtime, production, quality, reports
from tests.awkward_data import generate_edge_case_tables
from tests.rows import (
    asset,
    calendar_day,
    make_incident,
    collect_tuples,
    make_raw_incident,
    make_raw_reading,
    make_reading,
    write_data_set,
)

TABLES = dict.fromkeys(generate_edge_case_tables(), []) | {
    schema.DIM_FIELD: [(1, "North", "Basin", "AB", "Acme")],
    schema.DIM_ASSET: [asset(asset_id) for asset_id in (1, 2, 3, 4)],
    schema.DIM_DATE: [calendar_day(date(2026, 1, day)) for day in range(1, 32)],
}


def january_timestamp(day, hours=0, seconds=0):
    """Return a timestamp string offset from midnight on the given day of January 2026."""
    return str(datetime(2026, 1, 1) + timedelta(day - 1, seconds, hours=hours))


def make_incidents(*intervals):
    """Build incidents with sequential IDs from (asset_id, start, end[, reason]) tuples. Reason PM marks planned work."""
    return [
        make_incident(
            incident_id,
            *interval[:3],
            code=(*interval, "TRIP")[3],
            planned="Y" if "PM" in interval else "N",
        )
        for incident_id, interval in enumerate(intervals)
    ]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks a query's result on the given tables, ignoring row order and rounding floats to 9 places."""

    def assert_query_result(query, expected, readings=(), incidents=(), **extra_tables):
        input_tables = {
            schema.FACT_PRODUCTION: readings,
            schema.FACT_DOWNTIME: incidents,
        }
        input_tables |= {
            table: extra_tables[table.name]
            for table in TABLES
            if table.name in extra_tables
        }
        rows = collect_tuples(
            query(spark, write_data_set(tmp_path, TABLES | input_tables))
        )
        rounded = (
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )
        assert Counter(rounded) == Counter(expected)

    return assert_query_result


def test_gap_must_exceed_one_hour_and_150_percent_of_typical_interval(check):
    readings = [
        make_reading(1, january_timestamp(1, hours), 0) for hours in (0, 2, 4, 7)
    ] + [make_reading(1, january_timestamp(1, 10, 1), 0)]
    readings += [
        make_reading(2, january_timestamp(1, 0, seconds), 1)
        for seconds in (0, 60, 120, 3720)
    ] + [make_reading(3, january_timestamp(1), 1)]
    check(
        production.reading_gaps,
        [(1, january_timestamp(1, 7), january_timestamp(1, 10, 1), 10_801, 7_200)],
        readings,
    )


def test_stuck_meter_requires_six_consecutive_identical_nonzero_readings(check):
    oil = [5] * 5 + [7] * 6 + [0] * 6 + [7]
    readings = [
        make_reading(1, january_timestamp(1, 9 * step), volume, source=str(step))
        for step, volume in enumerate(oil)
    ]
    check(
        production.stuck_meter_runs,
        [
            (
                1,
                january_timestamp(1, 45),
                january_timestamp(1, 90),
                6,
                "7.00",
                "0.00",
                "0.00",
            )
        ],
        readings,
    )


def test_anomaly_must_exceed_six_median_absolute_deviations(check):
    oil = [0, 0, "3.99", 9, 9, 10, 10, 11, 11, 16, "16.01"]
    readings = [
        make_reading(
            1, january_timestamp(1, hours), volume, gas=900 if hours == 0 else 1
        )
        for hours, volume in enumerate(oil)
    ]
    expected = [
        (1, january_timestamp(1, hours), "oil", volume, "10.00", "1.00")
        for hours, volume in [(2, "3.99"), (10, "16.01")]
    ]
    check(production.production_anomalies, expected, readings)


def test_hourly_resample_distributes_volume_over_preceding_empty_hours(check):
    readings = [
        make_reading(1, january_timestamp(1, 22.5), 2),
        make_reading(1, january_timestamp(2, 1), 4),
        make_reading(1, january_timestamp(2, 1, 3599), 5),
    ]
    expected_hours = [(22, 1, 2), (23, 0, 3), (24, 0, 3), (25, 2, 3)]
    check(
        production.hourly_resample,
        [
            (1, january_timestamp(1, hour), count, oil, 0, 0)
            for hour, count, oil in expected_hours
        ],
        readings,
    )


def test_missing_days_are_linearly_interpolated(check):
    readings = [
        make_reading(1, january_timestamp(1), 4),
        make_reading(1, january_timestamp(1, 5), 5),
        make_reading(1, january_timestamp(4), 0),
    ]
    expected_days = [(1, 9, False), (2, 6, True), (3, 3, True), (4, 0, False)]
    check(
        production.fill_missing_days,
        [
            (1, january_timestamp(day)[:10], oil, 0, 0, interpolated)
            for day, oil, interpolated in expected_days
        ],
        readings,
    )


def test_rolling_window_spans_seven_calendar_days_and_skips_missing_days(check):
    expected = [
        (1, "2026-01-01", "10.00", 10, None, "10.00"),
        (1, "2026-01-07", "20.00", 15, None, "30.00"),
        (1, "2026-01-08", "5.00", 12.5, "-15.00", "35.00"),
    ]
    readings = [
        make_reading(1, january_timestamp(day), oil)
        for day, oil in [(1, 10), (7, 20), (8, 5)]
    ]
    check(production.rolling_production, expected, readings)


def test_day_is_incomplete_below_90_percent_of_typical_reading_count(check):
    counts = {1: 10, 2: 10, 3: 10, 4: 9, 5: 8}
    readings = [
        make_reading(1, january_timestamp(day, hour), 1)
        for day, count in counts.items()
        for hour in range(count)
    ]
    check(
        production.incomplete_reporting_days, [(1, "2026-01-05", 8, 10, 0.8)], readings
    )


def test_type_curve_well_age_increments_on_start_date_anniversary(check):
    assets = [
        *(asset(asset_id, start_date="2025-01-03") for asset_id in (1, 2, 3)),
        asset(4),
    ]
    oil = {
        (1, 1): 10,
        (1, 2): 0,
        (2, 1): 10,
        (2, 2): 30,
        (3, 2): 40,
        (3, 3): 7,
        (4, 1): 99,
    }
    expected = [
        ("Basin", 0, 3, "10.00", "20.00", "40.00"),
        ("Basin", 1, 1, "7.00", "7.00", "7.00"),
    ]
    readings = [
        make_reading(well, january_timestamp(day), volume)
        for (well, day), volume in oil.items()
    ]
    check(production.well_type_curves, expected, readings, dim_asset=assets)


def test_oil_bridge_reconciles_consecutive_complete_weeks(check):
    oil = {
        (1, 12): 5,
        (2, 5): 7,
        (3, 11): 10,
        (3, 18): 13,
        (4, 6): 10,
        (4, 13): 9,
        (4, 19): 99,
    }
    readings = [
        make_reading(well, january_timestamp(day), volume)
        for (well, day), volume in oil.items()
    ]
    check(
        production.weekly_oil_bridge,
        [(1, "2026-01-12", "27.00", "5.00", "7.00", "3.00", "1.00", "27.00")],
        readings,
    )


def test_peak_outages_count_distinct_assets_and_treat_adjacent_intervals_as_disjoint(
    check,
):
    intervals = [(1, 0, 4), (1, 1, 3), (2, 2, 5), (3, 5, 8), (2, 7, 9), (4, 3, 3)]
    incidents = make_incidents(
        *(
            (asset_id, january_timestamp(1, start), january_timestamp(1, end))
            for asset_id, start, end in intervals
        )
    )
    check(
        downtime.field_peak_outages,
        [(1, 4, 2, january_timestamp(1, 2), 3 * 3600)],
        incidents=incidents,
    )


def test_reliability_merges_adjacent_failures_and_excludes_planned_downtime(check):
    intervals = [
        (1, 0, 1),
        (1, 1, 3),
        (1, 5, 6, "PM"),
        (1, 13, 14),
        (2, 0, 5),
        (3, 2, 1),
    ]
    incidents = make_incidents(
        *(
            (asset_id, january_timestamp(1, start), january_timestamp(1, end), *reason)
            for asset_id, start, end, *reason in intervals
        )
    )
    expected = [(1, 2, 2, 10), (2, 1, 5, None), (3, 0, None, None), (4, 0, None, None)]
    check(downtime.asset_reliability, expected, incidents=incidents)


def test_pareto_ranks_causes_by_hours_then_name(check):
    causes = [
        (" pump", 1, "N"),
        ("PUMP", 2, "N"),
        ("LEAK", 3, "N"),
        (None, 2, "N"),
        ("", None, "N"),
        ("PM", 9, "Y"),
    ]
    incidents = [
        make_incident(
            n, 1, january_timestamp(1), january_timestamp(2), hours, code, None, planned
        )
        for n, (code, hours, planned) in enumerate(causes)
    ]
    expected = [
        ("LEAK", 1, "3.00", 1, 0.375),
        ("PUMP", 2, "3.00", 2, 0.75),
        ("UNSPECIFIED", 2, "2.00", 3, 1),
    ]
    check(
        downtime.downtime_pareto,
        [("WELL", *row) for row in expected],
        incidents=incidents,
    )


def test_chronic_failure_requires_three_same_reason_failures_at_most_72_hours_apart(
    check,
):
    def make_three_failures(asset_id, last_start, last_reason="trip "):
        return [
            (asset_id, january_timestamp(1), january_timestamp(1, 1)),
            (asset_id, january_timestamp(4, 1), january_timestamp(4, 2)),
            (asset_id, last_start, january_timestamp(8), last_reason),
        ]

    incidents = make_incidents(
        *make_three_failures(1, january_timestamp(7, 2)),
        *make_three_failures(2, january_timestamp(7, 2, 1)),
        *make_three_failures(3, january_timestamp(5), "LEAK"),
        *make_three_failures(4, january_timestamp(4, 1)),
    )
    check(
        downtime.chronic_failures,
        [(1, "TRIP", january_timestamp(1), january_timestamp(8), 3)],
        incidents=incidents,
    )


def test_maintenance_effect_counts_failures_in_week_before_and_after(check):
    starts = [
        january_timestamp(3, 0, -1),
        january_timestamp(3),
        january_timestamp(9),
        january_timestamp(9),
        january_timestamp(10),
        january_timestamp(11),
        january_timestamp(18),
    ]
    incidents = make_incidents(
        (1, january_timestamp(10), january_timestamp(11), "PM"),
        (2, january_timestamp(4), january_timestamp(5), "PM"),
        *((1, start, january_timestamp(20)) for start in starts),
    )
    check(
        downtime.maintenance_effect, [("WELL", "PM", 1, 2, 1, 0.5)], incidents=incidents
    )


# Well 1 averages 48 bbl of oil and 24 Mcf of gas on downtime-free days in the 14 days before the 16th. Well 2 has no baseline.
PRODUCTION_HISTORY = [
    make_reading(1, january_timestamp(day), oil, oil / 2)
    for day, oil in {1: 900, 2: 96, 15: 0, 16: 500}.items()
]
LOSS_INCIDENTS = make_incidents(
    (1, january_timestamp(16), january_timestamp(16, 2), "LEAK"),
    (1, january_timestamp(16), january_timestamp(16, 6), "PUMP"),
    (1, january_timestamp(16, 3), january_timestamp(16, 9), "LEAK"),
    (2, january_timestamp(16), january_timestamp(16, 1), "LEAK"),
)


def test_deferred_oil_baseline_uses_downtime_free_days_in_14_day_lookback(check):
    expected = [
        (1, "2026-01-16", 9 * 3600, 2, 48, 18),
        (2, "2026-01-16", 3600, 0, None, None),
    ]
    check(downtime.deferred_oil, expected, PRODUCTION_HISTORY, LOSS_INCIDENTS)


def test_deferred_oil_is_attributed_to_earliest_then_longest_incident(check):
    expected = [
        ("2026-01-01", "PUMP", 6 * 3600, 0, 12),
        ("2026-01-01", "LEAK", 4 * 3600, 3600, 6),
    ]
    check(downtime.deferred_oil_by_reason, expected, PRODUCTION_HISTORY, LOSS_INCIDENTS)


def test_deferred_revenue_is_attributed_to_lowest_incident_id_at_latest_product_prices(
    check,
):
    prices = [
        (9, "2026-01-10", 99, -1),
        (2, "2026-01-16", 50, None),
        (1, "2026-01-16", 60, None),
    ]
    prices.append((3, "2026-01-17", 1, 1))
    expected = [
        ("Acme", "PUMP", 4 * 3600, 0, 8, 4, 400, -4),
        ("Acme", "LEAK", 6 * 3600, 3600, 10, 5, 500, -5),
    ]
    check(
        downtime.deferred_revenue,
        expected,
        PRODUCTION_HISTORY,
        LOSS_INCIDENTS,
        daily_prices=prices,
    )


def test_only_reported_days_that_change_are_restated(check):
    readings = [make_reading(1, january_timestamp(day), 10) for day in (1, 2, 3)]
    updates = [(1, "1"), (1, "7"), (2, "10"), (4, "1")]
    late_readings = [
        make_raw_reading(load_id, "W-1", january_timestamp(day), oil)
        for load_id, (day, oil) in enumerate(updates)
    ]
    expected = [
        (20260101, 1, "-3.00", "0.00", "0.00", "0.00", "100.00", "100.00"),
        (20260103, 1, "0.00", "0.00", "0.00", "6.00", "100.00", "75.00"),
    ]
    late_incidents = [
        make_raw_incident(1, "W-1", january_timestamp(3, 23), january_timestamp(4, 5))
    ]
    check(
        reports.kpi_restatements,
        expected,
        readings,
        stg_production_hourly=late_readings,
        stg_downtime_events=late_incidents,
    )


def test_status_or_field_change_creates_new_asset_version(check):
    states = [
        {},
        {"name": "RENAMED"},
        {"status": "INACTIVE"},
        {"status": "active"},
        {"field_id": None},
        {},
    ]
    records = [
        (day, *asset(1, **state), january_timestamp(day))
        for day, state in enumerate(states, 1)
    ]
    expected = [
        (1, 1, "ACTIVE", 1, january_timestamp(1), january_timestamp(3)),
        (1, 2, "INACTIVE", 1, january_timestamp(3), january_timestamp(6)),
    ]
    expected.append((1, 3, "ACTIVE", 1, january_timestamp(6), None))
    check(quality.asset_status_history, expected, stg_asset=records)
