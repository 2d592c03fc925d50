"""Tests for the models against brute-force references, synthetic ground truth and held-out data."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugebook.functions.times import time_literal
from gaugebook.models import (
    decline,
    failure_risk,
    level_shifts,
    peer_groups,
    reason_codes,
    weibull,
)
from gaugebook.queries import models as queries
from gaugebook.schema import DIM_ASSET, FACT_DOWNTIME, FACT_PRODUCTION
from gaugebook.sources.dataset import read_tables
from tests.rows import asset, create_df, make_incident, collect_tuples, make_reading

START = datetime(2025, 1, 1)


def make_daily_readings(asset_id, volumes, first_day=0):
    return [
        make_reading(asset_id, START + timedelta(day), f"{oil:.2f}")
        for day, oil in enumerate(volumes, first_day)
    ]


def load_history_before(spark, data_dir, cutoff_date):
    """Load a dataset's assets, plus the readings and incidents that start before the cutoff date."""
    readings, incidents, assets = read_tables(
        spark, data_dir, FACT_PRODUCTION, FACT_DOWNTIME, DIM_ASSET
    )
    cutoff = time_literal(cutoff_date)
    return (
        readings.where(F.col("prod_dt") < cutoff),
        incidents.where(F.col("start_dt") < cutoff),
        assets,
    )


def reference_binary_segmentation(values):
    """Return the length and mean of each segment found by brute-force binary segmentation."""

    def mean(segment):
        return Fraction(sum(segment), len(segment))

    def sum_squared_errors(split):
        return sum(
            (value - mean(segment)) ** 2
            for segment in (values[:split], values[split:])
            for value in segment
        )

    split = min(range(5, len(values) - 4), key=sum_squared_errors, default=None)
    if split:
        low, high = sorted([mean(values[:split]), mean(values[split:])])
        if high > low * Fraction(5, 4):
            return reference_binary_segmentation(
                values[:split]
            ) + reference_binary_segmentation(values[split:])
    return [(len(values), pytest.approx(float(mean(values))))]


def test_level_shifts_match_reference_segmentation(spark):
    rng = Random(1)
    series = [
        [4] * 5 + [5] * 5,
        [400] * 5 + [0, -1] + [501] * 5,
        [1] * 5 + [9] * 4,
        [1] * 5 + [9] * 3 + [1] * 5,
    ]
    series.append([9_999_999_999] * 20 + [1] * 20)
    for _ in range(30):
        levels = rng.choices([0, 10, 12, 20], k=4)
        series.append(
            [
                level + rng.randrange(3)
                for level in levels
                for _ in range(rng.randrange(1, 14))
            ]
        )
    rows = [
        row
        for asset_id, volumes in enumerate(series)
        for row in make_daily_readings(asset_id, volumes)
    ]
    actual = level_shifts.production_level_shifts(
        create_df(spark, FACT_PRODUCTION, rows)
    ).orderBy("asset_id", "first_date")
    expected = []
    for asset_id, volumes in enumerate(series):
        days = [
            str(START.date() + timedelta(day))
            for day, oil in enumerate(volumes)
            if oil > 0
        ]
        for length, mean in reference_binary_segmentation(
            [oil for oil in volumes if oil > 0]
        ):
            expected.append((asset_id, days[0], days[length - 1], length, mean))
            days = days[length:]
    assert collect_tuples(actual) == expected


def reference_weibull_fit(seconds):
    """Return the Weibull shape and scale (in hours) by solving the likelihood equation over all intervals."""
    normalized = np.array(seconds) / max(seconds)
    low, high = 1e-3, 1e9
    for _ in range(200):
        shape = math.sqrt(low * high)
        slope = (
            1 / shape
            + np.log(normalized).mean()
            - np.average(np.log(normalized), weights=normalized**shape)
        )
        low, high = (shape, high) if slope > 0 else (low, shape)
    return shape, (normalized**shape).mean() ** (1 / shape) * max(seconds) / 3600


def test_weibull_fits_match_reference_mle(spark):
    rng = Random(2)
    samples = {
        1: [math.ceil(rng.weibullvariate(90_000, 0.6)) for _ in range(3_000)],
        2: [math.ceil(rng.weibullvariate(5_000, 4)) for _ in range(20)],
        3: [86_400] * 25 + [86_401],
        6: [86_400] * 200 + [1],
        7: [1] * 2_000 + [10**8],
    }
    unfittable_samples = {4: [60] * 30, 5: list(range(1, 20))}
    starts = [
        (asset_id, START + timedelta(seconds=offset))
        for asset_id, seconds in (samples | unfittable_samples).items()
        for offset in accumulate([0, 0, *seconds])
    ]
    rows = [
        make_incident(event_id, asset_id, start, start)
        for event_id, (asset_id, start) in enumerate(starts)
    ]
    rows.append(make_incident(-1, 5, "2030-01-01", "2030-01-02", planned="Y"))
    assets = create_df(
        spark,
        DIM_ASSET,
        [asset(asset_id, field_id=asset_id) for asset_id in range(1, 8)],
    )
    fits = weibull.failure_interval_weibull(
        create_df(spark, FACT_DOWNTIME, rows), assets
    )
    assert sorted(collect_tuples(fits.drop("asset_type"))) == [
        pytest.approx(
            (field_id, len(seconds), *reference_weibull_fit(seconds)), rel=1e-10
        )
        for field_id, seconds in samples.items()
    ]


def test_reserves_recover_synthetic_decline_curve_despite_downtime_and_outlier(spark):
    b, initial_decline, days = 0.5, 0.004, 400
    curve = 900 / (1 + b * initial_decline * np.arange(days + 11_000)) ** (1 / b)
    volumes = curve[:days].copy()
    volumes[300::2] *= 0.75
    volumes[200] *= 40
    outages = [
        (START + timedelta(day), START + timedelta(day, hours=6))
        for day in range(300, days, 2)
    ]
    readings = make_daily_readings(1, volumes)
    for asset_id, recent_volumes in {
        2: [0.5] * 20,
        3: [50] * 13,
        4: range(100, 130),
        5: [100] * 20 + [0] * 180,
    }.items():
        readings += make_daily_readings(
            asset_id, recent_volumes, days - len(recent_volumes)
        )
    reserves = decline.remaining_reserves(
        create_df(
            spark,
            FACT_PRODUCTION,
            readings
            + make_daily_readings(6, [100] * 20)
            + make_daily_readings(7, [0] * days),
        ),
        create_df(
            spark,
            FACT_DOWNTIME,
            [
                make_incident(event_id, 1, *outage)
                for event_id, outage in enumerate(outages)
            ],
        ),
        create_df(spark, DIM_ASSET, map(asset, range(1, 8))),
    )
    declining, uneconomic, short_history, rising, stopped, not_reporting = wells = (
        reserves.orderBy("asset_id").collect()
    )
    assert {well.as_of_date for well in wells} == {START.date() + timedelta(days - 1)}
    assert (declining.b_factor, declining.b_at_limit, declining.decline_floored) == (
        b,
        False,
        False,
    )
    assert declining.current_rate == pytest.approx(curve[days - 1], rel=1e-3)
    assert declining.remaining_oil_bbl == pytest.approx(
        curve[days : days + int(30 * 365.25)].sum(), rel=0.01
    )
    assert declining.life_capped and not uneconomic.life_capped
    assert (uneconomic.status, uneconomic.remaining_oil_bbl) == ("PRODUCING", 0)
    assert (short_history.status, short_history.remaining_oil_bbl) == (
        "TOO_FEW_DAYS",
        None,
    )
    assert (rising.fitted_decline, rising.annual_decline, rising.decline_floored) == (
        0,
        0.05,
        True,
    )
    assert 0 < rising.remaining_oil_bbl < 130 * 30 * 365.25
    for well in (stopped, not_reporting):
        assert (well.status, well.current_rate, well.remaining_oil_bbl) == (
            "STOPPED",
            None,
            0,
        )


def test_forecasts_beat_historical_mean_without_data_leakage(spark, sample_dir):
    sort_cols = ["asset_id", "forecast_date"]
    forecast = (
        queries.forecast_daily_oil(spark, sample_dir).orderBy(*sort_cols).toPandas()
    )
    assert (forecast.groupby("asset_id").size() == 7).all()
    assert forecast.predicted_oil.between(0, math.inf, "left").all()
    held_out = forecast.dropna().astype({"actual_oil": float})
    assert len(held_out) >= 400
    assert (held_out.predicted_oil - held_out.actual_oil).abs().mean() < (
        held_out.baseline_oil - held_out.actual_oil
    ).abs().mean()

    first_date = date(2026, 1, 4)
    history_only_forecast = decline.forecast_daily_oil(
        *load_history_before(spark, sample_dir, first_date), first_date
    )
    np.testing.assert_allclose(
        history_only_forecast.orderBy(*sort_cols).toPandas().predicted_oil,
        forecast.predicted_oil,
        rtol=1e-12,
    )


def test_forecasts_handle_non_producing_wells_and_missing_days(spark):
    rows = (
        make_daily_readings(1, [0] * 14 + [3])
        + make_daily_readings(2, [-1] * 14)
        + make_daily_readings(3, [5] * 13)
    )
    forecast = decline.forecast_daily_oil(
        create_df(spark, FACT_PRODUCTION, rows),
        create_df(spark, FACT_DOWNTIME, []),
        create_df(spark, DIM_ASSET, map(asset, (1, 2, 3))),
        date(2025, 1, 15),
        horizon_days=2,
    )
    assert sorted(collect_tuples(forecast)) == [
        (1, "2025-01-15", 0, 0, "3.00"),
        (1, "2025-01-16", 0, 0, None),
        (2, "2025-01-15", 0, -1, None),
        (2, "2025-01-16", 0, -1, None),
    ]


def test_risk_scores_rank_failures_without_data_leakage(spark, sample_dir):
    scores = (
        queries.failure_risk_scores(spark, sample_dir).orderBy("asset_id").toPandas()
    )
    assert scores.risk.between(0, 1).all()
    failed = scores.failed_next_day
    roc_auc = (scores.risk.rank()[failed].mean() - (failed.sum() + 1) / 2) / (
        ~failed
    ).sum()
    assert roc_auc >= 0.62

    day = date(2025, 12, 31)
    history_only_scores = failure_risk.failure_risk_scores(
        *load_history_before(spark, sample_dir, day + timedelta(1)), day, day
    )
    np.testing.assert_allclose(
        history_only_scores.orderBy("asset_id").toPandas().risk,
        scores.risk[scores.score_date == day],
        1e-6,
    )


def test_labels_count_only_unplanned_incidents_starting_next_day(spark):
    rows = [
        make_incident(event_id, 1, "2025-01-03 23:59:59", "2025-01-05")
        for event_id in (1, 2)
    ]
    rows.append(make_incident(3, 1, "2025-01-04", "2025-01-05", planned="Y"))
    scores = failure_risk.failure_risk_scores(
        create_df(
            spark,
            FACT_PRODUCTION,
            make_daily_readings(1, [1, 1, 1]) + make_daily_readings(404, [1]),
        ),
        create_df(spark, FACT_DOWNTIME, rows),
        create_df(spark, DIM_ASSET, [asset(1)]),
        date(2025, 1, 1),
        date(2025, 1, 9),
    )
    assert sorted(collect_tuples(scores)) == [
        (1, f"2025-01-0{day}", 0.5, day == 2) for day in (1, 2, 3)
    ]


def test_reason_codes_meet_accuracy_threshold_on_held_out_incidents(spark, sample_dir):
    predictions = queries.infer_reason_codes(spark, sample_dir).toPandas()
    assert predictions.event_id.is_unique and predictions.predicted_code.notna().all()
    held_out = predictions.dropna()
    assert len(held_out) >= 200
    assert (held_out.known_code == held_out.predicted_code).mean() >= 0.8


def test_predicted_reason_code_depends_only_on_description(spark):
    train_rows = [
        ("trip ", "Breaker tripped"),
        ("TRIP", "tripped again"),
        ("LEAK", "Leak at flange"),
    ]
    test_rows = [
        ("TRIP", "LEAK AT FLANGE"),
        (None, "breaker"),
        (" ", "???"),
        (None, " "),
    ]
    dated_rows = [("2025-01-01", row) for row in train_rows] + [
        ("2026-01-01", row) for row in test_rows
    ]
    incidents = create_df(
        spark,
        FACT_DOWNTIME,
        [
            make_incident(event_id, 1, day, day, None, *row)
            for event_id, (day, row) in enumerate(dated_rows)
        ],
    )
    predictions = reason_codes.infer_reason_codes(incidents, date(2026, 1, 1))
    assert sorted(collect_tuples(predictions)) == [
        (3, "TRIP", "LEAK"),
        (4, None, "TRIP"),
        (5, None, "TRIP"),
    ]
    assert set(
        collect_tuples(
            reason_codes.infer_reason_codes(incidents, date(2020, 1, 1)),
            "predicted_code",
        )
    ) == {(None,)}


def test_peer_groups_are_compact_and_converged(spark, sample_dir):
    assets = queries.asset_peer_groups(spark, sample_dir).toPandas()
    assert set(assets.peer_group) <= set(range(5))
    points = assets[list(peer_groups.LEVELS)]
    centroids = points.groupby(assets.peer_group).mean()
    assigned_sq_dist = (
        (points.to_numpy() - centroids.loc[assets.peer_group].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist).mean() >= 0.98
    assert (
        assigned_sq_dist.sum()
        <= 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_identical_assets_share_group_with_fewer_distinct_points_than_groups(spark):
    rows = (
        make_daily_readings(1, [3, 5])
        + make_daily_readings(2, [4])
        + make_daily_readings(3, [-9])
    )
    actual = sorted(
        collect_tuples(
            peer_groups.asset_peer_groups(
                create_df(spark, FACT_PRODUCTION, rows), starts=1
            )
        )
    )
    assert [row[1] for row in actual] == pytest.approx([math.log(5), math.log(5), 0])
    members = defaultdict(list)
    for asset_id, *_, group in actual:
        members[group].append(asset_id)
    assert sorted(members.values()) == [[1, 2], [3]]
