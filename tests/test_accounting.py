"""Tests for allocation, point-in-time field volumes and closing open incidents, using hand-calculated results."""

from collections import Counter
from datetime import date

from gaugebook.jobs.dimensions import load_dim_asset
from gaugebook.plans.allocation import (
    allocate_facility_volumes,
    point_in_time_field_volumes,
)
from gaugebook.plans.corrections import propose_incident_end_times
from gaugebook.plans.validation import validate_downtime
from gaugebook.queries import downtime, production
from gaugebook.schema import (
    ASSET_VERSIONS,
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    FACT_PRODUCTION,
    STG_ASSET,
    STG_DOWNTIME,
    STG_PRODUCTION,
)
from tests.compare import run_sql
from tests.rows import (
    asset,
    collect_multiset,
    calendar_day,
    create_df,
    collect_tuples,
    make_raw_incident,
    make_raw_reading,
    make_reading,
    store,
    write_data_set,
)


def test_facility_volumes_are_allocated_proportionally_to_wells(spark):
    assets = [
        *map(asset, (1, 2, 3, 4)),
        asset(5, kind="FACILITY"),
        asset(6, kind="FACILITY"),
        asset(7, field_id=2),
    ]
    oil_by_asset = {1: 10, 2: 10, 3: 10, 4: 0, 5: 15, 6: 5, 7: 99}
    readings = [
        make_reading(asset_id, "2026-01-01", volume)
        for asset_id, volume in oil_by_asset.items()
    ]
    readings += [make_reading(1, "2026-01-02", 1), make_reading(5, "2026-01-03", 1)]
    readings += [make_reading(2, "2026-01-04", 4), make_reading(5, "2026-01-04", 5)]
    allocated_df = allocate_facility_volumes(
        create_df(spark, FACT_PRODUCTION, readings), create_df(spark, DIM_ASSET, assets)
    )
    assert collect_multiset(
        allocated_df,
        "asset_id",
        "product",
        "allocated_volume",
        "allocation_factor",
        "status",
    ) == Counter(
        [
            (1, "oil", "6.66", 2 / 3, "IMPLAUSIBLE_FACTOR"),
            (2, "oil", "6.67", 2 / 3, "IMPLAUSIBLE_FACTOR"),
            (3, "oil", "6.67", 2 / 3, "IMPLAUSIBLE_FACTOR"),
            (None, "oil", "1.00", None, "UNALLOCATED"),
            (2, "oil", "5.00", 1.25, "ALLOCATED"),
        ]
    )


def test_allocated_totals_reconcile_with_facility_totals(spark, sample_dir):
    allocated_df = (
        production.allocate_facility_volumes(spark, sample_dir)
        .groupBy("product")
        .sum("allocated_volume")
    )
    facility_totals_sql = """SELECT sum(oil_bbl) AS oil, sum(gas_mcf) AS gas, sum(water_bbl) AS water
        FROM fact_production_hourly JOIN dim_asset USING (asset_id) WHERE asset_type = 'FACILITY'"""
    assert [dict(allocated_df.collect())] == run_sql(
        facility_totals_sql, sample_dir
    ).to_pylist()


def test_field_transfer_applies_from_effective_date_ignoring_rejected_and_stale_records(
    spark, mart
):
    store(
        mart, DIM_FIELD, [(field_id, "Other", None, None, None) for field_id in (2, 3)]
    )
    initial_records = [
        (9, *asset(1, field_id=2), "2026-01-02 23:00:00"),
        (8, *asset(1, field_id=3), "2026-01-03"),
        (10, *asset(1, field_id=None), "2026-01-03"),
        (11, *asset(1, field_id=77), "2026-01-03"),
        (12, *asset(2, "c-3", field_id=3), "2026-01-01"),
    ]
    for records in (
        initial_records,
        [*initial_records, (13, *asset(1, field_id=3), "2026-01-04")],
    ):
        load_dim_asset(mart, create_df(spark, STG_ASSET, records))
    rows = [
        *(make_reading(1, f"2026-01-0{day}", day) for day in (1, 2, 3, 4)),
        make_reading(2, "2026-01-05", 5),
    ]
    readings_df = create_df(spark, FACT_PRODUCTION, rows)
    field_volumes_df = point_in_time_field_volumes(
        readings_df, mart.read(DIM_ASSET), mart.read(ASSET_VERSIONS)
    )
    assert collect_tuples(field_volumes_df.orderBy("prod_date"), "field_id") == [
        (1,),
        (2,),
        (2,),
        (3,),
        (1,),
    ]
    assert mart.read(ASSET_VERSIONS).count() == 4


def test_production_on_date_missing_from_calendar_closes_incident(spark, tmp_path):
    tables = {
        DIM_ASSET: [asset(1)],
        DIM_DATE: [calendar_day(date(2026, 1, day)) for day in (1, 3)],
        FACT_PRODUCTION: [
            make_reading(1, "2026-01-01 09:00:00", 4),
            make_reading(1, "2026-01-03", 4),
        ],
        STG_PRODUCTION: [
            make_raw_reading(1, "W-1", "2026-01-01 09:00", "0"),
            make_raw_reading(2, "W-1", "2026-01-02 05:00"),
        ],
        STG_DOWNTIME: [make_raw_incident(1, "W-1", "2026-01-01", None)],
    }
    closed_df = downtime.close_open_incidents(spark, write_data_set(tmp_path, tables))
    assert collect_tuples(closed_df, "end_dt", "closed_by") == [
        ("2026-01-02 05:00:00", "READING")
    ]


def test_incident_end_time_uses_latest_valid_message_or_falls_back_to_production(spark):
    messages = [
        make_raw_incident(1, "W-1", "2026-01-01", None),
        make_raw_incident(2, "W-1", "2026-01-01", "2026-01-01 09:00"),
        make_raw_incident(3, "w-1", "2026-01-01", "2026-01-01 08:00"),
        make_raw_incident(4, "W-1", "2026-01-01", "2025-12-31"),
        make_raw_incident(5, "W-2", "2026-01-01", " "),
        make_raw_incident(6, "W-2", "2026-01-01", None),
        make_raw_incident(7, "W-2", "2026-01-05", ""),
        make_raw_incident(8, "W-2", "2026-01-06", "junk"),
        make_raw_incident(9, "GHOST", "2026-01-01", None),
    ]
    readings = [
        make_reading(2, f"2026-01-0{day}", oil)
        for day, oil in {1: 1, 2: 0, 3: 1, 4: 1}.items()
    ]
    readings.append(make_reading(1, "2026-01-01 01:00:00", 1))
    validated_df = validate_downtime(
        create_df(spark, STG_DOWNTIME, messages),
        create_df(spark, DIM_ASSET, map(asset, (1, 2))),
    )
    proposed_df = propose_incident_end_times(
        validated_df, create_df(spark, FACT_PRODUCTION, readings)
    )
    assert collect_tuples(
        proposed_df.orderBy("asset_id", "start_dt").drop("start_dt")
    ) == [
        (1, 1, "2026-01-01 08:00:00", "MESSAGE", 28_800),
        (2, 2, "2026-01-03 00:00:00", "READING", 172_800),
        (2, 1, None, None, None),
    ]
