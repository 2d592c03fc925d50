"""Tests for merging duplicate assets, using hand-calculated results."""

from gaugebook.jobs import etl, kpi, loads
from gaugebook.jobs.asset_merge import merge_duplicate_assets
from gaugebook.schema import (
    DIM_ASSET,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    KPI_DAILY,
    MERGED_ASSETS,
    STG_PRODUCTION,
)
from tests.rows import (
    LATER,
    NOW,
    asset,
    create_df,
    make_incident,
    collect_tuples,
    make_raw_reading,
    make_reading,
    store,
)


def test_lowest_id_survives_and_inherits_non_conflicting_rows_from_duplicates(
    spark, mart
):
    store(mart, DIM_ASSET, [asset(8, " w-1", "FACILITY"), asset(9, "W-1 ")])
    oil_by_asset_day = {(1, 1): 1, (8, 1): 2, (8, 2): 3, (9, 2): 4, (2, 2): 5}
    store(
        mart,
        FACT_PRODUCTION,
        [
            make_reading(asset_id, f"2026-01-0{day}", volume)
            for (asset_id, day), volume in oil_by_asset_day.items()
        ],
    )
    incidents = [(9, None), (8, None), (8, None), (9, "TRIP"), (2, None)]
    store(
        mart,
        FACT_DOWNTIME,
        [
            make_incident(n, incident[0], "2026-01-02", "2026-01-03", 1, incident[1])
            for n, incident in enumerate(incidents)
        ],
    )
    loads.load_production(
        mart,
        create_df(spark, STG_PRODUCTION, [make_raw_reading(1, "W-1", "2026-01-06")]),
    )
    kpi.rebuild_kpi_daily(mart, NOW)

    assert collect_tuples(merge_duplicate_assets(mart, LATER)) == [(1, 2, 1)]

    assert sorted(
        collect_tuples(mart.read(MERGED_ASSETS), "asset_id", "survivor_id")
    ) == [(8, 1), (9, 1)]
    assert sorted(collect_tuples(mart.read(DIM_ASSET), "asset_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert sorted(collect_tuples(mart.read(FACT_DOWNTIME), "event_id", "asset_id")) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    assert sorted(
        collect_tuples(
            mart.read(KPI_DAILY),
            "asset_id",
            "oil_bbl_day",
            "downtime_hours",
            "refresh_dtm",
        )
    ) == [
        (1, "1.00", "0.00", str(LATER)),
        (1, "3.00", "3.00", str(LATER)),
        (2, "5.00", "1.00", str(NOW)),
    ]
    version = mart.version
    assert merge_duplicate_assets(mart).isEmpty() and mart.version == version
    assert collect_tuples(
        mart.read(FACT_PRODUCTION, etl.add_calendar_days(mart)), "asset_id"
    ) == [(1,)]
