"""Tests for the loads and KPIs against hand-calculated results. The invalid rows are synthetic test data."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from gaugebook.jobs import dimensions, etl, kpi, loads, staging
from gaugebook.plans import dashboard, validation
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    ERROR_LOG,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    FEEDS,
    KPI_DAILY,
    QUARANTINED_ASSETS,
    QUARANTINED_FIELDS,
    STG_ASSET,
    STG_DOWNTIME,
    STG_FIELD,
    STG_PRODUCTION,
    PENDING_READINGS,
)
from gaugebook.sources.warehouse import Warehouse
from tests.rows import (
    LATER,
    NOW,
    asset,
    collect_multiset,
    create_df,
    make_incident,
    collect_tuples,
    make_raw_incident,
    make_raw_reading,
    make_reading,
    store,
)

# Maps each staged row to its expected validation outcome.
READING_CASES = {
    make_raw_reading(1, "W-1", "2026-01-01 00:00:00", "1.005", "2", "3"): "ACCEPTED",
    make_raw_reading(
        2, " w-1 ", "2026-01-01 01:30:00", " 7.5 ", "+3", ".5"
    ): "ACCEPTED",
    make_raw_reading(3, "C-3", "2026-01-02 00:00:00", "-0.004", "85", "0"): "ACCEPTED",
    make_raw_reading(4, "GHOST", "junk", "-1", "x", "0"): "UNKNOWN_ASSET",
    make_raw_reading(5, None, None, None, None, None): "UNKNOWN_ASSET",
    make_raw_reading(6, "W-1", "2026-02-30 00:00:00", "x"): "BAD_TIMESTAMP",
    make_raw_reading(7, "W-1", "2026-01-01 24:00:00"): "BAD_TIMESTAMP",
    make_raw_reading(8, "W-1", "2026-01-01 02:00:00", "-1", None): "BAD_NUMERIC",
    make_raw_reading(9, "W-1", "2026-01-01 00:00:00", "1e2"): "BAD_NUMERIC",
    make_raw_reading(10, "W-1", "2026-01-01 04:00:00", "9999999999.995"): "BAD_NUMERIC",
    make_raw_reading(
        11, "W-1", "2026-01-01 05:00:00", water="-0.005"
    ): "NEGATIVE_VOLUME",
    make_raw_reading(12, "W-1", "2026-01-09"): "MISSING_DIM_DATE",
    make_raw_reading(13, "W-1", "2026-01-09 01:00:00", "-1"): "NEGATIVE_VOLUME",
    make_raw_reading(14, "W-1", ""): "BAD_TIMESTAMP",
}

INCIDENT_CASES = {
    make_raw_incident(1, "W-1", "2026-01-01 03:00:00", "2026-01-01 07:00:00", " yes"): (
        "ACCEPTED",
        "4.00",
        "Y",
    ),
    make_raw_incident(
        2, "W-1", "2026-01-01 05:00:00", "2026-01-01 07:00:00", None, None
    ): ("ACCEPTED", "2.00", "N"),
    make_raw_incident(3, "W-1", "2026-01-01 08:00:00", "2026-01-01 08:08:42", "1"): (
        "ACCEPTED",
        "0.15",
        "Y",
    ),
    make_raw_incident(4, "W-1", "2026-01-01 09:00:00", "2026-01-01 09:00:17", "T"): (
        "ACCEPTED",
        "0.00",
        "N",
    ),
    make_raw_incident(5, "C-3", "2026-01-02 22:00:00", "2026-01-04 04:00:00", "true"): (
        "ACCEPTED",
        "30.00",
        "Y",
    ),
    make_raw_incident(6, "W-1", "2026-03-08 02:30:00", "2026-03-08 04:00:00"): (
        "ACCEPTED",
        "1.50",
        "N",
    ),
    make_raw_incident(7, "W-1", "2026-01-01 10:00:00", "2026-01-01 10:00:00"): (
        "END_BEFORE_START",
        None,
        "N",
    ),
    make_raw_incident(8, "W-1", "2026-01-01 11:00:00", None): (
        "BAD_TIMESTAMP",
        None,
        "N",
    ),
    make_raw_incident(9, "GHOST", "0001-01-01", "9999-01-01"): (
        "UNKNOWN_ASSET",
        None,
        "N",
    ),
}

EXPECTED_KPIS = [
    (20260101, 1, "8.51", "5.00", "3.50", "6.15", "74.38"),
    (20260102, 3, "0.00", "85.00", "0.00", "30.00", "-25.00"),
]


@pytest.fixture
def staged(mart):
    """Return the mart with all reading and incident test cases staged."""
    store(mart, STG_PRODUCTION, READING_CASES)
    store(mart, STG_DOWNTIME, INCIDENT_CASES)
    return mart


def read_kpi_rows(warehouse):
    return sorted(collect_tuples(warehouse.read(KPI_DAILY).drop("refresh_dtm")))


def ids(warehouse, table):
    return sorted(
        row_id for (row_id,) in collect_tuples(warehouse.read(table), *table.key)
    )


def assert_loaded(warehouse, runs):
    """Assert that the fact tables and error log reflect `runs` complete ETL runs over `staged`."""
    assert warehouse.read(FACT_PRODUCTION).count() == 3
    assert ids(warehouse, FACT_DOWNTIME) == list(range(1, 6 * runs + 1))
    assert ids(warehouse, ERROR_LOG) == list(range(1, 14 * runs + 1))


def test_feed_files_produce_expected_report(mart, tmp_path):
    readings = ["header"]
    for hour in range(72):
        timestamp = datetime(2026, 1, 1) + timedelta(hours=hour)
        readings += [
            f"W-1,{timestamp},8.45,46,2.1,SCADA",
            f"W-2,{timestamp},{4 + 0.03 * hour:.2f},{28 + 0.1 * hour:.2f},1.6,SCADA",
            f"C-3,{timestamp},0,{120 if 7 <= timestamp.hour <= 19 else 85},0,DCS",
        ]
    incidents = [
        "header",
        "W-1,2026-01-02 03:00:00,2026-01-02 07:00:00,PUMP,Worn rod,N",
        "W-2,2026-01-03 11:00:00,2026-01-03 18:00:00,LINE,Wax in the line,N",
        "C-3,2026-01-01 14:00:00,2026-01-01 16:00:00,TRIP,Shaking,N",
    ]
    for feed, lines in zip(FEEDS, (readings, incidents)):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "january.csv").write_text("\n".join(lines))

    report = etl.feeds_to_report(mart, {feed: str(tmp_path / feed) for feed in FEEDS})

    assert collect_tuples(report.drop("asset_type", "field_name", "operator_name")) == [
        ("2026-01-01", "C-3", "0.00", "2495.00", "0.00", "2.00", "91.67"),
        ("2026-01-01", "W-1", "202.80", "1104.00", "50.40", "0.00", "100.00"),
        ("2026-01-01", "W-2", "104.28", "699.60", "38.40", "0.00", "100.00"),
        ("2026-01-02", "C-3", "0.00", "2495.00", "0.00", "0.00", "100.00"),
        ("2026-01-02", "W-1", "202.80", "1104.00", "50.40", "4.00", "83.33"),
        ("2026-01-02", "W-2", "121.56", "757.20", "38.40", "0.00", "100.00"),
        ("2026-01-03", "C-3", "0.00", "2495.00", "0.00", "0.00", "100.00"),
        ("2026-01-03", "W-1", "202.80", "1104.00", "50.40", "0.00", "100.00"),
        ("2026-01-03", "W-2", "138.84", "814.80", "38.40", "7.00", "70.83"),
    ]
    assert collect_tuples(dashboard.summary_metrics(report)) == [
        ("973.08", "13068.60", "266.40", "93.98")
    ]
    assert [
        mart.read(table).count()
        for table in (FACT_PRODUCTION, FACT_DOWNTIME, ERROR_LOG)
    ] == [216, 3, 0]


def test_production_validation_reports_first_failed_rule(spark, mart):
    staged_df = create_df(spark, STG_PRODUCTION, READING_CASES)
    validated = validation.validate_production(
        staged_df, mart.read(DIM_ASSET), mart.read(DIM_DATE)
    )
    assert collect_tuples(validated.orderBy("load_id"), "outcome") == list(
        zip(READING_CASES.values())
    )


def test_downtime_validation_reports_first_failed_rule(spark, mart):
    validated = validation.validate_downtime(
        create_df(spark, STG_DOWNTIME, INCIDENT_CASES), mart.read(DIM_ASSET)
    )
    assert collect_tuples(
        validated.orderBy("load_id"), "outcome", "duration_hours", "is_planned"
    ) == list(INCIDENT_CASES.values())


def test_etl_logs_rejects_and_rerun_duplicates_downtime(spark, staged):
    warehouse = etl.run_etl(spark, staged.location, now=NOW)
    assert_loaded(warehouse, runs=1)
    assert warehouse.read(KPI_DAILY).isEmpty()
    assert set(collect_tuples(warehouse.read(ERROR_LOG), "err_dtm")) == {(str(NOW),)}
    assert set(
        collect_tuples(
            warehouse.read(ERROR_LOG), "record_key", "err_msg", "row_payload"
        )
    ) >= {
        (
            "|",
            "Rejected row: UNKNOWN_ASSET",
            "asset_name=; prod_ts=; oil=; gas=; water=",
        ),
        (
            "1|2026-01-09 00:00:00",
            "Rejected row: MISSING_DIM_DATE date_key=20260109",
            "asset_id=1; prod_dt=2026-01-09 00:00:00; date_key=20260109",
        ),
        (
            "W-1|2026-01-01 11:00:00",
            "Rejected row: BAD_TIMESTAMP",
            "asset_name=W-1; start_ts=2026-01-01 11:00:00; end_ts=; reason=TRIP",
        ),
    }
    kpi.rebuild_kpi_daily(warehouse)
    assert read_kpi_rows(warehouse) == EXPECTED_KPIS

    warehouse = etl.run_etl(spark, staged.location)
    assert_loaded(warehouse, runs=2)
    assert warehouse.read(STG_PRODUCTION).count() == len(READING_CASES)
    kpi.rebuild_kpi_daily(warehouse)
    assert read_kpi_rows(warehouse) == [
        (*EXPECTED_KPIS[0][:5], "12.30", "48.75"),
        (*EXPECTED_KPIS[1][:5], "60.00", "-150.00"),
    ]


def test_resuming_after_each_step_writes_no_duplicates(spark, staged):
    warehouse = etl.run_etl(spark, staged.location, "night", stop_after=etl.STEPS[0])
    assert [
        warehouse.read(table).count() for table in (ERROR_LOG, FACT_PRODUCTION)
    ] == [11, 0]
    store(warehouse, STG_PRODUCTION, [make_raw_reading(99, "W-2", "2026-01-05")])
    with pytest.raises(etl.UnfinishedRunError, match="night"):
        etl.load_new_rows(warehouse)
    with pytest.raises(etl.UnfinishedRunError, match="night"):
        etl.run_etl(spark, staged.location, "morning")
    for step in (*etl.STEPS[1:], None):
        warehouse = etl.run_etl(spark, staged.location, "night", stop_after=step)
    assert_loaded(warehouse, runs=1)
    assert etl.run_etl(spark, staged.location, "night").version == warehouse.version

    etl.load_new_rows(warehouse)
    assert [
        warehouse.read(table).count()
        for table in (FACT_PRODUCTION, FACT_DOWNTIME, ERROR_LOG)
    ] == [4, 6, 14]


def test_unfinished_run_blocks_changes_to_its_inputs(spark, staged):
    warehouse = etl.run_etl(spark, staged.location, stop_after="log_reading_rejects")
    renamed = create_df(spark, STG_ASSET, [(1, *asset(1, "RENAMED"), NOW)])
    with pytest.raises(etl.UnfinishedRunError):
        dimensions.load_dim_asset(warehouse, renamed)
    with pytest.raises(etl.UnfinishedRunError):
        dimensions.fill_calendar(warehouse, date(2026, 1, 9), date(2026, 1, 9))
    with pytest.raises(etl.UnfinishedRunError):
        staging.clear_staging(warehouse)
    warehouse = etl.run_etl(spark, staged.location)
    assert_loaded(warehouse, runs=1)
    dimensions.load_dim_asset(warehouse, renamed)
    assert ("RENAMED",) in collect_tuples(warehouse.read(DIM_ASSET), "asset_name")


def test_retry_completes_run_that_crashed_after_writing(spark, staged, monkeypatch):
    record_progress = Warehouse.record_progress

    def crash_in_last_step(warehouse, name, value):
        if name == etl.OPEN_RUN_KEY and "append_incidents" in value["done"]:
            raise ConnectionError
        record_progress(warehouse, name, value)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Warehouse, "record_progress", crash_in_last_step)
        etl.run_etl(spark, staged.location)
    assert staged.reopen().read(FACT_DOWNTIME).isEmpty()
    assert_loaded(etl.run_etl(spark, staged.location), runs=1)


def test_unknown_stop_after_step_raises(spark, mart):
    with pytest.raises(ValueError, match="stop_after"):
        etl.run_etl(spark, mart.location, stop_after="lunch")


def test_load_upserts_latest_correction_without_rewriting_other_partitions(spark, mart):
    store(
        mart,
        FACT_PRODUCTION,
        [make_reading(1, "2026-01-01", 1), make_reading(1, "2026-01-02", 2)],
    )
    original_files = mart.read(FACT_PRODUCTION, [20260102]).inputFiles()
    corrections = [
        make_raw_reading(2, "w-1", "2026-01-01T00:00", "6", source=None),
        make_raw_reading(1, "W-1", "2026-01-01", "5"),
        make_raw_reading(3, "W-1", "2026-01-01", "-7"),
    ]
    assert loads.load_production(
        mart, create_df(spark, STG_PRODUCTION, corrections)
    ) == [20260101]
    assert sorted(
        collect_tuples(mart.read(FACT_PRODUCTION), "oil_bbl", "source_system")
    ) == [("2.00", "RTU"), ("6.00", None)]
    assert mart.read(FACT_PRODUCTION, [20260102]).inputFiles() == original_files


def test_strict_load_writes_readings_atomically(staged):
    loads.load_production_strict(staged)
    loaded = collect_multiset(staged.read(FACT_PRODUCTION))
    assert loaded.total() == 3
    store(
        staged,
        STG_PRODUCTION,
        [
            make_raw_reading(20, "w-1", "2026-01-01"),
            make_raw_reading(21, "W-2", "2026-01-03"),
        ],
    )
    with pytest.raises(loads.DuplicateReadingsError) as exc_info:
        loads.load_production_strict(staged)
    assert collect_tuples(exc_info.value.conflicts) == [
        (1, "2026-01-01 00:00:00", 2, 1, 20)
    ]
    assert collect_multiset(staged.reopen().read(FACT_PRODUCTION)) == loaded
    assert ids(staged.reopen(), ERROR_LOG) == list(range(1, 23))


def test_duration_overflow_fails_downtime_load(spark, mart):
    version = mart.version
    overflow_df = create_df(
        spark, STG_DOWNTIME, [make_raw_incident(1, "W-1", "1900-01-01", "2026-01-01")]
    )
    with pytest.raises(Exception, match="duration_hours does not fit"):
        loads.load_downtime(mart, overflow_df)
    assert mart.reopen().version == version


def test_any_process_can_log_errors(spark, mart):
    loads.log_errors(
        mart,
        create_df(
            spark, "err_msg string, process_name string", [("timeout", "fetch")] * 2
        ),
        NOW,
    )
    assert collect_multiset(mart.read(ERROR_LOG)) == Counter(
        (err_id, "fetch", None, "timeout", None, str(NOW)) for err_id in (1, 2)
    )


def test_incremental_load_handles_out_of_order_rows_and_refreshes_only_affected_dates(
    mart,
):
    store(
        mart,
        STG_PRODUCTION,
        [
            make_raw_reading(9, "W-1", "2026-01-01", "9"),
            make_raw_reading(8, "W-1", "2026-01-02"),
        ],
    )
    store(
        mart,
        STG_DOWNTIME,
        [make_raw_incident(5, "W-1", "2026-01-03", "2026-01-03 06:00")],
    )
    etl.load_new_rows(mart, NOW)
    store(
        mart,
        STG_PRODUCTION,
        [
            make_raw_reading(1, "W-1", "2026-01-01", "1"),
            make_raw_reading(2, "W-1", "2026-01-03"),
        ],
    )
    warehouse = mart.reopen()
    etl.load_new_rows(warehouse, LATER)
    assert sorted(
        collect_tuples(
            warehouse.read(KPI_DAILY),
            "date_key",
            "oil_bbl_day",
            "uptime_pct",
            "refresh_dtm",
        )
    ) == [
        (20260101, "9.00", "100.00", str(LATER)),
        (20260102, "1.00", "100.00", str(NOW)),
        (20260103, "1.00", "75.00", str(LATER)),
    ]
    version = warehouse.version
    etl.load_new_rows(warehouse)
    assert warehouse.reopen().version == version


def test_adding_calendar_days_backfills_readings_rejected_for_missing_dates(staged):
    etl.load_new_rows(staged)
    store(staged, STG_PRODUCTION, [make_raw_reading(30, "W-2", "2026-01-09", "5")])
    assert etl.add_calendar_days(staged) == [20260109]
    assert read_kpi_rows(staged) == [
        *EXPECTED_KPIS,
        (20260109, 1, "1.00", "0.00", "0.00", "0.00", "100.00"),
    ]
    assert etl.add_calendar_days(staged, (date(2026, 1, 1), date(2026, 1, 31))) == []

    etl.load_new_rows(staged)
    assert [
        staged.read(table).count()
        for table in (FACT_PRODUCTION, FACT_DOWNTIME, ERROR_LOG)
    ] == [5, 6, 14]


@pytest.mark.parametrize("change", ["rename", "clear_staging"])
def test_pending_reading_is_backfilled_after_asset_rename_or_staging_clear(
    spark, staged, change
):
    etl.load_new_rows(staged)
    if change == "rename":
        dimensions.load_dim_asset(
            staged, create_df(spark, STG_ASSET, [(1, *asset(1, "RENAMED"), NOW)])
        )
    else:
        staging.clear_staging(staged)
    assert etl.add_calendar_days(staged, (date(2026, 1, 6), date(2026, 1, 8))) == []
    assert etl.add_calendar_days(staged) == [20260109]
    assert read_kpi_rows(staged) == [
        *EXPECTED_KPIS,
        (20260109, 1, "1.00", "0.00", "0.00", "0.00", "100.00"),
    ]
    assert staged.read(PENDING_READINGS).isEmpty()


def test_full_load_resolves_facts_against_updated_dimensions(spark, mart):
    store(mart, FACT_PRODUCTION, [make_reading(1, "2026-01-01", 1)])
    store(
        mart,
        STG_FIELD,
        [(1, 2, "South", None, None, None, NOW), (2, 3, None, None, None, None, NOW)],
    )
    store(
        mart,
        STG_ASSET,
        [(1, *asset(1, "NEW", field_id=2), NOW), (2, *asset(7, field_id=3), NOW)],
    )
    store(
        mart,
        STG_PRODUCTION,
        [
            make_raw_reading(1, "new", "2031-05-06", "2"),
            make_raw_reading(2, "W-1", "2026-01-02"),
        ],
    )
    store(
        mart,
        STG_DOWNTIME,
        [make_raw_incident(1, "NEW", "2026-01-01", "2026-01-01 06:00")],
    )
    warehouse = etl.load_whole_warehouse(spark, mart.location)
    assert sorted(
        collect_tuples(
            kpi.kpi_view(warehouse),
            "full_date",
            "asset_name",
            "field_name",
            "uptime_pct",
        )
    ) == [
        ("2026-01-01", "NEW", "South", "75.00"),
        ("2031-05-06", "NEW", "South", "100.00"),
    ]
    assert collect_tuples(warehouse.read(ERROR_LOG), "err_msg") == [
        ("Rejected row: UNKNOWN_ASSET",)
    ]
    assert [
        warehouse.read(table).count()
        for table in (QUARANTINED_FIELDS, QUARANTINED_ASSETS)
    ] == [1, 1]


def test_kpi_refresh_overwrites_only_requested_date_range(spark, mart):
    store(
        mart,
        FACT_PRODUCTION,
        [make_reading(1, f"2026-01-0{day}", 1) for day in (1, 2, 3, 5)],
    )
    kpi.rebuild_kpi_daily(mart, NOW)
    updated_readings = [make_reading(1, f"2026-01-0{day}", 2) for day in (1, 3, 4, 5)]
    mart.replace_all(
        FACT_PRODUCTION, create_df(spark, FACT_PRODUCTION, updated_readings)
    )
    store(
        mart,
        FACT_DOWNTIME,
        [make_incident(1, 1, "2026-01-04 23:59:59", "2026-01-05 12:00:00", 12)],
    )

    version = mart.version
    for empty_range in [
        (date(2026, 1, 4), date(2026, 1, 2)),
        (None, date(2026, 1, 4)),
        (date(2026, 1, 2), None),
    ]:
        kpi.refresh_kpi_daily(mart, *empty_range)
    assert mart.version == version

    for _ in range(2):
        kpi.refresh_kpi_daily(mart, date(2026, 1, 2), date(2026, 1, 4), LATER)
        assert sorted(
            collect_tuples(
                mart.read(KPI_DAILY),
                "date_key",
                "oil_bbl_day",
                "uptime_pct",
                "refresh_dtm",
            )
        ) == [
            (20260101, "1.00", "100.00", str(NOW)),
            (20260103, "2.00", "100.00", str(LATER)),
            (20260104, "2.00", "50.00", str(LATER)),
            (20260105, "1.00", "100.00", str(NOW)),
        ]
