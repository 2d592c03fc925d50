"""Tests for job resource usage: sort memory, rows read and written, and task counts. All data is synthetic."""

from datetime import date

from pyspark.sql import functions as F

from gaugebook.jobs import etl, loads
from gaugebook.queries import loads as load_queries
from gaugebook.queries import maintenance
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    ERROR_LOG,
    FACT_PRODUCTION,
    MART_TABLES,
    STG_DOWNTIME,
    STG_PRODUCTION,
    PENDING_READINGS,
)
from gaugebook.streaming import alerts, ingest, reject_rates, sessions
from gaugebook.streaming.replay import replay_staged_rows, write_arrival_batches
from tests.plans import get_physical_plan, stages_run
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
from tests.test_streaming import LandingZone, run_stream_to_completion


def make_staggered_readings():
    """Build nine readings for one day, with arrival dates cycling through January, February and March."""
    return [
        make_raw_reading(
            n, "W-1", f"2026-01-01 0{n}:00", arrival=f"2026-0{n % 3 + 1}-01"
        )
        for n in range(9)
    ]


def test_archive_is_split_into_batches_without_buffering_rows(spark):
    staged = create_df(spark, STG_PRODUCTION, make_staggered_readings()).coalesce(1)
    with stages_run(spark) as stages:
        folders = write_arrival_batches(staged, [date(2026, 2, 1), date(2026, 3, 1)])
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]
    for batch_index, folder in enumerate(folders):
        assert collect_multiset(spark.read.parquet(folder)) == collect_multiset(
            staged.filter(f"load_id % 3 = {batch_index}")
        )


def stage_mostly_valid_readings(mart):
    """Stage 1,000 valid readings, one with an unknown asset and one with a date missing from the date dimension."""
    invalid_readings = [
        make_raw_reading(-1, "GHOST", "2026-01-01"),
        make_raw_reading(-2, "W-1", "2026-01-06"),
    ]
    store(
        mart,
        STG_PRODUCTION,
        [
            *invalid_readings,
            *(make_raw_reading(n, "W-1", "2026-01-01", str(n)) for n in range(1000)),
        ],
    )


def test_logging_rejects_does_not_scan_accepted_rows(spark, mart):
    stage_mostly_valid_readings(mart)
    with loads.screened_readings(mart, mart.read(STG_PRODUCTION)) as validated:
        with stages_run(spark) as stages:
            loads.record_rejects(mart, validated)
        assert validated.accepted.count() == 1000
    assert sum(stage.inputRecords() for stage in stages) < 1000
    assert (
        mart.read(ERROR_LOG).count(),
        collect_tuples(mart.read(PENDING_READINGS), "load_id"),
    ) == (2, [(-2,)])


def test_large_upsert_uses_more_tasks_than_configured_shuffle_partitions(
    spark, warehouse, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("gaugebook.operators.merge.SORTED_ROWS", 100)
    store(
        warehouse,
        FACT_PRODUCTION,
        [make_reading(n, "2026-01-01", 1) for n in range(600)],
    )
    updates = create_df(
        spark,
        FACT_PRODUCTION.with_lineage,
        [(*make_reading(n, "2026-01-01", 2), n) for n in range(500, 900)],
    )
    monkeypatch.setattr("gaugebook.jobs.loads.BROADCAST_ROWS", 10)
    loads.upsert_readings(warehouse, updates, keep_newer=True)
    stored = warehouse.read(FACT_PRODUCTION)
    assert max(collect_multiset(stored, F.input_file_name()).values()) <= 150
    assert collect_multiset(stored, "oil_bbl") == {("1.00",): 500, ("2.00",): 400}


def run_replay(mart, start_stream, archives):
    """Replay the staggered readings and return the warehouse, asserting that batches are written without buffering."""
    archives = {STG_PRODUCTION: make_staggered_readings(), **archives}
    archive_dfs = {
        table: create_df(mart.spark, table, rows).coalesce(1)
        for table, rows in archives.items()
    }
    with stages_run(mart.spark) as stages:
        result_warehouse = replay_staged_rows(mart, start_stream, archive_dfs, waves=2)
    first_write_stage = min(
        (stage for stage in stages if stage.outputRecords()),
        key=lambda stage: stage.stageId(),
    )
    assert (
        first_write_stage.outputRecords(),
        first_write_stage.peakExecutionMemory(),
    ) == (9, 0)
    return result_warehouse


def test_alert_replay_does_not_buffer_archive(mart):
    incident = make_raw_incident(1, "W-1", "2026-01-01 02:00", "2026-01-01 05:00")
    result_warehouse = run_replay(
        mart, alerts.stream_readings_in_downtime, {STG_DOWNTIME: [incident]}
    )
    assert sorted(
        collect_tuples(result_warehouse.read(alerts.DOWNTIME_ALERTS), "reading_load_id")
    ) == [(2,), (3,), (4,)]


def test_reject_rate_replay_does_not_buffer_archive(mart):
    rates = run_replay(mart, reject_rates.stream_reject_rates, {}).read(
        reject_rates.REJECT_RATES
    )
    assert collect_multiset(rates, "staged_rows", "rejected_rows") == {(3, 0): 18}


def data_set(folder, *assets):
    """Write a dataset containing the given assets and the staggered readings."""
    populated_tables = {
        DIM_ASSET: assets,
        DIM_DATE: [calendar_day(date(2026, 1, 1))],
        STG_PRODUCTION: make_staggered_readings(),
    }
    return write_data_set(folder, dict.fromkeys(MART_TABLES, ()) | populated_tables)


def test_incremental_runs_read_only_their_own_staged_rows_in_place(
    spark, tmp_path, monkeypatch
):
    load_ids_by_run = []
    input_files = set()
    original_load = etl.load_and_refresh

    def load_spy(warehouse, readings, *args):
        load_ids_by_run.append(
            sorted(load_id for (load_id,) in collect_tuples(readings, "load_id"))
        )
        input_files.update(path.rpartition("/")[2] for path in readings.inputFiles())
        original_load(warehouse, readings, *args)

    monkeypatch.setattr(etl, "load_and_refresh", load_spy)
    assert collect_tuples(
        load_queries.incremental_load(spark, data_set(tmp_path, asset(1))),
        "oil_bbl_day",
    ) == [("9.00",)]
    assert load_ids_by_run == [[0, 3, 6], [1, 4, 7], [2, 5, 8]]
    assert input_files == {"stg_production_hourly.parquet"}


def test_reloading_readings_rewrites_only_changed_partitions(spark, warehouse):
    def upsert_and_list_files(*rows):
        readings = [
            (*make_reading(asset_id, f"2026-01-0{day}", oil, source=None), load_id)
            for day, asset_id, oil, load_id in rows
        ]
        date_keys = loads.upsert_readings(
            warehouse,
            create_df(
                spark, FACT_PRODUCTION.with_lineage, [*readings, *latest_readings]
            ),
        )
        assert date_keys == list(range(20260101, 20260106))
        return [
            set(warehouse.read(FACT_PRODUCTION, [date_key]).inputFiles())
            for date_key in date_keys
        ]

    latest_readings = [
        (*make_reading(9, f"2026-01-0{day}", 9), 100 + day) for day in range(1, 6)
    ]
    corrected = [(1, 1, 7, 10), (1, 1, 1, 11)]
    initial_rows = [*corrected, (2, 1, 1, 21), (3, 1, 1, 31), (4, 1, 1, 41)]
    files_before = upsert_and_list_files(*initial_rows)
    version = warehouse.version
    assert (
        upsert_and_list_files(*initial_rows) == files_before
        and warehouse.version == version
    )
    changed_value = (2, 1, 2, 21)
    older_load_only = (3, 1, 3, 30)
    newer_load = (4, 1, 4, 42)
    new_key = (5, 1, 5, 50)
    files_after = upsert_and_list_files(
        *corrected,
        changed_value,
        older_load_only,
        initial_rows[-1],
        newer_load,
        new_key,
    )
    assert [before == after for before, after in zip(files_before, files_after)] == [
        True,
        False,
        False,
        False,
        False,
    ]
    stored = collect_tuples(
        warehouse.read(FACT_PRODUCTION).filter("asset_id = 1"), "date_key", "oil_bbl"
    )
    assert sorted(stored) == [(20260100 + day, f"{day}.00") for day in range(1, 6)]


def test_asset_merge_pre_aggregates_fact_counts(spark, tmp_path):
    totals = maintenance.merge_duplicate_assets(
        spark, data_set(tmp_path, asset(1), asset(8, " w-1"))
    )
    assert collect_tuples(
        totals, "asset_id", "merged_assets", "readings", "dropped_readings"
    ) == [(1, 1, 9, 9)]
    assert (
        get_physical_plan(totals, "simple").count("functions=[partial_count(1)]") == 2
    )


def test_streaming_many_files_does_not_launch_one_task_per_file(
    spark, warehouse, tmp_path
):
    file_count = 40 + 4 * spark.sparkContext.defaultParallelism
    landing_dir = tmp_path / "inbox"
    for index in range(file_count):
        (landing_dir / str(index)).mkdir(parents=True)
        (landing_dir / str(index) / f"{index}.csv").write_text(
            "header\nW-1,2026-01-01,1,0,0,RTU\n"
        )
    with stages_run(spark) as stages:
        ingest.stream_feed_files(
            warehouse, {"production": str(landing_dir)}
        ).awaitTermination()
    assert max(stage.numTasks() for stage in stages) < file_count / 2
    assert warehouse.read(STG_PRODUCTION).count() == file_count


def test_run_stopped_after_logging_rejects_does_not_write_accepted_rows(spark, mart):
    stage_mostly_valid_readings(mart)
    with stages_run(spark) as stages:
        etl.run_etl(spark, mart.location, stop_after="log_reading_rejects")
    assert sum(stage.outputRecords() for stage in stages) < 1000
    result_warehouse = etl.run_etl(spark, mart.location)
    assert collect_tuples(result_warehouse.read(FACT_PRODUCTION), "oil_bbl") == [
        ("999.00",)
    ]
    assert (
        result_warehouse.read(ERROR_LOG).count(),
        collect_tuples(result_warehouse.read(PENDING_READINGS), "load_id"),
    ) == (2, [(-2,)])


def test_session_replay_does_not_buffer_archive(mart):
    reporting_sessions = run_replay(mart, sessions.stream_reporting_sessions, {}).read(
        sessions.REPORTING_SESSIONS
    )
    assert collect_tuples(reporting_sessions, "first_dt", "last_dt", "messages") == [
        ("2026-01-01 00:00:00", "2026-01-01 08:00:00", 9)
    ]


def limit_rows_per_task(rows, configure, monkeypatch):
    """Set the target rows per task, with one shuffle partition and AQE partition coalescing disabled."""
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("gaugebook.session.TASK_ROWS", rows)


def max_shuffle_rows_per_task(stages):
    return max(
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in stages
        if stage.shuffleReadRecords()
    )


def test_long_incidents_are_joined_in_small_tasks_without_broadcast(
    spark, mart, tmp_path, configure, monkeypatch
):
    limit_rows_per_task(200, configure, monkeypatch)
    monkeypatch.setattr("gaugebook.operators.intervals.BROADCAST_ROWS", 100)
    readings = LandingZone(spark, tmp_path, STG_PRODUCTION)
    incidents = LandingZone(spark, tmp_path, STG_DOWNTIME)
    readings.send(
        *(
            make_raw_reading(n, "W-1", f"2026-01-0{n % 5 + 1} {n % 24:02d}:30")
            for n in range(1200)
        )
    )
    run_stream_to_completion(
        mart, alerts.stream_readings_in_downtime, readings, incidents
    )
    long_incidents = [
        make_raw_incident(n, "W-2", "2026-01-01", "2026-01-06") for n in range(10)
    ]
    incidents.send(
        *long_incidents,
        make_raw_incident(10, "W-1", "2026-01-01 00:30", "2026-01-01 01:30"),
    )
    with stages_run(spark) as stages:
        result_warehouse = run_stream_to_completion(
            mart, alerts.stream_readings_in_downtime, readings, incidents
        )
    assert max(stage.shuffleReadRecords() for stage in stages) == 1200 + 10 * 5 * 24 + 2
    assert max_shuffle_rows_per_task(stages) <= 200
    alert_rows = collect_tuples(
        result_warehouse.read(alerts.DOWNTIME_ALERTS),
        "reading_load_id",
        "incident_load_id",
    )
    assert sorted(alert_rows) == [(n, 10) for n in range(0, 1200, 120)]


def test_backlog_is_validated_in_small_tasks_when_assets_are_not_broadcast(
    spark, mart, configure, monkeypatch
):
    limit_rows_per_task(100, configure, monkeypatch)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    backlog = create_df(
        spark,
        STG_PRODUCTION,
        [make_raw_reading(n, f"W-{n}", "2026-01-01") for n in range(1000)],
    )
    with stages_run(spark) as stages:
        result_warehouse = replay_staged_rows(
            mart, reject_rates.stream_reject_rates, {STG_PRODUCTION: backlog}, waves=1
        )
    assert max_shuffle_rows_per_task(stages) < 110
    assert collect_multiset(
        result_warehouse.read(reject_rates.REJECT_RATES), "staged_rows", "rejected_rows"
    ) == {(1000, 998): 6}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_late_reading_is_merged_with_many_stored_sessions_in_small_tasks(
    spark, mart, tmp_path, configure, monkeypatch
):
    limit_rows_per_task(100, configure, monkeypatch)
    timestamp = F.lit("2026-01-02").cast("timestamp_ntz")
    columns = {
        "month_key": F.lit(202601),
        "asset_id": F.col("id"),
        "first_dt": timestamp,
        "last_dt": timestamp,
    }
    stored = spark.range(1000).withColumns(
        {**columns, "messages": F.lit(1).cast("bigint")}
    )
    mart.append(sessions.REPORTING_SESSIONS, stored)
    readings = LandingZone(spark, tmp_path, STG_PRODUCTION)
    readings.send(make_raw_reading(1, "W-1", "2026-01-01"))
    with stages_run(spark) as stages:
        reporting_sessions = run_stream_to_completion(
            mart, sessions.stream_reporting_sessions, readings
        ).read(sessions.REPORTING_SESSIONS)
    # Allow 3x the row target because each task joins its sessions to two sets of daily summaries.
    assert max_shuffle_rows_per_task(stages) <= 3 * 100
    assert collect_multiset(reporting_sessions, "first_dt", "messages") == {
        ("2026-01-01 00:00:00", 2): 1,
        ("2026-01-02 00:00:00", 1): 999,
    }
