"""Streaming tests covering late-arriving data, restarts and replayed micro-batches."""

from collections import Counter
from functools import partial
from itertools import product
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gaugebook.jobs.etl import add_calendar_days
from gaugebook.schema import (
    ERROR_LOG,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    KPI_DAILY,
    QUARANTINED_LINES,
    STG_DOWNTIME,
    STG_PRODUCTION,
)
from gaugebook.streaming import alerts, ingest, reject_rates, sessions
from gaugebook.streaming.runner import read_parquet_stream, start_stream
from tests.rows import (
    to_arrow_table,
    collect_multiset,
    collect_tuples,
    make_raw_incident,
    make_raw_reading,
    make_reading,
    store,
)


class LandingZone:
    """A streaming source directory that receives raw rows for one staging table as Parquet files."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / table.name
        self.table = table
        self.folder.mkdir()

    def send(self, *rows):
        pq.write_table(
            to_arrow_table(self.table, rows), self.folder / f"{uuid4().hex}.parquet"
        )

    def stream(self, **options):
        return read_parquet_stream(self.spark, str(self.folder), self.table, **options)


@pytest.fixture
def readings(spark, tmp_path):
    return LandingZone(spark, tmp_path, STG_PRODUCTION)


@pytest.fixture
def incidents(spark, tmp_path):
    return LandingZone(spark, tmp_path, STG_DOWNTIME)


def run_stream_to_completion(warehouse, start_query, *landing_zones):
    """Start a stream from persisted state only, process all available input, and return the reopened warehouse."""
    start_query(
        warehouse.reopen(), *(zone.stream() for zone in landing_zones)
    ).awaitTermination()
    return warehouse.reopen()


def delete_last_checkpoint_commit(warehouse):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(urlparse(warehouse.location).path).glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def make_raw_outage(load_id, day=1, name="W-1", **kwargs):
    return make_raw_incident(
        load_id, name, f"2026-01-0{day} 06:00", f"2026-01-0{day} 12:00", **kwargs
    )


def test_upsert_keeps_highest_load_id_across_batches(mart, readings):
    store(
        mart,
        FACT_PRODUCTION,
        [make_reading(1, "2026-01-01", 1), make_reading(1, "2026-01-02", 1)],
    )
    readings.send(
        make_raw_reading(9, "W-1", "2026-01-01", "9"),
        make_raw_reading(8, "GHOST", "2026-01-01"),
    )
    run_stream_to_completion(mart, ingest.stream_production_upsert, readings)
    readings.send(
        make_raw_reading(2, "W-1", "2026-01-01", "2"),
        make_raw_reading(-3, "W-1", "2026-01-02", "3"),
    )
    warehouse = run_stream_to_completion(
        mart, ingest.stream_production_upsert, readings
    )
    assert dict(
        collect_tuples(warehouse.read(FACT_PRODUCTION), "date_key", "oil_bbl")
    ) == {20260101: "9.00", 20260102: "3.00"}
    assert warehouse.read(ERROR_LOG).count() == 1


def test_batch_replay_is_idempotent(mart, incidents):
    incidents.send(make_raw_outage(1), make_raw_outage(2, name="GHOST"))
    run_stream_to_completion(mart, ingest.stream_downtime_load, incidents)
    delete_last_checkpoint_commit(mart)
    incidents.send(make_raw_outage(3))
    warehouse = run_stream_to_completion(mart, ingest.stream_downtime_load, incidents)
    assert sorted(collect_tuples(warehouse.read(FACT_DOWNTIME), "event_id")) == [
        (1,),
        (2,),
    ]
    assert warehouse.read(ERROR_LOG).count() == 1


def test_failed_batch_is_rolled_back_and_reprocessed(warehouse, incidents):
    def append_and_crash(batch):
        warehouse.append(STG_DOWNTIME, batch)
        raise ConnectionError("link down")

    incidents.send(make_raw_outage(1))
    incidents.send(make_raw_outage(2))
    with pytest.raises(StreamingQueryException, match="link down"):
        start_stream(
            warehouse, "copy", incidents.stream(batch_bytes=1), append_and_crash, None
        ).awaitTermination()
    assert warehouse.reopen().version == 0
    append_batch = partial(warehouse.append, STG_DOWNTIME)
    start_stream(
        warehouse, "copy", incidents.stream(batch_bytes=1), append_batch, None
    ).awaitTermination()
    assert sorted(collect_tuples(warehouse.read(STG_DOWNTIME), "load_id")) == [
        (1,),
        (2,),
    ]
    assert warehouse.version == 2


def test_kpis_are_independent_of_incident_and_reading_arrival_order(
    mart, readings, incidents
):
    readings.send(make_raw_reading(1, "W-1", "2026-01-01"))
    incidents.send(make_raw_outage(1, day=2))
    warehouse = run_stream_to_completion(
        mart, ingest.stream_daily_kpis, readings, incidents
    )
    assert collect_tuples(warehouse.read(KPI_DAILY), "date_key", "uptime_pct") == [
        (20260101, "100.00")
    ]
    readings.send(make_raw_reading(2, "W-1", "2026-01-02"))
    run_stream_to_completion(mart, ingest.stream_daily_kpis, readings, incidents)
    incidents.send(make_raw_outage(2, day=1))
    warehouse = run_stream_to_completion(
        mart, ingest.stream_daily_kpis, readings, incidents
    )
    assert dict(
        collect_tuples(warehouse.read(KPI_DAILY), "date_key", "uptime_pct")
    ) == {20260101: "75.00", 20260102: "75.00"}


def test_running_stream_stages_each_file_exactly_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = ingest.stream_feed_files(
        warehouse, {"downtime": str(landing_dir)}, every="1 second"
    )
    try:
        for name in ("b", "a"):
            (tmp_path / name).write_text(f"header\n{name},,,,,\ncut short\n")
            (tmp_path / name).rename(landing_dir / f"{name}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        collect_tuples(warehouse.read(STG_DOWNTIME), "load_id", "asset_name")
    ) == [(1, "b"), (2, "a")]
    assert sorted(collect_tuples(warehouse.read(QUARANTINED_LINES), "file_name")) == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_resent_message_is_deduplicated_after_crash(spark, warehouse, incidents):
    original_conf = spark.conf.getAll
    incidents.send(make_raw_outage(1, code=None), make_raw_outage(2, code=None))
    run_stream_to_completion(
        warehouse,
        partial(ingest.stream_distinct_incidents, state_partitions=2),
        incidents,
    )
    assert spark.conf.getAll == original_conf
    delete_last_checkpoint_commit(warehouse)
    incidents.send(make_raw_outage(3, code=None), make_raw_outage(4, code=""))
    warehouse = run_stream_to_completion(
        warehouse, ingest.stream_distinct_incidents, incidents
    )
    assert collect_multiset(
        warehouse.read(ingest.DISTINCT_INCIDENTS), "reason_code"
    ) == Counter([(None,), ("",)])


def test_late_row_updates_its_reject_rate_windows(mart, readings):
    start_query = partial(reject_rates.stream_reject_rates, window_hours=2)
    readings.send(
        make_raw_reading(
            1, "W-1", "2026-01-01", source=None, arrival="2026-02-01 01:00:00"
        )
    )
    run_stream_to_completion(mart, start_query, readings)
    readings.send(
        make_raw_reading(
            2, "GHOST", "2026-01-01", source=None, arrival="2026-02-01 00:59:59"
        )
    )
    rates = run_stream_to_completion(mart, start_query, readings).read(
        reject_rates.REJECT_RATES
    )
    assert sorted(
        collect_tuples(rates, "window_start", "staged_rows", "reject_rate")
    ) == [
        ("2026-01-31 23:00:00", 1, 1.0),
        ("2026-02-01 00:00:00", 2, 0.5),
        ("2026-02-01 01:00:00", 1, 0.0),
    ]


def test_late_reading_merges_two_sessions(mart, readings):
    readings.send(
        make_raw_reading(1, "W-1", "2026-01-01"),
        make_raw_reading(2, "W-1", "2026-01-04"),
    )
    assert (
        run_stream_to_completion(mart, sessions.stream_reporting_sessions, readings)
        .read(sessions.REPORTING_SESSIONS)
        .count()
        == 2
    )
    readings.send(
        make_raw_reading(3, "W-1", "2026-01-02 12:00"),
        make_raw_reading(4, "W-1", "2026-01-05 12:00:01"),
    )
    stored = run_stream_to_completion(
        mart, sessions.stream_reporting_sessions, readings
    ).read(sessions.REPORTING_SESSIONS)
    assert sorted(collect_tuples(stored, "first_dt", "last_dt", "messages")) == [
        ("2026-01-01 00:00:00", "2026-01-04 00:00:00", 3),
        ("2026-01-05 12:00:01", "2026-01-05 12:00:01", 1),
    ]


def test_alerts_are_emitted_exactly_once_regardless_of_arrival_order(
    mart, readings, incidents
):
    readings.send(
        make_raw_reading(1, "W-1", "2026-01-01 06:00"),
        make_raw_reading(2, "W-1", "2026-01-02 07:00"),
    )
    incidents.send(make_raw_outage(10, day=1))
    run_stream_to_completion(
        mart, alerts.stream_readings_in_downtime, readings, incidents
    )
    readings.send(
        make_raw_reading(3, "W-1", "2026-01-01 11:59:59"),
        make_raw_reading(4, "W-1", "2026-01-01 12:00"),
        make_raw_reading(5, "W-1", "2026-01-01 08:00", oil="0"),
    )
    incidents.send(make_raw_incident(11, "W-1", "2026-01-01 13:00", "2027-06-01"))
    alerts_df = run_stream_to_completion(
        mart, alerts.stream_readings_in_downtime, readings, incidents
    ).read(alerts.DOWNTIME_ALERTS)
    assert sorted(collect_tuples(alerts_df, "reading_load_id", "incident_load_id")) == [
        (1, 10),
        (2, 11),
        (3, 10),
    ]


def test_incident_spanning_max_date_range_joins_earlier_and_later_readings(
    mart, readings, incidents
):
    readings.send(
        make_raw_reading(1, "W-1", "2026-01-01 06:00"),
        make_raw_reading(2, "W-2", "2026-01-01 06:00"),
    )
    run_stream_to_completion(
        mart, alerts.stream_readings_in_downtime, readings, incidents
    )
    incidents.send(
        *(
            make_raw_incident(load_id, "W-1", "0001-01-01", "9999-12-31")
            for load_id in range(10, 40)
        )
    )
    run_stream_to_completion(
        mart, alerts.stream_readings_in_downtime, readings, incidents
    )
    readings.send(make_raw_reading(3, "W-1", "2026-01-05 23:59:59"))
    alerts_df = run_stream_to_completion(
        mart, alerts.stream_readings_in_downtime, readings, incidents
    ).read(alerts.DOWNTIME_ALERTS)
    assert collect_multiset(
        alerts_df, "reading_load_id", "incident_load_id"
    ) == Counter(product((1, 3), range(10, 40)))


def test_state_store_has_one_row_per_distinct_message_and_uses_session_shuffle_partitions(
    warehouse, incidents, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    incidents.send(
        *(make_raw_outage(load_id, day=1 + load_id % 2) for load_id in range(500))
    )
    query = ingest.stream_distinct_incidents(warehouse, incidents.stream())
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numShufflePartitions) == (2, 3)
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 0


def test_streamed_reading_is_backfilled_when_missing_calendar_day_is_added(
    mart, readings
):
    readings.send(
        make_raw_reading(2, "W-1", "2026-01-09", "2"),
        make_raw_reading(1, "W-1", "2026-01-09", "1"),
    )
    warehouse = run_stream_to_completion(
        mart, ingest.stream_production_upsert, readings
    )
    assert add_calendar_days(warehouse) == [20260109]
    assert collect_tuples(warehouse.read(KPI_DAILY), "date_key", "oil_bbl_day") == [
        (20260109, "2.00")
    ]
