"""Alerts for production that an asset reports during a downtime incident."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugebook.functions.numbers import has_positive_volume
from gaugebook.functions.times import (
    key_to_date,
    epoch_seconds,
    from_epoch_days,
    to_date_key,
    to_month_key,
)
from gaugebook.jobs.tables import append_and_read
from gaugebook.operators.intervals import (
    clip_to_days,
    count_hours,
    join_points_to_intervals,
)
from gaugebook.operators.merge import union_all
from gaugebook.plans.validation import (
    downtime_fact_rows,
    is_accepted,
    validate_downtime,
    validate_production,
)
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    VOLUME_COLUMNS,
    Table,
    id_column,
    time_column,
)
from gaugebook.session import scaled_shuffle_partitions
from gaugebook.sources.warehouse import Warehouse, distinct_periods
from gaugebook.streaming.runner import start_combined_stream

_READING_VALUES = (time_column("prod_dt"), *VOLUME_COLUMNS)

DOWNTIME_ALERTS = Table(
    "readings_in_downtime",
    (
        id_column("asset_id"),
        id_column("reading_load_id"),
        id_column("incident_load_id"),
        *_READING_VALUES,
    ),
    key=("asset_id", "reading_load_id", "incident_load_id"),
)

WATCHED_READINGS = Table(
    "watched_readings",
    (
        id_column("date_key"),
        id_column("asset_id"),
        id_column("reading_load_id"),
        *_READING_VALUES,
    ),
    key=("asset_id", "reading_load_id"),
    partition_by="date_key",
)

# Incidents are partitioned by the month in which they end.
WATCHED_INCIDENTS = Table(
    "watched_incidents",
    (
        id_column("month_key"),
        id_column("asset_id"),
        id_column("incident_load_id"),
        time_column("start_dt"),
        time_column("end_dt"),
    ),
    key=("asset_id", "incident_load_id"),
    partition_by="month_key",
)


def stream_readings_in_downtime(
    warehouse: Warehouse,
    readings: DataFrame,
    incidents: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert to ``readings_in_downtime`` for each pair of positive-volume reading and covering incident.

    The alert is emitted once both records have arrived, regardless of their order or the delay between them.
    """
    process_batch = partial(_generate_alerts, warehouse)
    return start_combined_stream(
        warehouse, "readings_in_downtime", readings, incidents, process_batch, every
    )


def _generate_alerts(
    warehouse: Warehouse, staged_readings: DataFrame, staged_incidents: DataFrame
) -> None:
    """Join new incidents to existing readings, then new readings to all incidents, so no pair is matched twice."""
    new_incidents = _append_watched_incidents(warehouse, staged_incidents)
    new_intervals = _incident_intervals_on_days(
        new_incidents, warehouse.partitions(WATCHED_READINGS)
    )
    affected_days = distinct_periods(
        new_intervals, to_date_key(from_epoch_days(F.col("day")))
    )
    # A join runs in its left input's session. Use the stream's session so shuffle tuning affects no other query.
    join_inputs = [
        (
            warehouse.seen_from(staged_readings.sparkSession).read(
                WATCHED_READINGS, affected_days
            ),
            new_intervals,
        )
    ]
    new_readings = _append_watched_readings(warehouse, staged_readings)
    if new_days := distinct_periods(new_readings, "date_key"):
        candidate_months = [
            month
            for month in warehouse.partitions(WATCHED_INCIDENTS)
            if month >= new_days[0] // 100
        ]
        candidate_intervals = _incident_intervals_on_days(
            warehouse.read(WATCHED_INCIDENTS, candidate_months), new_days
        )
        join_inputs.append((new_readings, candidate_intervals))
    _append_alerts(warehouse, join_inputs)


def _append_watched_incidents(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    accepted = downtime_fact_rows(validate_downtime(staged, warehouse.read(DIM_ASSET)))
    keyed_incidents = accepted.withColumns(
        {"incident_load_id": F.col("load_id"), "month_key": to_month_key("end_dt")}
    )
    return append_and_read(warehouse, WATCHED_INCIDENTS, keyed_incidents)


def _append_watched_readings(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    validated = validate_production(
        staged, warehouse.read(DIM_ASSET), warehouse.read(DIM_DATE)
    )
    # As a separate predicate, the volume check would be pushed down to the scan and parse the volumes a second time.
    positive_readings = validated.filter(
        F.when(is_accepted(), has_positive_volume())
    ).withColumnRenamed("load_id", "reading_load_id")
    return append_and_read(warehouse, WATCHED_READINGS, positive_readings)


def _incident_intervals_on_days(
    incidents: DataFrame, date_keys: Collection[int]
) -> DataFrame:
    """Clip incident intervals to the days that have readings, so that a mistyped year adds almost no work."""
    intervals = incidents.withColumns(
        {"start": epoch_seconds("start_dt"), "end": epoch_seconds("end_dt")}
    )
    return clip_to_days(
        intervals, [(key_to_date(key) - date(1970, 1, 1)).days for key in date_keys]
    )


def _append_alerts(
    warehouse: Warehouse, join_inputs: Sequence[tuple[DataFrame, DataFrame]]
) -> None:
    """Join each set of readings to its intervals and append the matches as alerts.

    Both sides are counted to size the shuffle, because a small batch can match many stored rows.
    """
    joined_dfs, max_rows = [], 0
    for readings, intervals in join_inputs:
        hour_count = count_hours(intervals)
        max_rows = max(max_rows, readings.count() + hour_count)
        matches = join_points_to_intervals(
            readings, intervals, ["asset_id"], epoch_seconds("prod_dt"), hour_count
        )
        joined_dfs.append(matches.select(*DOWNTIME_ALERTS.names))
    alerts = union_all(joined_dfs)
    with scaled_shuffle_partitions(alerts.sparkSession, max_rows):
        warehouse.append(DOWNTIME_ALERTS, alerts.hint("rebalance"))
