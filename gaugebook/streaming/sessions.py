"""Sessionize each asset's readings. A session ends when the asset stops reporting."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugebook.functions.times import (
    HOUR_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    period_number,
    to_month_key,
)
from gaugebook.operators.intervals import merge_intervals
from gaugebook.plans.validation import production_fact_rows, validate_production
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    ColumnSpec,
    Table,
    id_column,
    time_column,
)
from gaugebook.session import scaled_shuffle_partitions
from gaugebook.sources.scratch import materialized
from gaugebook.sources.warehouse import Warehouse
from gaugebook.streaming.runner import start_adaptive_stream

# Sessions are partitioned by the month in which they end.
REPORTING_SESSIONS = Table(
    "reporting_sessions",
    (
        id_column("month_key"),
        id_column("asset_id"),
        time_column("first_dt"),
        time_column("last_dt"),
        ColumnSpec("messages", "bigint"),
    ),
    key=("asset_id", "first_dt"),
    partition_by="month_key",
)


def stream_reporting_sessions(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = None,
    gap_hours: int = 36,
) -> StreamingQuery:
    """Maintain ``reporting_sessions``, grouping each asset's readings that are at most ``gap_hours`` apart.

    A late-arriving reading can extend an existing session or merge two sessions.
    """
    apply_batch = partial(_extend_sessions, warehouse, gap_hours * HOUR_SECONDS)
    return start_adaptive_stream(
        warehouse, "reporting_sessions", readings, apply_batch, every
    )


def _extend_sessions(warehouse: Warehouse, gap: int, staged: DataFrame) -> None:
    readings = production_fact_rows(
        validate_production(staged, warehouse.read(DIM_ASSET), warehouse.read(DIM_DATE))
    )
    with materialized(_bucket_reading_intervals(readings, gap)) as new_intervals_df:
        # The batch cannot affect sessions that ended before this month.
        first_month = new_intervals_df.agg(
            to_month_key(from_epoch_seconds(F.min("start") - gap))
        ).first()[0]
        if first_month is None:
            return
        affected_months = [
            month
            for month in warehouse.partitions(REPORTING_SESSIONS)
            if month >= first_month
        ]
        existing_intervals_df = warehouse.read(
            REPORTING_SESSIONS, affected_months
        ).select(
            "asset_id",
            epoch_seconds("first_dt").alias("start"),
            epoch_seconds("last_dt").alias("end"),
            "messages",
        )
        intervals_df = new_intervals_df.unionByName(existing_intervals_df)
        merged_df = merge_intervals(intervals_df, ["asset_id"], F.col("messages"), gap)
        last_dt = from_epoch_seconds(F.col("end"))
        sessions_df = merged_df.select(
            to_month_key(last_dt).alias("month_key"),
            "asset_id",
            from_epoch_seconds(F.col("start")).alias("first_dt"),
            last_dt.alias("last_dt"),
            F.col("weight").alias("messages"),
        )
        # One late reading pulls in every session that ended since, so scale by interval count rather than batch size.
        with scaled_shuffle_partitions(sessions_df.sparkSession, intervals_df.count()):
            warehouse.replace_partitions(
                REPORTING_SESSIONS, sessions_df, affected_months
            )


def _bucket_reading_intervals(readings: DataFrame, gap: int) -> DataFrame:
    """Return one interval per asset and ``gap``-second bucket. Readings in a bucket always share a session."""
    reading_epoch = epoch_seconds("prod_dt")
    return (
        readings.groupBy("asset_id", period_number(reading_epoch, gap).alias("period"))
        .agg(
            F.min(reading_epoch).alias("start"),
            F.max(reading_epoch).alias("end"),
            F.count("*").alias("messages"),
        )
        .drop("period")
    )
