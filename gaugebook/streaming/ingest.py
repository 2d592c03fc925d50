"""Streams that keep the staging, fact and KPI tables up to date.

Each micro-batch is passed to the batch loaders, so streaming and batch runs produce the same tables. The fact
tables serve as state, and a micro-batch reads only the affected days. Each ``stream_*`` function returns the running
query; see `start_stream` for ``every``.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugebook.jobs.etl import load_and_refresh
from gaugebook.jobs.loads import load_downtime, load_production
from gaugebook.jobs.staging import stage_lines
from gaugebook.schema import STG_DOWNTIME, Table, record_names
from gaugebook.session import (
    changed_settings,
    default_settings,
    file_listing_settings,
    set_defaults,
)
from gaugebook.sources.feeds import read_feed_lines
from gaugebook.sources.warehouse import Warehouse
from gaugebook.streaming.runner import (
    MAX_BATCH_BYTES,
    start_combined_stream,
    start_adaptive_stream,
    start_stream,
    create_stream_reader,
)

DISTINCT_INCIDENTS = Table(
    "distinct_incident_messages", STG_DOWNTIME.columns, STG_DOWNTIME.key
)

# Deduplication state is never evicted, so keep it on disk and checkpoint only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_feed_files(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Stage each CSV file that arrives in a feed's folder exactly once, and quarantine its invalid lines.

    The stream keeps using the session's settings to list the folders, so `file_listing_settings` are left in place.
    """
    set_defaults(warehouse.spark, file_listing_settings(warehouse.spark))
    lines = read_feed_lines(create_stream_reader(warehouse.spark, batch_bytes), folders)
    return start_stream(
        warehouse,
        "feed_files",
        lines,
        partial(stage_lines, warehouse, feeds=list(folders)),
        every,
    )


def stream_production_upsert(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw readings, keeping the row with the highest ``load_id`` per key across all batches."""
    process_batch = partial(load_production, warehouse, keep_newer=True)
    return start_adaptive_stream(
        warehouse, "production", readings, process_batch, every
    )


def stream_downtime_load(
    warehouse: Warehouse, incidents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of raw incidents to the fact table, continuing the event id sequence across batches."""
    return start_adaptive_stream(
        warehouse, "downtime", incidents, partial(load_downtime, warehouse), every
    )


def stream_daily_kpis(
    warehouse: Warehouse,
    readings: DataFrame,
    incidents: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Load both raw streams into the fact tables, and refresh the KPIs for the days affected by each batch."""
    process_batch = partial(load_and_refresh, warehouse)
    return start_combined_stream(
        warehouse, "daily_kpis", readings, incidents, process_batch, every
    )


def deduplicate_incident_stream(incidents: DataFrame) -> DataFrame:
    """Deduplicate a stream of raw incident messages, regardless of how late a duplicate arrives.

    The state holds one entry per distinct message. Each Arrow batch is first deduplicated statelessly before the
    shuffle, so that a gateway repeatedly sending one message cannot overload the task that holds its state.
    """
    message_columns = record_names(STG_DOWNTIME)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(message_columns)).append_column(
                "place", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(
                message_columns, use_threads=False
            ).aggregate([("place", "min")])["place_min"]
            yield batch.take(first_indices.to_numpy())

    return incidents.mapInArrow(deduplicate_batches, incidents.schema).dropDuplicates(
        message_columns
    )


def stream_distinct_incidents(
    warehouse: Warehouse,
    incidents: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each new message to ``distinct_incident_messages``.

    ``state_partitions`` defaults to the session's shuffle partition count. The count is fixed when the query
    first starts, so choose it for the eventual size of the state.
    """
    spark = incidents.sparkSession
    shuffle_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with default_settings(spark, ROCKSDB_STATE_SETTINGS), changed_settings(
        spark, shuffle_settings
    ):
        process_batch = partial(warehouse.append, DISTINCT_INCIDENTS)
        return start_stream(
            warehouse,
            "distinct_incidents",
            deduplicate_incident_stream(incidents),
            process_batch,
            every,
        )
