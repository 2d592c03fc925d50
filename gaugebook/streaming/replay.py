"""Replay archived raw rows through a stream, to backfill its tables or to test it before deployment.

The archive is split into ``waves`` batches. The stream is started for each batch and stops when it has caught up,
so every batch after the first resumes solely from stored progress.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugebook.functions.times import time_literal
from gaugebook.schema import Table
from gaugebook.session import concurrent_partition_writers
from gaugebook.sources.files import Folder
from gaugebook.sources.landing import land_feed_lines
from gaugebook.sources.scratch import new_scratch_path
from gaugebook.sources.warehouse import Warehouse
from gaugebook.streaming.ingest import stream_feed_files
from gaugebook.streaming.runner import read_parquet_stream

REPLAY_BATCHES = 3

# Each batch is split into about one file per core, with this lower bound on the target rows per file.
MIN_FILE_ROWS = 25_000


def replay_staged_rows(
    warehouse: Warehouse,
    start_query: Callable[..., StreamingQuery],
    archives: Mapping[Table, DataFrame],
    waves: int = REPLAY_BATCHES,
) -> Warehouse:
    """Replay all archived staging rows, in arrival order, through ``start_query(warehouse, *streams)``.

    Returns a warehouse handle that reflects the state after the last batch.
    """
    spark = warehouse.spark
    input_folders = {
        table: Folder(spark, new_scratch_path(spark, "inbox")) for table in archives
    }
    batch_paths = {
        table: write_arrival_batches(rows, _equal_interval_boundaries(rows, waves))
        for table, rows in archives.items()
    }
    for batch_index in range(waves):
        for table, folder in input_folders.items():
            folder.receive(batch_paths[table][batch_index], f"wave-{batch_index}")
        streams = (
            read_parquet_stream(spark, folder.location, table)
            for table, folder in input_folders.items()
        )
        start_query(warehouse.reopen(), *streams).awaitTermination()
    return warehouse.reopen()


def replay_feed_files(
    warehouse: Warehouse, lines: DataFrame, waves: int = REPLAY_BATCHES
) -> Warehouse:
    """Land all archived feed lines as whole files, in no particular order, and stage them as they arrive."""
    landing_path = new_scratch_path(warehouse.spark, "landing")
    file_batch_index = F.shiftright(F.crc32(F.encode("file_name", "UTF-8")) * waves, 32)
    for batch_index in range(waves):
        folders = land_feed_lines(
            lines.filter(file_batch_index == batch_index), landing_path
        )
        stream_feed_files(warehouse.reopen(), folders).awaitTermination()
    return warehouse.reopen()


def write_arrival_batches(
    rows: DataFrame, bounds: Sequence[date | datetime]
) -> list[str]:
    """Split staged rows at ascending arrival-time boundaries in one pass, and return a Parquet folder per batch."""
    spark = rows.sparkSession
    num_batches = len(bounds) + 1
    folder = Folder(spark, new_scratch_path(spark, "waves"))
    batch_index = sum(
        ((F.col("load_dtm") >= time_literal(bound)).cast("int") for bound in bounds),
        F.lit(0),
    )
    rows_per_file = max(
        MIN_FILE_ROWS,
        rows.count() // (num_batches * spark.sparkContext.defaultParallelism),
    )
    writer = rows.withColumn("wave", batch_index).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    with concurrent_partition_writers(spark, num_batches):
        writer.partitionBy("wave").parquet(folder.location)
    return [folder.subfolder(f"wave={index}") for index in range(num_batches)]


def _equal_interval_boundaries(rows: DataFrame, waves: int) -> list[datetime]:
    """Return the arrival times that split staged rows into intervals of equal length."""
    min_time, max_time = rows.agg(F.min("load_dtm"), F.max("load_dtm")).first()
    if min_time is None:
        min_time = max_time = datetime.min
    return [
        min_time + (max_time - min_time) * batch_index / waves
        for batch_index in range(1, waves)
    ]
