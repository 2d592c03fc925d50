"""Read raw rows as a stream and apply each micro-batch to the warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from gaugebook.schema import STG_DOWNTIME, STG_PRODUCTION, Table
from gaugebook.session import scaled_shuffle_partitions
from gaugebook.sources.warehouse import Warehouse

# Approximate limit on input bytes per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def create_stream_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader that picks up every new file, regardless of its modification time."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes).option(
        "maxFileAge", "36500d"
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using the table's declared schema."""
    return (
        create_stream_reader(spark, batch_bytes)
        .schema(table.ddl)
        .parquet(folder, recursiveFileLookup=True)
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch, at an interval such as ``"5 minutes"`` or until no input remains.

    A batch's writes and its ID are committed in one transaction. Spark replays the last batch after a
    crash, and the stored ID shows whether it has already been applied. The checkpoint is stored inside
    the warehouse, so the two are always moved or restored together.
    """
    progress_key = f"stream/{name}"

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction():
            if batch_id > warehouse.progress(progress_key, -1):
                apply_batch(batch_df)
                warehouse.record_progress(progress_key, batch_id)
            else:
                # Stateful operators commit their state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

    checkpoint_path = f"{warehouse.location}/_streams/{name}"
    writer = stream_df.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_adaptive_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Run `start_stream` with the number of shuffle partitions scaled to each micro-batch's row count.

    Batches run in the stream's own copy of the session, so the settings of other queries are unaffected.
    """

    def apply_with_scaled_partitions(batch_df: DataFrame) -> None:
        with scaled_shuffle_partitions(batch_df.sparkSession, batch_df.count()):
            apply_batch(batch_df)

    return start_stream(warehouse, name, stream_df, apply_with_scaled_partitions, every)


def start_combined_stream(
    warehouse: Warehouse,
    name: str,
    readings: DataFrame,
    incidents: DataFrame,
    apply_batches: Callable[[DataFrame, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Run `start_adaptive_stream` on both feeds in a single query, so they share one checkpoint."""
    is_reading = F.col("is_reading")
    combined_df = readings.withColumn("is_reading", F.lit(True)).unionByName(
        incidents.withColumn("is_reading", F.lit(False)), allowMissingColumns=True
    )

    def apply_batch(batch_df: DataFrame) -> None:
        apply_batches(
            batch_df.filter(is_reading).select(*STG_PRODUCTION.names),
            batch_df.filter(~is_reading).select(*STG_DOWNTIME.names),
        )

    return start_adaptive_stream(warehouse, name, combined_df, apply_batch, every)
