"""Streaming reject rates per source system, used to detect a failing gateway within an hour."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugebook.functions.numbers import safe_divide
from gaugebook.functions.times import to_month_key
from gaugebook.plans.validation import (
    is_accepted,
    deduplicate_assets_by_name,
    validate_production,
)
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    ColumnSpec,
    Table,
    id_column,
    time_column,
)
from gaugebook.sources.scratch import materialized
from gaugebook.sources.warehouse import Warehouse, distinct_periods
from gaugebook.streaming.runner import start_adaptive_stream

COUNT_COLUMNS = ("staged_rows", "rejected_rows")

REJECT_RATES = Table(
    "reject_rates",
    (
        id_column("month_key"),
        time_column("window_start"),
        ColumnSpec("source_system"),
        *(ColumnSpec(count, "bigint") for count in COUNT_COLUMNS),
        ColumnSpec("reject_rate", "double"),
    ),
    key=("window_start", "source_system"),
    partition_by="month_key",
)


def stream_reject_rates(
    warehouse: Warehouse,
    readings: DataFrame,
    every: str | None = None,
    window_hours: int = 6,
) -> StreamingQuery:
    """Maintain each source's reject rate in ``reject_rates``, over arrival-time windows that slide by one hour."""
    process_batch = partial(_merge_window_counts, warehouse, window_hours)
    return start_adaptive_stream(
        warehouse, "reject_rates", readings, process_batch, every
    )


def _merge_window_counts(
    warehouse: Warehouse, window_hours: int, staged: DataFrame
) -> None:
    validated = validate_production(
        staged,
        deduplicate_assets_by_name(warehouse.read(DIM_ASSET)),
        warehouse.read(DIM_DATE),
    )
    with materialized(_window_counts(validated, window_hours)) as batch_counts:
        months = distinct_periods(batch_counts, "month_key")
        totals = (
            batch_counts.unionByName(
                warehouse.read(REJECT_RATES, months).drop("reject_rate")
            )
            .groupBy("month_key", *REJECT_RATES.key)
            .agg(*(F.sum(count).alias(count) for count in COUNT_COLUMNS))
            .withColumn(
                "reject_rate", safe_divide(F.col("rejected_rows"), F.col("staged_rows"))
            )
        )
        warehouse.replace_partitions(REJECT_RATES, totals, months)


def _window_counts(validated: DataFrame, window_hours: int) -> DataFrame:
    """Pre-aggregate row counts by hour, so that only the hourly counts are expanded into the sliding windows."""
    return (
        validated.groupBy(F.window("load_dtm", "1 hour"), "source_system")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if(~is_accepted()).alias("rejected_rows"),
        )
        .select(F.col("window.start").alias("hour"), "source_system", *COUNT_COLUMNS)
        .select(
            F.window("hour", f"{window_hours} hours", "1 hour")["start"].alias(
                "window_start"
            ),
            "*",
        )
        .select(
            to_month_key("window_start").alias("month_key"),
            *REJECT_RATES.key,
            *COUNT_COLUMNS,
        )
    )
