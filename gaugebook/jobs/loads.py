"""Load staged rows into the fact tables: validate every row, log the rejects and load the rest.

Staging is read in full and is not modified. Reloading it is idempotent for readings, but appends duplicate
incidents and log entries. See `gaugebook.jobs.etl` for idempotent runs.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import to_month_key
from gaugebook.jobs.tables import append_numbered
from gaugebook.operators.constraints import ConstraintViolation
from gaugebook.operators.merge import (
    BROADCAST_ROWS,
    keep_latest,
    merge_upsert,
    collect_partition_stats,
    union_all,
)
from gaugebook.plans.corrections import find_duplicate_reading_keys
from gaugebook.plans.rejects import incident_log_entry, reading_log_entry
from gaugebook.plans.validation import (
    INCIDENT_COLUMNS,
    MISSING_DIM_DATE,
    READING_COLUMNS,
    is_accepted,
    validate_downtime,
    validate_production,
)
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    ERROR_LOG,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    STG_DOWNTIME,
    STG_PRODUCTION,
    PENDING_READINGS,
)
from gaugebook.sources.scratch import materialize, materialized_apart
from gaugebook.sources.warehouse import Warehouse, distinct_periods


class ValidationResult(NamedTuple):
    """Validation output: fact rows to load, error log entries, and readings pending a date dimension row."""

    accepted: DataFrame
    rejects: DataFrame
    waiting: DataFrame | None = None


class DuplicateReadingsError(ConstraintViolation):
    """Raised when a strict load finds duplicate keys among accepted readings. ``conflicts`` lists those keys."""

    def __init__(self, conflicts: DataFrame):
        super().__init__("Accepted readings repeat a key, so none of them were loaded.")
        self.conflicts = conflicts


def load_production(
    warehouse: Warehouse,
    staged: DataFrame | None = None,
    now: datetime | None = None,
    keep_newer: bool = False,
) -> list[int]:
    """Load readings from ``staged`` or the staging table in one transaction. Return the loaded date keys."""
    staged = warehouse.read(STG_PRODUCTION) if staged is None else staged
    with warehouse.transaction(), screened_readings(warehouse, staged) as screened:
        upsert = partial(
            upsert_readings, readings=screened.accepted, keep_newer=keep_newer
        )
        return warehouse.side_by_side(
            upsert, partial(record_rejects, screened=screened, now=now)
        )[0]


def load_production_strict(
    warehouse: Warehouse, now: datetime | None = None
) -> list[int]:
    """Load the staged readings, or raise `DuplicateReadingsError` if the accepted rows have duplicate keys.

    The rejects are logged either way.
    """
    with screened_readings(warehouse, warehouse.read(STG_PRODUCTION)) as screened:
        record_rejects(warehouse, screened, now)
        conflicts = materialize(find_duplicate_reading_keys(screened.accepted))
        if not conflicts.isEmpty():
            raise DuplicateReadingsError(conflicts)
        return upsert_readings(warehouse, screened.accepted)


def load_downtime(
    warehouse: Warehouse, staged: DataFrame | None = None, now: datetime | None = None
) -> None:
    """Load incidents from ``staged`` or the staging table in one transaction, without deduplicating them."""
    staged = warehouse.read(STG_DOWNTIME) if staged is None else staged
    with warehouse.transaction(), screened_incidents(warehouse, staged) as screened:
        record_rejects(warehouse, screened, now)
        append_incidents(warehouse, screened.accepted)


@contextmanager
def screened_readings(
    warehouse: Warehouse, staged: DataFrame, rejects_only: bool = False
) -> Iterator[ValidationResult]:
    """Validate readings once for all the steps of a load. With ``rejects_only``, accepted rows are dropped."""
    validated = validate_production(
        staged, warehouse.read(DIM_ASSET), warehouse.read(DIM_DATE)
    )
    is_pending = (F.col("outcome") == MISSING_DIM_DATE).alias("waits")
    with _materialize_validated(
        validated, [*READING_COLUMNS, is_pending], reading_log_entry(), rejects_only
    ) as (rejected, accepted):
        pending = rejected.filter("waits").withColumn(
            "month_key", to_month_key("prod_dt")
        )
        yield ValidationResult(
            accepted.select(*READING_COLUMNS),
            rejected.select("load_id", "entry.*"),
            pending,
        )


@contextmanager
def screened_incidents(
    warehouse: Warehouse, staged: DataFrame, rejects_only: bool = False
) -> Iterator[ValidationResult]:
    """Validate incidents once for all the steps of a load. With ``rejects_only``, accepted rows are dropped."""
    validated = validate_downtime(staged, warehouse.read(DIM_ASSET))
    with _materialize_validated(
        validated, INCIDENT_COLUMNS, incident_log_entry(), rejects_only
    ) as (rejected, accepted):
        yield ValidationResult(
            accepted.select(*INCIDENT_COLUMNS), rejected.select("load_id", "entry.*")
        )


def _materialize_validated(
    validated: DataFrame, columns: Sequence, log_entry: Column, rejects_only: bool
) -> AbstractContextManager[tuple[DataFrame, DataFrame]]:
    """Materialize the rejected and accepted rows, since parsing is the most expensive part of a load.

    Only rejects keep their raw text. They are stored separately, so logging them does not scan accepted rows.
    """
    filtered = validated.filter(~is_accepted()) if rejects_only else validated
    parsed = filtered.select(*columns, F.when(~is_accepted(), log_entry).alias("entry"))
    return materialized_apart(parsed, F.col("entry").isNotNull())


def record_rejects(
    warehouse: Warehouse, screened: ValidationResult, now: datetime | None = None
) -> None:
    """Log the rejects, and append those missing only a date dimension row to ``waiting_readings``."""
    steps = [partial(log_errors, entries=screened.rejects, now=now)]
    if screened.waiting is not None:
        steps.append(
            partial(Warehouse.append, table=PENDING_READINGS, rows=screened.waiting)
        )
    warehouse.side_by_side(*steps)


def log_errors(
    warehouse: Warehouse, entries: DataFrame, now: datetime | None = None
) -> None:
    """Append entries to the error log, each with a new id and the run timestamp.

    ``process_name`` and ``err_msg`` are required; ``record_key`` and ``row_payload`` are optional.
    """
    append_numbered(warehouse, ERROR_LOG, entries, now)


def append_incidents(warehouse: Warehouse, incidents: DataFrame) -> None:
    """Append incidents to the downtime fact table with new event ids."""
    append_numbered(warehouse, FACT_DOWNTIME, incidents)


def upsert_readings(
    warehouse: Warehouse, readings: DataFrame, keep_newer: bool = False
) -> list[int]:
    """Upsert fact rows, reading and rewriting only their date partitions. Return those date keys.

    For each key, the incoming row with the highest ``load_id`` replaces the stored reading. With
    ``keep_newer``, a stored reading with a higher load id is retained, so rows may arrive out of order.

    An existing partition with few incoming rows is not shuffled: it is copied without the replaced rows, or keeps
    its files if none are replaced. A shuffle merge is used only for partitions that are restated in bulk, or are still
    attached and so have no files of their own yet. A partition reloaded with identical data also keeps its files.
    """
    stats = collect_partition_stats(readings, "date_key", FACT_PRODUCTION.key)
    if not stats.sizes:
        return []
    table = FACT_PRODUCTION.with_lineage
    key = FACT_PRODUCTION.file_order
    updates = keep_latest(readings, key, "load_id") if stats.has_hot_key else readings
    with warehouse.transaction():
        existing_days = stats.sizes.keys() & set(warehouse.partitions(FACT_PRODUCTION))
        managed_days = existing_days - warehouse.attached_partitions(FACT_PRODUCTION)
        if not keep_newer and (
            unchanged_days := _find_unchanged_days(warehouse, updates, managed_days)
        ):
            if unchanged_days == stats.sizes.keys():
                return sorted(stats.sizes)
            updates = updates.filter(~F.col("date_key").isin(*unchanged_days))
            existing_days, managed_days = (
                existing_days - unchanged_days,
                managed_days - unchanged_days,
            )
        broadcast_days = _select_broadcastable_days(
            {day: stats.sizes[day] for day in managed_days}
        )
        merge_target, rewritten_days, retained_dfs = (
            warehouse.read(table, existing_days - broadcast_days),
            existing_days,
            [],
        )
        row_count = sum(stats.sizes.values()) + (
            merge_target.count() if existing_days - broadcast_days else 0
        )
        if broadcast_days:
            update_keys = F.broadcast(
                readings.filter(F.col("date_key").isin(*broadcast_days)).select(*key)
            )
            matched = warehouse.read(table, broadcast_days).join(
                update_keys, key, "left_semi"
            )
            matched_days = set(distinct_periods(matched, "date_key"))
            existing = warehouse.read(table, matched_days)
            merge_target = (
                merge_target.unionByName(existing.join(update_keys, key, "left_semi"))
                if keep_newer
                else merge_target
            )
            retained_dfs = [existing.join(update_keys, key, "left_anti")]
            rewritten_days = existing_days - broadcast_days | matched_days
        merged = merge_upsert(
            merge_target,
            updates,
            key,
            "load_id",
            keep_newer=keep_newer,
            count=row_count,
        )
        warehouse.replace_partitions(
            FACT_PRODUCTION,
            union_all([merged, *retained_dfs]),
            rewritten_days,
            arranged=True,
        )
    return sorted(stats.sizes)


def _find_unchanged_days(
    warehouse: Warehouse, readings: DataFrame, days: set[int]
) -> set[int]:
    """Return the reloaded days where the latest incoming row for each key equals the stored row in every column.

    Rows are compared only on days whose maximum incoming and stored load ids match, so the check is cheap for new data.
    """
    table = FACT_PRODUCTION.with_lineage
    key = FACT_PRODUCTION.file_order

    def get_incoming_and_existing(date_keys: set[int]) -> tuple[DataFrame, DataFrame]:
        loaded = warehouse.read(table, date_keys).filter(F.col("load_id").isNotNull())
        return readings.filter(F.col("date_key").isin(*date_keys)), loaded

    if days:
        incoming, existing = (
            df.groupBy("date_key").agg(F.max("load_id").alias("newest"))
            for df in get_incoming_and_existing(days)
        )
        days = set(
            distinct_periods(
                incoming.join(existing, ["date_key", "newest"]), "date_key"
            )
        )
    if not days:
        return set()
    values = F.struct(*(name for name in table.names if name not in key))
    incoming, existing = get_incoming_and_existing(days)
    joined = incoming.join(existing.select(*key, values.alias("stored")), key, "left")
    # An older incoming row counts as a change only if the stored row is not also in the batch.
    is_identical = values.eqNullSafe(F.col("stored"))
    is_older = F.col("load_id") < F.col("stored.load_id")
    is_unchanged = F.bool_or(is_identical) & F.bool_and(
        is_identical | is_older.eqNullSafe(True)
    )
    changed_keys = (
        joined.groupBy(*key).agg(is_unchanged.alias("stays")).filter(~F.col("stays"))
    )
    return days - set(distinct_periods(changed_keys, "date_key"))


def _select_broadcastable_days(row_counts: Mapping[int, int]) -> set[int]:
    """Select days in ascending order of incoming row count while the running total fits the broadcast limit."""
    days = sorted(row_counts, key=row_counts.get)
    return {
        day
        for day, total in zip(days, accumulate(map(row_counts.get, days)))
        if total <= BROADCAST_ROWS
    }
