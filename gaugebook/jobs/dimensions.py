"""Load and maintain the field, asset and date dimensions."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import event_date
from gaugebook.jobs.open_run import require_no_open_run
from gaugebook.jobs.tables import quarantine
from gaugebook.operators.merge import merge_upsert, union_all
from gaugebook.plans.dimensions import (
    build_dim_date,
    new_asset_versions,
    validate_asset_records,
    validate_field_records,
)
from gaugebook.plans.validation import readings_missing_dim_date
from gaugebook.schema import (
    ASSET_VERSIONS,
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    QUARANTINED_ASSETS,
    QUARANTINED_FIELDS,
    STG_PRODUCTION,
    PENDING_READINGS,
    Table,
)
from gaugebook.sources.scratch import materialized
from gaugebook.sources.warehouse import Warehouse

QUARANTINE_TABLES = {DIM_FIELD: QUARANTINED_FIELDS, DIM_ASSET: QUARANTINED_ASSETS}


def load_dim_field(
    warehouse: Warehouse, records: DataFrame, now: datetime | None = None
) -> None:
    """Upsert valid field records and overwrite ``quarantined_fields`` with this load's rejects."""
    with warehouse.transaction():
        accepted, rejected = validate_field_records(records)
        _load_dimension(warehouse, DIM_FIELD, accepted, rejected, now)


def load_dim_asset(
    warehouse: Warehouse, records: DataFrame, now: datetime | None = None
) -> None:
    """Upsert valid asset records and overwrite ``quarantined_assets`` with this load's rejects.

    The history of overwritten field assignments and statuses is preserved in ``asset_versions``.
    """
    with warehouse.transaction():
        require_no_open_run(warehouse)
        assets, fields, versions = map(
            warehouse.read, (DIM_ASSET, DIM_FIELD, ASSET_VERSIONS)
        )
        valid_records, rejected = validate_asset_records(records, assets, fields)
        with materialized(valid_records) as accepted:
            warehouse.append(
                ASSET_VERSIONS,
                new_asset_versions(records, accepted, assets, fields, versions),
            )
            _load_dimension(warehouse, DIM_ASSET, accepted, rejected, now)


def _load_dimension(
    warehouse: Warehouse,
    table: Table,
    accepted: DataFrame,
    rejected: DataFrame,
    now: datetime | None,
) -> None:
    warehouse.clear(QUARANTINE_TABLES[table])
    quarantine(warehouse, QUARANTINE_TABLES[table], rejected, now)
    warehouse.replace_all(
        table, merge_upsert(warehouse.read(table), accepted, table.key)
    )


def fill_calendar(warehouse: Warehouse, start_date: date, end_date: date) -> None:
    """Insert the missing dates of an inclusive range into the date dimension."""
    with warehouse.transaction():
        require_no_open_run(warehouse)
        missing = build_dim_date(warehouse.spark, start_date, end_date).join(
            warehouse.read(DIM_DATE), "date_key", "left_anti"
        )
        warehouse.append(DIM_DATE, missing.hint("rebalance"))


def extend_calendar(warehouse: Warehouse) -> None:
    """Fill gaps in the date dimension and extend it to cover all valid staged and pending readings."""
    calendar = warehouse.read(DIM_DATE)
    staged = readings_missing_dim_date(
        warehouse.read(STG_PRODUCTION), warehouse.read(DIM_ASSET), calendar
    )
    day = event_date("prod_dt").alias("full_date")
    required_dates = union_all(
        [
            staged.select(day),
            warehouse.read(PENDING_READINGS).select(day),
            calendar.select("full_date"),
        ]
    )
    start_date, end_date = required_dates.agg(
        F.min("full_date"), F.max("full_date")
    ).first()
    if start_date is not None:
        fill_calendar(warehouse, start_date, end_date)
