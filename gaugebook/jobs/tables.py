"""Create tables and insert rows, enforcing their declared schemas and constraints."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.conditions import any_of
from gaugebook.operators.constraints import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
    check_unique,
    conform_schema,
    raise_on_violations,
    row_rules,
)
from gaugebook.operators.ids import assign_surrogate_ids
from gaugebook.schema import MART_TABLES, Table
from gaugebook.sources.warehouse import Warehouse, distinct_periods


def create_warehouse(
    spark: SparkSession, location: str, imports: Mapping[Table, DataFrame] | None = None
) -> Warehouse:
    """Create any missing mart tables at a location, seeding them from ``imports`` where provided.

    Existing tables are not modified, so this is idempotent. If any import has a duplicate
    key or a null in a required column, `ConstraintViolation` is raised and no table is created.
    """
    warehouse = Warehouse(spark, location)
    missing_tables = [table for table in MART_TABLES if not warehouse.exists(table)]
    seed_data = {
        table: conform_schema(rows, table)
        for table, rows in (imports or {}).items()
        if table in missing_tables
    }
    checks = {}
    for table, rows in seed_data.items():
        checks[f"bad keys in {table.name}"] = check_primary_key(rows, table.key)
        checks[f"missing values in {table.name}"] = check_not_null(
            rows, table.key[0], table.required
        )
    if checks:
        raise_on_violations(checks)
    with warehouse.transaction():
        for table in missing_tables:
            warehouse.create(table)
        for table, rows in seed_data.items():
            warehouse.append(table, rows)
    return warehouse


def insert_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, now: datetime | None = None
) -> None:
    """Insert rows by column name, with defaults for omitted columns, or raise `ConstraintViolation` and insert none.

    Enforces not-null, width, allowed-value, check, primary key and unique constraints, as well as foreign
    keys whose parent table exists in the warehouse. Rows are validated after the write but before
    the commit, so the input is computed only once.
    """
    with warehouse.transaction():
        inserted = append_and_read(warehouse, table, conform_schema(rows, table, now))
        raise_on_violations(_build_insert_checks(warehouse, table, inserted))


def _build_insert_checks(
    warehouse: Warehouse, table: Table, inserted: DataFrame
) -> dict[str, DataFrame]:
    checks = {
        f"invalid rows for {table.name}": inserted.filter(
            any_of(row_rules(table).values())
        )
    }
    if table.key:
        # A key determines its partition, so duplicates can only occur in the partitions just written to.
        partitions = (
            distinct_periods(inserted, table.partition_by)
            if table.partition_by
            else None
        )
        checks[f"bad keys for {table.name}"] = check_primary_key(
            warehouse.read(table, partitions), table.key
        )
    parents = {
        parent.name: parent for parent in MART_TABLES if warehouse.exists(parent)
    }
    for column in table.columns:
        if column.unique:
            checks[f"repeated {column.name}"] = check_unique(
                warehouse.read(table), column.name, table.key[0]
            )
        if column.parent in parents:
            foreign_keys, parent = inserted.select(
                column.name
            ).distinct(), warehouse.read(parents[column.parent])
            checks[f"{column.name} not in {column.parent}"] = check_foreign_key(
                foreign_keys, parent, column.name
            )
    return checks


def append_and_read(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Append rows and read them back from storage to avoid recomputing them."""
    with warehouse.transaction():
        start_position = warehouse.position(table)
        warehouse.append(table, rows)
        return warehouse.read_written(table, start_position)


def quarantine(
    warehouse: Warehouse, table: Table, rejected: DataFrame, now: datetime | None = None
) -> None:
    """Append rejected rows to a quarantine table, rebalancing first because they are sparse across many tasks."""
    warehouse.append(table, conform_schema(rejected, table, now).hint("rebalance"))


def get_last_id(warehouse: Warehouse, table: Table) -> int:
    """Return the highest surrogate id that the table has held, or 0 if there is none.

    The result is saved as a high-water mark, so later calls scan only newly written rows and the ids of
    deleted rows are not reused.
    """
    (id_col,) = table.key
    with warehouse.transaction():
        max_id, position = warehouse.progress(f"last_id/{table.name}", [None, 0])
        if warehouse.position(table) > position:
            new_rows = warehouse.read_written(table, position)
            max_id = new_rows.agg(
                F.greatest(F.max(id_col), F.lit(max_id).cast("bigint"))
            ).first()[0]
            _record_last_id(warehouse, table, max_id)
    return max_id or 0


def _record_last_id(warehouse: Warehouse, table: Table, max_id: int | None) -> None:
    warehouse.record_progress(
        f"last_id/{table.name}", [max_id, warehouse.position(table)]
    )


def append_numbered(
    warehouse: Warehouse, table: Table, rows: DataFrame, now: datetime | None = None
) -> None:
    """Append rows with consecutive surrogate ids, continuing from the table's last id."""
    with warehouse.transaction():
        previous_max_id = get_last_id(warehouse, table)
        with_ids, max_id = assign_surrogate_ids(rows, table.key[0], previous_max_id)
        if max_id > previous_max_id:
            warehouse.append(table, conform_schema(with_ids, table, now))
            _record_last_id(warehouse, table, max_id)
