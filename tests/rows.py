"""Helpers for building test rows and collecting results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from gaugebook.schema import ColumnSpec, Table

NOW = datetime(2026, 4, 1, 6, 0, 0)
LATER = datetime(2026, 4, 2, 6, 0, 0)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
}


def _to_arrow_array(values, type_name):
    """Convert values to an Arrow array. Decimals may be numbers or strings; dates and timestamps may be ISO strings."""
    if type_name in ARROW_TYPES:
        return pa.array(values, ARROW_TYPES[type_name])
    if type_name == "date":
        parse, arrow_type = date.fromisoformat, pa.date32()
    elif type_name == "timestamp_ntz":
        parse, arrow_type = datetime.fromisoformat, pa.timestamp("us")
    else:
        parse, arrow_type = Decimal, pa.decimal128(
            *map(int, type_name.strip("decimal()").split(","))
        )
    return pa.array(
        [None if value is None else parse(str(value)) for value in values], arrow_type
    )


def to_arrow_table(table, rows):
    return pa.table(
        {
            c.name: _to_arrow_array([row[index] for row in rows], c.type)
            for index, c in enumerate(table.columns)
        }
    )


def create_df(spark, table, rows):
    """Create a DataFrame from tuples, given a table definition or a ``"name type, name type"`` schema string."""
    if isinstance(table, str):
        table = Table(
            "rows", tuple(ColumnSpec(*column.split()) for column in table.split(", "))
        )
    return spark.createDataFrame(to_arrow_table(table, list(rows)), table.ddl)


def store(warehouse, table, rows):
    """Append tuples to a table without validation."""
    warehouse.append(table, create_df(warehouse.spark, table, rows).coalesce(1))


def write_data_set(output_dir, tables):
    """Write each table's tuples to a Parquet file and return the directory path."""
    for table, rows in tables.items():
        pq.write_table(
            to_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def collect_tuples(rows, *columns):
    """Collect a DataFrame's rows as tuples, converting decimals, dates and timestamps to strings."""
    selected_df = rows.select(*columns) if columns else rows
    return [
        tuple(
            str(value) if isinstance(value, (Decimal, date)) else value for value in row
        )
        for row in zip(
            *(column.to_pylist() for column in selected_df.toArrow().columns)
        )
    ]


def collect_multiset(rows, *columns):
    """Return the result of `collect_tuples` as a Counter, for order-insensitive comparison."""
    return Counter(collect_tuples(rows, *columns))


def make_reading(asset_id, timestamp, oil, gas=0, water=0, source="RTU"):
    """Build a production fact row."""
    return (
        asset_id,
        int(str(timestamp)[:10].replace("-", "")),
        str(timestamp),
        oil,
        gas,
        water,
        source,
    )


def make_incident(
    event_id,
    asset_id,
    start,
    end,
    hours=None,
    code="TRIP",
    description=None,
    planned="N",
):
    """Build a downtime fact row."""
    return event_id, asset_id, str(start), str(end), hours, code, description, planned


def make_raw_reading(
    load_id, name, timestamp, oil="1", gas="0", water="0", source="RTU", arrival=NOW
):
    """Build a production staging row."""
    return load_id, name, timestamp, oil, gas, water, source, arrival


def make_raw_incident(
    load_id, name, start, end, planned="N", code="TRIP", description=None
):
    """Build a downtime staging row."""
    return load_id, name, start, end, code, description, planned, NOW


def asset(
    asset_id, name=None, kind="WELL", field_id=1, status="ACTIVE", start_date=None
):
    """Build an asset dimension row."""
    return (
        asset_id,
        f"W-{asset_id}" if name is None else name,
        kind,
        field_id,
        status,
        start_date,
    )


def calendar_day(day):
    """Build a date dimension row."""
    day_name = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")[day.weekday()]
    return (
        day.year * 10_000 + day.month * 100 + day.day,
        day,
        day.year,
        day.month,
        day.day,
        day_name,
    )
