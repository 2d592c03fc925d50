"""Warehouse table definitions: columns, types, constraints and file layout.

Parquet does not enforce constraints. They are declared once here and shared by the data quality checks,
the feed reader and the loaders.
"""

from dataclasses import dataclass, replace

VOLUME_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(38,2)"

# Maps each product to its volume column: barrels for liquids, thousand cubic feet for gas.
PRODUCTS = {"oil": "oil_bbl", "gas": "gas_mcf", "water": "water_bbl"}
VOLUMES = tuple(PRODUCTS.values())


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    ``width`` is the maximum string length in characters. ``parent`` declares a foreign key to the column of the same
    name in that table. If an insert omits the column, it is set to ``default``, or to the run timestamp if ``stamped``.
    """

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    width: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None
    default: int | None = None
    stamped: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``partition_by`` names the day or month key used as the partition column, and ``sort_by`` orders the
    rows within a file. ``lineage`` columns record each row's source and are excluded from reads by default.
    ``checks`` are SQL check constraints that every row must satisfy.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    lineage: tuple[ColumnSpec, ...] = ()
    checks: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def file_order(self) -> list[str]:
        """Sort columns, then remaining key columns. Range partitioning on these spreads a hot sort value across files."""
        return list(dict.fromkeys(self.sort_by + self.key))

    @property
    def with_lineage(self) -> "Table":
        """A copy of this table that exposes its lineage columns as regular columns."""
        return replace(self, columns=self.columns + self.lineage, lineage=())

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]


def id_column(name: str, parent: str | None = None) -> ColumnSpec:
    """Define a non-nullable ``bigint`` ID column."""
    return ColumnSpec(name, "bigint", required=True, parent=parent)


def time_column(name: str, stamped: bool = False) -> ColumnSpec:
    """Define a non-nullable timestamp column without a time zone."""
    return ColumnSpec(name, "timestamp_ntz", required=True, stamped=stamped)


VOLUME_COLUMNS = tuple(
    ColumnSpec(volume, VOLUME_TYPE, required=True, default=0) for volume in VOLUMES
)

DIM_FIELD = Table(
    "dim_field",
    (
        id_column("field_id"),
        ColumnSpec("field_name", required=True, width=100),
        ColumnSpec("basin", width=120),
        ColumnSpec("province", width=10),
        ColumnSpec("operator_name", width=120),
    ),
    key=("field_id",),
)

DIM_ASSET = Table(
    "dim_asset",
    (
        id_column("asset_id"),
        ColumnSpec("asset_name", required=True, unique=True, width=100),
        ColumnSpec(
            "asset_type",
            required=True,
            width=30,
            allowed=("WELL", "COMPRESSOR", "FACILITY"),
        ),
        id_column("field_id", parent="dim_field"),
        ColumnSpec("status", required=True, width=20, allowed=("ACTIVE", "INACTIVE")),
        ColumnSpec("start_date", "date"),
    ),
    key=("asset_id",),
)

DIM_DATE = Table(
    "dim_date",
    (
        id_column("date_key"),
        ColumnSpec("full_date", "date", required=True),
        ColumnSpec("year_num", "smallint", required=True),
        ColumnSpec("month_num", "tinyint", required=True),
        ColumnSpec("day_num", "tinyint", required=True),
        ColumnSpec("day_name", required=True, width=3),
    ),
    key=("date_key",),
)

FACT_PRODUCTION = Table(
    "fact_production_hourly",
    (
        id_column("asset_id", parent="dim_asset"),
        id_column("date_key", parent="dim_date"),
        time_column("prod_dt"),
        *VOLUME_COLUMNS,
        ColumnSpec("source_system", width=30),
    ),
    key=("asset_id", "prod_dt"),
    partition_by="date_key",
    sort_by=("date_key", "asset_id", "prod_dt"),
    lineage=(ColumnSpec("load_id", "bigint"),),
    checks=("date_key = year(prod_dt) * 10000 + month(prod_dt) * 100 + day(prod_dt)",),
)

FACT_DOWNTIME = Table(
    "fact_downtime_events",
    (
        id_column("event_id"),
        id_column("asset_id", parent="dim_asset"),
        time_column("start_dt"),
        time_column("end_dt"),
        ColumnSpec("duration_hours", "decimal(8,2)"),
        ColumnSpec("reason_code", width=20),
        ColumnSpec("reason_desc", width=200),
        ColumnSpec("is_planned", required=True, width=1, allowed=("Y", "N")),
    ),
    key=("event_id",),
    sort_by=("asset_id", "start_dt"),
)

ERROR_LOG = Table(
    "etl_error_log",
    (
        id_column("err_id"),
        ColumnSpec("process_name", required=True, width=50),
        ColumnSpec("record_key", width=200),
        ColumnSpec("err_msg", required=True, width=4000),
        ColumnSpec("row_payload", width=4000),
        time_column("err_dtm", stamped=True),
    ),
    key=("err_id",),
)

KPI_DAILY = Table(
    "kpi_daily_asset",
    (
        id_column("date_key", parent="dim_date"),
        id_column("asset_id", parent="dim_asset"),
        *(ColumnSpec(f"{volume}_day", "decimal(14,2)") for volume in VOLUMES),
        ColumnSpec("downtime_hours", "decimal(10,2)"),
        ColumnSpec("uptime_pct", "decimal(6,2)"),
        time_column("refresh_dtm", stamped=True),
    ),
    key=("date_key", "asset_id"),
    partition_by="date_key",
    sort_by=("date_key", "asset_id"),
)


# Otherwise valid readings whose date is missing from dim_date. Stored here to survive staging changes and asset renames.
PENDING_READINGS = Table(
    "waiting_readings",
    (id_column("month_key"), *FACT_PRODUCTION.with_lineage.columns),
    partition_by="month_key",
    sort_by=("month_key", "date_key"),
)

# Downtime hours pre-aggregated by start date and asset, with one partial sum per write to the downtime fact table.
DAILY_DOWNTIME = Table(
    "daily_downtime",
    (
        id_column("date_key"),
        id_column("asset_id"),
        ColumnSpec("downtime_hours", "decimal(18,2)", required=True),
    ),
    partition_by="date_key",
)

# Field and status history of each changed asset. The version before its first change has a null load ID and timestamp.
ASSET_VERSIONS = Table(
    "asset_versions",
    (
        *map(DIM_ASSET.column, ("asset_id", "field_id", "status")),
        ColumnSpec("load_id", "bigint"),
        ColumnSpec("load_dtm", "timestamp_ntz"),
    ),
)

MERGED_ASSETS = Table(
    "merged_assets",
    (
        id_column("asset_id"),
        id_column("survivor_id"),
        time_column("merge_dtm", stamped=True),
    ),
)

DAILY_PRICES = Table(
    "daily_prices",
    (
        id_column("price_id"),
        ColumnSpec("price_date", "date", required=True),
        ColumnSpec("oil_price", "decimal(10,2)"),
        ColumnSpec("gas_price", "decimal(10,3)"),
    ),
    key=("price_id",),
)


def _staging_table(name: str, *columns: ColumnSpec) -> Table:
    """Define a staging table of unvalidated records, with a load ID, load timestamp, and source file and line."""
    return Table(
        name,
        (id_column("load_id"), *columns, time_column("load_dtm", stamped=True)),
        key=("load_id",),
        lineage=(ColumnSpec("file_name"), ColumnSpec("line_no", "bigint")),
    )


def record_columns(staging_table: Table) -> tuple[ColumnSpec, ...]:
    """Return a staging table's source columns, excluding load metadata."""
    return staging_table.columns[1:-1]


def record_names(staging_table: Table) -> list[str]:
    """Return the names of the `record_columns`."""
    return [column.name for column in record_columns(staging_table)]


STG_PRODUCTION = _staging_table(
    "stg_production_hourly",
    ColumnSpec("asset_name", width=100),
    ColumnSpec("prod_ts", width=19),
    *(ColumnSpec(volume, width=50) for volume in VOLUMES),
    ColumnSpec("source_system", width=30),
)

STG_DOWNTIME = _staging_table(
    "stg_downtime_events",
    ColumnSpec("asset_name", width=100),
    ColumnSpec("start_ts", width=19),
    ColumnSpec("end_ts", width=19),
    ColumnSpec("reason_code", width=20),
    ColumnSpec("reason_desc", width=200),
    ColumnSpec("is_planned", width=5),
)

STG_FIELD = _staging_table(
    "stg_field", *(ColumnSpec(c.name, c.type) for c in DIM_FIELD.columns)
)
STG_ASSET = _staging_table(
    "stg_asset",
    *(ColumnSpec(c.name, c.type, parent=c.parent) for c in DIM_ASSET.columns),
)

# Maps each CSV feed to its staging table.
FEEDS = {"production": STG_PRODUCTION, "downtime": STG_DOWNTIME}

FEED_LINES = Table(
    "feed_lines",
    (
        ColumnSpec("file_name", required=True),
        id_column("line_no"),
        ColumnSpec("feed", required=True),
        ColumnSpec("line_text", required=True),
    ),
    key=("file_name", "line_no"),
)


def _quarantine_table(name: str, *columns: ColumnSpec) -> Table:
    """Define a quarantine table of rejected records, with a rejection reason and timestamp."""
    return Table(
        name,
        (
            *columns,
            ColumnSpec("reason", required=True),
            time_column("quarantine_dtm", stamped=True),
        ),
    )


QUARANTINED_LINES = _quarantine_table("quarantined_lines", *FEED_LINES.columns)
QUARANTINED_FIELDS = _quarantine_table("quarantined_fields", *STG_FIELD.columns)
QUARANTINED_ASSETS = _quarantine_table("quarantined_assets", *STG_ASSET.columns)
QUARANTINED_READINGS = _quarantine_table(
    "quarantined_readings",
    FEED_LINES.column("file_name"),
    FEED_LINES.column("line_no"),
    *record_columns(STG_PRODUCTION),
)

QUARANTINE_TABLES = (
    QUARANTINED_LINES,
    QUARANTINED_FIELDS,
    QUARANTINED_ASSETS,
    QUARANTINED_READINGS,
)

AUXILIARY_TABLES = (PENDING_READINGS, ASSET_VERSIONS, MERGED_ASSETS)

MART_TABLES = (
    DIM_FIELD,
    DIM_ASSET,
    DIM_DATE,
    STG_PRODUCTION,
    STG_DOWNTIME,
    FACT_PRODUCTION,
    FACT_DOWNTIME,
    ERROR_LOG,
    KPI_DAILY,
)
