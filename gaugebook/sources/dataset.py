"""Read-only access to a dataset: a directory with one ``<table name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.schema import KPI_DAILY, MART_TABLES, Table
from gaugebook.sources.scratch import new_scratch_path
from gaugebook.sources.warehouse import Warehouse


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a dataset using its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read each of the given tables with `read_table`."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_mart(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read the mart tables that a warehouse imports. The KPI table is excluded because it is always computed."""
    return {
        table: read_table(spark, data_dir, table)
        for table in MART_TABLES
        if table != KPI_DAILY
    }


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in scratch space, seeded with the given tables from a dataset."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.transaction():
        for table in tables:
            warehouse.attach(table, table_path(data_dir, table))
    return warehouse
