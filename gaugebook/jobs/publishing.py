"""Publish the reporting views as plain Parquet directories for downstream tools.

Each view has a stable path that contains only its current rows::

    <location>/vw_kpi_daily/
    <location>/_editions/<time>-<id>/replaced/vw_kpi_daily/

Each snapshot is fully written to a staging path before being moved into place. The previous snapshot is archived.
Nothing is deleted; remove old directories under ``_editions`` when no reader needs them.
"""

from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.times import resolve_run_time
from gaugebook.jobs.kpi import reporting_views
from gaugebook.sources.files import Folder
from gaugebook.sources.warehouse import Warehouse


def publish_reports(warehouse: Warehouse, location: str) -> None:
    """Refresh the three published views. If a write fails, the previous snapshot is left intact.

    Swapping a view takes two renames. A crash between them leaves the view missing until the next publish.
    """
    spark = warehouse.spark
    output_dir = Folder(spark, location)
    snapshot_path = output_dir.subfolder(
        f"_editions/{resolve_run_time():%Y%m%dT%H%M%S}-{uuid4().hex}"
    )
    archive_dir = Folder(spark, f"{snapshot_path}/replaced")
    views = reporting_views(warehouse)
    # Write concurrently so that the small views use the cores the large one leaves idle.
    with ThreadPoolExecutor(len(views)) as pool:
        writers = {
            name: inheritable_thread_target(spark)(df.write.parquet)
            for name, df in views.items()
        }
        for future in [
            pool.submit(write, f"{snapshot_path}/{name}")
            for name, write in writers.items()
        ]:
            future.result()
    for name in views:
        if name in output_dir.names(""):
            archive_dir.receive(f"{output_dir.location}/{name}", name)
        output_dir.receive(f"{snapshot_path}/{name}", name)


def read_published(spark: SparkSession, location: str, view_name: str) -> DataFrame:
    """Read a published view as plain Parquet, as a downstream tool would."""
    return spark.read.parquet(f"{location}/{view_name}")
