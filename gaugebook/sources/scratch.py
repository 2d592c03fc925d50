"""Materialize intermediate results so that they survive executor loss.

Results are written as Parquet under the shared folder configured in ``spark.checkpoint.dir``.
Downstream steps then read only the columns they need, and Spark plans their joins from the actual data size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from gaugebook.session import changed_settings, concurrent_partition_writers
from gaugebook.sources.files import Folder

# The session config key in which `temporary_scratch` stores its folder path.
RUN_FOLDER_CONF_KEY = "spark.gaugebook.runFolder"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(RUN_FOLDER_CONF_KEY, None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if root := root or sc.getCheckpointDir():
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's scratch writes to a temporary folder, and delete it on exit.

    Any results that depend on that folder must be saved elsewhere before the block ends.
    """
    with Folder(spark, _shared_root(spark)).temporary_subfolder() as folder:
        with changed_settings(spark, {RUN_FOLDER_CONF_KEY: folder}):
            yield


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The files are kept because lazy results still read them."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as `materialize` does, but delete the files on exit."""
    spark = rows.sparkSession
    with Folder(spark, _shared_root(spark)).temporary_subfolder() as folder:
        yield _write_and_read(rows, f"{folder}/rows")


@contextmanager
def materialized_apart(
    rows: DataFrame, condition: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the rows that match a condition and the remaining rows, `materialized` to separate files in one pass."""
    spark = rows.sparkSession
    with Folder(spark, _shared_root(spark)).temporary_subfolder() as folder:
        output = Folder(spark, f"{folder}/rows")
        with concurrent_partition_writers(spark, 2):
            rows.withColumn("is_met", condition.eqNullSafe(True)).write.partitionBy(
                "is_met"
            ).parquet(output.location)
        reader = spark.read.schema(rows.schema)
        yield reader.parquet(output.subfolder("is_met=true")), reader.parquet(
            output.subfolder("is_met=false")
        )
