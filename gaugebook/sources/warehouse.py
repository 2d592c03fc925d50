"""Table storage: Parquet folders and a small manifest that tracks which of them are active.

Overwriting Parquet in place loses data when a job fails halfway. Every write therefore goes to a new folder
and is committed only when the next manifest references it::

    <location>/fact_production_hourly/part=<id>/date_key=20260101/...
    <location>/_manifests/0000000007.json

The manifest also stores job progress. Data and progress are committed atomically, which lets
loads and streams restart without writing duplicates. Files are never modified or deleted.
"""

import copy
import json
import logging
import math
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import product
from threading import RLock
from typing import Any, NotRequired, TypedDict
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.operators.constraints import ConstraintViolation
from gaugebook.operators.merge import union_all
from gaugebook.schema import Table
from gaugebook.session import default_settings, file_listing_settings
from gaugebook.sources.files import Folder

logger = logging.getLogger(__name__)

MANIFESTS_FOLDER = "_manifests"
PART_PREFIX = "part=p"


class Part(TypedDict):
    """A manifest entry for one write or attached Parquet dataset, listing its active partitions."""

    serial: int
    path: str
    attached: bool
    partitions: list[int] | None
    condition: NotRequired[str]


class ConcurrentWriteError(RuntimeError):
    """Another process changed the warehouse after this handle was opened."""


class Warehouse:
    """A handle on the tables at one location. Supports multiple reader processes and a single writer."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._lock = RLock()
        self._depth = 0
        self._manifest = {"version": 0, "serial": 0, "tables": {}, "progress": {}}
        manifest_files = [
            name
            for name in self._folder.names(MANIFESTS_FOLDER)
            if name.endswith(".json")
        ]
        if manifest_files:
            self._manifest = json.loads(
                self._folder.read_text(f"{MANIFESTS_FOLDER}/{max(manifest_files)}")
            )

    def reopen(self) -> "Warehouse":
        """Return a new handle on the latest committed version, including commits made by other handles."""
        return Warehouse(self.spark, self.location)

    def seen_from(self, spark: SparkSession) -> "Warehouse":
        """Return a handle that reads this handle's current snapshot using another session and its settings."""
        handle = copy.copy(self)
        handle.spark, handle._manifest = spark, copy.deepcopy(self._manifest)
        return handle

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back on error. Nested transactions join the outer one."""
        with self._lock:
            snapshot = copy.deepcopy(self._manifest)
            self._depth += 1
            try:
                yield
                if self._depth == 1 and self._manifest != snapshot:
                    self._publish()
            except BaseException:
                self._manifest = snapshot
                raise
            finally:
                self._depth -= 1

    def side_by_side(self, *steps: Callable[["Warehouse"], Any]) -> list:
        """Run steps concurrently in one transaction and return their results. They must modify different tables.

        Each step gets its own handle, so one step's small jobs can use the cores that another leaves idle.
        """
        with self.transaction(), ThreadPoolExecutor(len(steps)) as pool:
            snapshot = copy.deepcopy(self._manifest)
            handles = [copy.copy(self) for _ in steps]
            for handle in handles:
                handle._manifest, handle._lock = copy.deepcopy(snapshot), RLock()
            thread_targets = [
                inheritable_thread_target(self.spark)(step) for step in steps
            ]
            futures = [
                pool.submit(step, handle)
                for step, handle in zip(thread_targets, handles)
            ]
            results = [future.result() for future in futures]
            for handle, section in product(handles, ("tables", "progress")):
                entries = handle._manifest[section].items()
                self._manifest[section] |= {
                    name: new
                    for name, new in entries
                    if new != snapshot[section].get(name)
                }
            self._manifest["serial"] = max(
                handle._manifest["serial"] for handle in handles
            )
        return results

    def _publish(self) -> None:
        self._manifest["version"] += 1
        try:
            self._folder.publish_text(
                f"{MANIFESTS_FOLDER}/{self.version:010d}.json",
                json.dumps(self._manifest),
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.location} has changed; open it again and retry."
            ) from exc
        logger.info("%s is now at version %d", self.location, self.version)

    @property
    def version(self) -> int:
        """The manifest version, equal to the number of commits."""
        return self._manifest["version"]

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the job progress last recorded under ``name``."""
        return copy.deepcopy(self._manifest["progress"].get(name, default))

    def record_progress(self, name: str, value: Any) -> None:
        """Store a small JSON-serializable progress value under ``name``."""
        with self.transaction():
            self._manifest["progress"][name] = copy.deepcopy(value)

    def exists(self, table: Table) -> bool:
        """Return whether a table has been created or written to."""
        return table.name in self._manifest["tables"]

    def _parts(self, table: Table) -> list[Part]:
        return self._manifest["tables"].get(table.name, [])

    def partitions(self, table: Table) -> list[int]:
        """Return the sorted values of the table's non-empty partitions."""
        return sorted(
            {value for part in self._parts(table) for value in part["partitions"]}
        )

    def attached_partitions(self, table: Table) -> set[int]:
        """Return the partition values with attached data, whose files may also contain other partitions."""
        return {
            value
            for part in self._parts(table)
            if part["attached"]
            for value in part["partitions"]
        }

    def position(self, table: Table) -> int:
        """Return the table's latest serial number, which increases with every write; see `read_written`."""
        return max(self.writes(table), default=0)

    def writes(self, table: Table) -> list[int]:
        """Return the `position` of each write that is still active in the table, in order."""
        return [part["serial"] for part in self._parts(table)]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions.

        A new table returns an empty DataFrame with the table's schema.
        """
        parts = self._parts(table)
        if partitions is not None:
            parts = _prune_parts(parts, set(partitions))
        return self._scan(table, parts)

    def read_written(
        self, table: Table, after: int, until: float = math.inf
    ) -> DataFrame:
        """Incrementally read the writes with a `position` in ``(after, until]``. Older files are not opened."""
        return self._scan(
            table,
            [part for part in self._parts(table) if after < part["serial"] <= until],
        )

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        dfs = [self._scan_attached(table, part) for part in parts if part["attached"]]
        folders = [
            folder
            for part in parts
            if not part["attached"]
            for folder in self._folders(table, part)
        ]
        if folders:
            reader = self.spark.read.schema(table.ddl).option(
                "basePath", f"{self.location}/{table.name}"
            )
            with default_settings(self.spark, file_listing_settings(self.spark)):
                dfs.append(reader.parquet(*folders).select(*table.names))
        if not dfs:
            return (
                self.spark.range(1)
                .select(
                    *(F.lit(None).cast(c.type).alias(c.name) for c in table.columns)
                )
                .limit(0)
            )
        return union_all(dfs)

    def _scan_attached(self, table: Table, part: Part) -> DataFrame:
        rows = self._read_outside(table, part["path"], part.get("condition"))
        return (
            rows.filter(F.col(table.partition_by).isin(part["partitions"]))
            if table.partition_by
            else rows
        )

    def _read_outside(
        self, table: Table, path: str, condition: str | None
    ) -> DataFrame:
        rows = self.spark.read.schema(table.ddl).parquet(path).select(*table.names)
        return rows.filter(condition) if condition else rows

    def _folders(self, table: Table, part: Part) -> list[str]:
        root = f"{self.location}/{part['path']}"
        if not table.partition_by:
            return [root]
        return [f"{root}/{table.partition_by}={value}" for value in part["partitions"]]

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        with self.transaction():
            self._manifest["tables"].setdefault(table.name, [])

    def attach(self, table: Table, path: str, condition: str | None = None) -> None:
        """Add external Parquet data to a table without copying it. Later writes never modify its files.

        If a SQL ``condition`` on the table's columns is given, only matching rows are added.
        """
        partitions = None
        if table.partition_by:
            partitions = distinct_periods(
                self._read_outside(table, path, condition), table.partition_by
            )
        self._add(
            table,
            Folder(self.spark, path).location,
            partitions,
            attached=True,
            condition=condition,
        )

    def append(self, table: Table, rows: DataFrame, arranged: bool = False) -> None:
        """Append rows that already match the table's schema.

        Rows for a partitioned table are rebalanced into evenly sized files. Set ``arranged`` to skip this shuffle
        when they are already partitioned for writing.
        """
        path = f"{table.name}/{PART_PREFIX}{uuid4().hex}"
        logger.info("Writing %s", path)
        output = rows.select(
            *table.names, *(c.name for c in table.lineage if c.name in rows.columns)
        )
        if table.partition_by and not arranged:
            output = output.hint("rebalance", table.partition_by)
        writer = (
            output.sortWithinPartitions(*table.sort_by) if table.sort_by else output
        ).write
        if not table.partition_by:
            writer.parquet(f"{self.location}/{path}")
            self._add(table, path, None)
            return
        # Opening a file per partition dominates the cost of small writes, so limit coalescing to keep them parallel.
        with default_settings(
            rows.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
        ):
            writer.partitionBy(table.partition_by).parquet(f"{self.location}/{path}")
        values = self._partition_folders(path).values()
        if not all(value.isdigit() for value in values):
            raise ConstraintViolation(
                f"{table.name}.{table.partition_by} must name a period in every row"
            )
        self._add(table, path, sorted(map(int, values)))

    def _partition_folders(self, path: str) -> dict[str, str]:
        """Map each partition folder created by one write to its partition value as a string."""
        return {
            f"{path}/{name}": name.partition("=")[2]
            for name in self._folder.names(path)
            if "=" in name
        }

    def _add(
        self,
        table: Table,
        path: str,
        partitions: list[int] | None,
        attached: bool = False,
        condition: str | None = None,
    ) -> None:
        with self.transaction():
            self.create(table)
            if partitions != []:
                self._manifest["serial"] += 1
                part = Part(
                    serial=self._manifest["serial"],
                    path=path,
                    attached=attached,
                    partitions=partitions,
                )
                self._parts(table).append(
                    Part(part, condition=condition) if condition else part
                )

    def clear(self, table: Table) -> None:
        """Truncate a table."""
        with self.transaction():
            self._manifest["tables"][table.name] = []

    def replace_all(
        self, table: Table, rows: DataFrame, arranged: bool = False
    ) -> None:
        """Overwrite a table. The new rows may be derived from the table itself."""
        with self.transaction():
            self.clear(table)
            self.append(table, rows, arranged)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[int],
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions. A partition that receives no rows ends up empty."""
        with self.transaction():
            retained_partitions = set(self.partitions(table)) - set(partitions)
            self._manifest["tables"][table.name] = _prune_parts(
                self._parts(table), retained_partitions
            )
            self.append(table, rows, arranged)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders. They are safe to delete if listed while no job is running."""
        unused = []
        # Reload the manifest, since a stale handle would report the newest folders as unused.
        for name, parts in self.reopen()._manifest["tables"].items():
            active = {
                part["path"]: set(map(str, part["partitions"] or [])) for part in parts
            }
            for path in (
                f"{name}/{entry}"
                for entry in self._folder.names(name)
                if entry.startswith(PART_PREFIX)
            ):
                if path in active:
                    partition_folders = self._partition_folders(path)
                    unused += [
                        folder
                        for folder, value in partition_folders.items()
                        if value not in active[path]
                    ]
                else:
                    unused.append(path)
        return sorted(f"{self.location}/{path}" for path in unused)


def distinct_periods(rows: DataFrame, period: Column | str) -> list[int]:
    """Collect the distinct day or month keys, sorted. The result size is bounded by the calendar, not the row count."""
    return sorted(
        row[0] for row in rows.select(period).distinct().collect() if row[0] is not None
    )


def _prune_parts(parts: list[Part], partitions: set[int]) -> list[Part]:
    pruned = (
        Part(part, partitions=sorted(partitions.intersection(part["partitions"])))
        for part in parts
    )
    return [part for part in pruned if part["partitions"]]
