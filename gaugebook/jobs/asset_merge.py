"""Merge duplicate assets.

The loads write a row for every asset whose name matches, so assets whose names differ only in case or surrounding
spaces each received all of their shared readings and incidents.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.text import normalize_name
from gaugebook.functions.times import resolve_run_time
from gaugebook.jobs.open_run import require_no_open_run
from gaugebook.jobs.tables import get_last_id
from gaugebook.operators.constraints import conform_schema
from gaugebook.operators.merge import broadcast_if_small, join_summary, union_all
from gaugebook.plans.kpi import daily_kpis
from gaugebook.schema import (
    DIM_ASSET,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    KPI_DAILY,
    MERGED_ASSETS,
    PENDING_READINGS,
    Table,
)
from gaugebook.sources.scratch import materialize
from gaugebook.sources.warehouse import Warehouse, distinct_periods


def merge_duplicate_assets(
    warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Merge each group of assets with the same normalised name into its lowest id, in a single transaction.

    If several members have a reading with the same timestamp, or identical incidents, only the lowest id's rows are
    kept. ``merged_assets`` records the asset-to-survivor mapping. Rows of other assets are unchanged, and the merge
    is idempotent. Returns each survivor's ``asset_id``, ``dropped_readings`` and ``dropped_incidents``.
    """
    now = resolve_run_time(now)
    with warehouse.transaction():
        require_no_open_run(warehouse)
        members = materialize(_find_duplicate_assets(warehouse.read(DIM_ASSET)))
        n_members = members.count()
        members = broadcast_if_small(members, n_members)
        incident_dedup_cols = [
            name for name in FACT_DOWNTIME.names if name not in ("event_id", "asset_id")
        ]
        readings = _remap_to_survivors(
            warehouse.read(FACT_PRODUCTION.with_lineage), members, ["prod_dt"]
        )
        incidents = _remap_to_survivors(
            warehouse.read(FACT_DOWNTIME), members, incident_dedup_cols
        )
        if n_members:
            pending = _remap_to_survivors(
                warehouse.read(PENDING_READINGS), members, ["prod_dt", "load_id"]
            )
            kpis = conform_schema(
                daily_kpis(readings.filter("stays"), incidents.filter("stays")),
                KPI_DAILY,
                now,
            )
            # Record the id high-water mark now so that the ids of dropped incidents are never reused.
            get_last_id(warehouse, FACT_DOWNTIME)
            remapped = {
                FACT_PRODUCTION: readings,
                FACT_DOWNTIME: incidents,
                PENDING_READINGS: pending,
            }
            replacements = {
                table: rows.filter("stays").drop("stays")
                for table, rows in remapped.items()
            } | {KPI_DAILY: kpis}
            warehouse.side_by_side(
                *(
                    partial(
                        _replace_member_rows, table=table, members=members, rows=rows
                    )
                    for table, rows in replacements.items()
                )
            )
            deleted = members.filter(F.col("asset_id") != F.col("survivor_id"))
            warehouse.replace_all(
                DIM_ASSET,
                warehouse.read(DIM_ASSET).join(deleted, "asset_id", "left_anti"),
            )
            warehouse.append(MERGED_ASSETS, conform_schema(deleted, MERGED_ASSETS, now))
    facts_by_metric = {"dropped_readings": readings, "dropped_incidents": incidents}
    keep_flags = union_all(
        rows.select("asset_id", "stays", F.lit(name).alias("kind"))
        for name, rows in facts_by_metric.items()
    )
    counts = (
        F.count_if(~F.col("stays") & (F.col("kind") == name)).alias(name)
        for name in facts_by_metric
    )
    return keep_flags.groupBy("asset_id").agg(*counts)


def _find_duplicate_assets(assets: DataFrame) -> DataFrame:
    """Map each ``asset_id`` with a duplicate name to its group's ``survivor_id``."""
    normalized = assets.select(
        "asset_id", normalize_name("asset_name").alias("name_key")
    )
    groups = normalized.groupBy("name_key").agg(
        F.min("asset_id").alias("survivor_id"), F.count("*").alias("assets")
    )
    return join_summary(
        normalized, groups.filter(F.col("assets") > 1), ["name_key"]
    ).select("asset_id", "survivor_id")


def _remap_to_survivors(
    facts: DataFrame, members: DataFrame, dedup_cols: Sequence[str]
) -> DataFrame:
    """Remap members' rows to their survivor id. ``stays`` is true if no lower member id matches on ``dedup_cols``."""
    member_facts = facts.join(members, "asset_id")
    keys = ["survivor_id", *dedup_cols]
    min_ids = member_facts.groupBy(*keys).agg(F.min("asset_id").alias("first_owner"))
    updates = {
        "stays": F.col("asset_id") == F.col("first_owner"),
        "asset_id": F.col("survivor_id"),
    }
    return materialize(
        join_summary(member_facts, min_ids, keys)
        .withColumns(updates)
        .select(*facts.columns, "stays")
    )


def _replace_member_rows(
    warehouse: Warehouse, table: Table, members: DataFrame, rows: DataFrame
) -> None:
    """Replace the member assets' rows with ``rows``. Unaffected partitions are not rewritten."""

    def apply_replacements(existing: DataFrame) -> DataFrame:
        return existing.join(members, "asset_id", "left_anti").unionByName(
            rows.repartitionByRange(*table.file_order)
        )

    if not table.partition_by:
        warehouse.replace_all(
            table, apply_replacements(warehouse.read(table.with_lineage))
        )
        return
    old_rows = warehouse.read(table.with_lineage).join(members, "asset_id", "left_semi")
    periods = distinct_periods(old_rows.unionByName(rows), table.partition_by)
    existing = warehouse.read(table.with_lineage, periods)
    is_clustered = warehouse.attached_partitions(table).isdisjoint(periods)
    warehouse.replace_partitions(
        table, apply_replacements(existing), periods, arranged=is_clustered
    )
