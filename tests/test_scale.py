"""Scalability tests: scan pruning, shuffle counts, and skew handling by splitting or deduplicating hot keys."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugebook.jobs import kpi, maintenance
from gaugebook.jobs.loads import upsert_readings
from gaugebook.operators.merge import (
    join_summary,
    keep_latest,
    merge_upsert,
    collect_partition_stats,
)
from gaugebook.plans import co_failures, dashboard, validation
from gaugebook.plans.kpi import daily_kpis, filter_start_date_range
from gaugebook.queries import downtime, loads, production, quality, reports
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    VOLUMES,
)
from gaugebook.sources.dataset import read_table, read_tables
from tests.plans import get_final_plan, get_physical_plan
from tests.rows import (
    asset,
    collect_multiset,
    create_df,
    make_incident,
    collect_tuples,
    make_reading,
    store,
)

# Make small tables behave like large ones: disable auto-broadcast and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}

ROWS = 90_000

LAZY_QUERIES = [
    loads.validate_production,
    reports.kpi_daily_report,
    reports.dashboard_asset_filter,
    quality.check_primary_keys,
    quality.error_log_summary,
    quality.production_change_feed,
    production.reading_gaps,
    production.stuck_meter_runs,
    production.hourly_resample,
    production.top_wells_by_field,
    production.weekly_oil_bridge,
    production.asset_status_mismatches,
    downtime.calendar_day_uptime,
    downtime.production_during_downtime,
    downtime.readings_around_incidents,
    downtime.deferred_oil,
]


@pytest.fixture
def flood(spark):
    """Return one day of skewed staged readings, where a third of the rows share a single reading key for W-0."""
    return spark.range(ROWS, numPartitions=12).selectExpr(
        "id AS load_id",
        "concat('W-', if(id % 3 = 0, 0, id)) AS asset_name",
        "'2026-01-01' AS prod_ts",
        *(f"string(id) AS {volume}" for volume in VOLUMES),
        "'RTU' AS source_system",
    )


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_global_window_or_python_udf(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir), "simple")
    assert not re.search(r"CartesianProduct|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_only_date_dimension_is_broadcast_unconditionally(spark, small_dir, configure):
    configure(LARGE_SCALE_CONF)
    for query in LAZY_QUERIES:
        plan = re.sub(r"#\w+", "", get_physical_plan(query(spark, small_dir), "simple"))
        broadcast_columns = re.findall(
            r"BroadcastExchange.*?FileScan parquet \[(.*?)]", plan, re.DOTALL
        )
        assert set(broadcast_columns) <= {
            "date_key",
            "date_key,full_date",
        }, query.__name__


def test_validation_avoids_shuffle_when_assets_are_broadcast(spark, small_dir):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        loads.validate_production(spark, small_dir), "simple"
    )


def test_kpis_shuffle_each_fact_table_once_and_prune_columns(
    spark, small_dir, configure
):
    configure(LARGE_SCALE_CONF)
    plan = get_physical_plan(
        daily_kpis(*read_tables(spark, small_dir, FACT_PRODUCTION, FACT_DOWNTIME))
    )
    assert plan.count("hashpartitioning") == 2
    assert not re.search(r"prod_dt|source_system|end_dt|reason_", plan)


def test_date_filters_are_pushed_down_to_file_scans(spark, small_dir, warehouse):
    store(
        warehouse,
        FACT_PRODUCTION,
        [make_reading(1, "2026-01-01", 1), make_reading(1, "2026-01-02", 1)],
    )
    lookup_plan = get_physical_plan(
        warehouse.read(FACT_PRODUCTION).where("date_key = 20260102 AND asset_id = 1")
    )
    assert (
        re.search(r"PartitionFilters: .*20260102", lookup_plan)
        and "EqualTo(asset_id,1)" in lookup_plan
    )
    incidents = filter_start_date_range(
        read_table(spark, small_dir, FACT_DOWNTIME), date(2026, 1, 1), date(2026, 1, 5)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(start_dt.*LessThanOrEqual\(start_dt",
        get_physical_plan(incidents),
    )


def test_validation_uses_skew_join_when_assets_exceed_broadcast_threshold(
    spark, mart, flood, configure
):
    configure(LARGE_SCALE_CONF)
    assets = spark.range(ROWS).selectExpr(
        "id AS asset_id", "concat('W-', id) AS asset_name"
    )
    assert "skew=true" in get_final_plan(
        validation.validate_production(flood, assets, mart.read(DIM_DATE))
    )


def test_join_summary_uses_skew_join_for_hot_key(flood, configure):
    configure(
        LARGE_SCALE_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    )
    joined = join_summary(flood, flood.groupBy("asset_name").count(), ["asset_name"])
    assert "skew=true" in get_final_plan(
        joined.groupBy("asset_name").agg(F.sum(F.col("load_id") / F.col("count")))
    )


def test_keep_latest_partially_deduplicates_before_shuffle(flood):
    plan = get_physical_plan(keep_latest(flood, ["asset_name"], "load_id"), "simple")
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_upsert_shuffles_and_sorts_once(flood):
    merged = merge_upsert(flood, flood, ["asset_name"], "load_id").sortWithinPartitions(
        "asset_name"
    )
    plan = get_physical_plan(merged, "simple")
    assert plan.count("Exchange") == plan.count("Sort") == 1


def test_hot_key_is_detected_and_latest_record_is_loaded(warehouse, flood, configure):
    configure(LARGE_SCALE_CONF)
    parsed = validation.parse_production(flood).withColumn(
        "asset_id", F.substring("asset_name", 3, 9).cast("bigint")
    )
    readings = parsed.select(*validation.READING_COLUMNS)
    assert collect_partition_stats(readings, "date_key", FACT_PRODUCTION.key) == (
        {20260101: ROWS},
        True,
    )
    assert not collect_partition_stats(
        readings.where("asset_id > 0"), "date_key", FACT_PRODUCTION.key
    ).has_hot_key
    upsert_readings(warehouse, readings)
    stored = warehouse.read(FACT_PRODUCTION.with_lineage)
    assert stored.count() == 2 * ROWS // 3 + 1
    assert collect_tuples(stored.where("asset_id = 0"), "load_id") == [(ROWS - 3,)]


def test_late_reading_does_not_shuffle_entire_date_partition(
    spark, warehouse, flood, monkeypatch
):
    warehouse.append(
        FACT_PRODUCTION,
        validation.parse_production(flood).withColumn("asset_id", F.col("load_id")),
    )
    original_files = set(warehouse.read(FACT_PRODUCTION).inputFiles())
    shuffled_row_counts = []

    def spy_merge_upsert(target, source, *args, **kwargs):
        shuffled_row_counts.append(target.count() + source.count())
        return merge_upsert(target, source, *args, **kwargs)

    def upsert_and_read(*rows):
        upsert_readings(
            warehouse,
            create_df(spark, FACT_PRODUCTION.with_lineage, rows),
            keep_newer=True,
        )
        return warehouse.read(FACT_PRODUCTION)

    monkeypatch.setattr("gaugebook.jobs.loads.merge_upsert", spy_merge_upsert)
    assert (
        set(
            upsert_and_read(
                (*make_reading(5, "2026-01-01 12:00:00", 1), ROWS)
            ).inputFiles()
        )
        > original_files
    )
    stored = upsert_and_read(
        (*make_reading(5, "2026-01-01", 1), ROWS),
        (*make_reading(6, "2026-01-01", 1), 0),
    )
    assert shuffled_row_counts == [1, 4] and stored.count() == ROWS + 1
    assert sorted(collect_tuples(stored.where("asset_id IN (5, 6)"), "oil_bbl")) == [
        ("1.00",),
        ("1.00",),
        ("6.00",),
    ]


def test_partitions_over_broadcast_limit_use_shuffle_merge(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("gaugebook.jobs.loads.BROADCAST_ROWS", 2)
    store(
        warehouse,
        FACT_PRODUCTION,
        [make_reading(n, f"2026-01-0{day}", 1) for n in range(4) for day in (1, 2)],
    )
    late_readings = [
        (*make_reading(n, f"2026-01-0{day}", 2), 1)
        for n, day in [(0, 1), (0, 2), (1, 2), (9, 2)]
    ]
    upsert_readings(
        warehouse, create_df(spark, FACT_PRODUCTION.with_lineage, late_readings)
    )
    daily_totals = (
        warehouse.read(FACT_PRODUCTION)
        .groupBy("date_key")
        .agg(F.count("*"), F.sum("oil_bbl"))
    )
    assert sorted(collect_tuples(daily_totals)) == [
        (20260101, 4, "5.00"),
        (20260102, 5, "8.00"),
    ]


def test_daily_downtime_reads_only_requested_partitions(warehouse):
    def make_monthly_incidents(first_id):
        days = [f"2025-{month:02}-01" for month in range(1, 13)]
        return [
            make_incident(first_id + offset, 1, day, day, 2)
            for offset, day in enumerate(days)
        ]

    def read_downtime_hours():
        daily_totals = kpi.get_daily_downtime(warehouse, [20250101, 20251201])
        assert {path.split("/")[-2] for path in daily_totals.inputFiles()} == {
            "date_key=20250101",
            "date_key=20251201",
        }
        return {total for (total,) in collect_tuples(daily_totals, "downtime_hours")}

    store(warehouse, FACT_DOWNTIME, make_monthly_incidents(0))
    assert read_downtime_hours() == {"2.00"}
    store(warehouse, FACT_DOWNTIME, make_monthly_incidents(100))
    assert read_downtime_hours() == {"4.00"}
    maintenance.cluster_table(warehouse, FACT_DOWNTIME)
    assert read_downtime_hours() == {"4.00"}
    maintenance.remove_duplicate_incidents(warehouse)
    assert read_downtime_hours() == {"2.00"}
    version = warehouse.version
    assert read_downtime_hours() == {"2.00"} and warehouse.version == version


DASHBOARD_QUERIES = [
    reports.dashboard_totals,
    reports.dashboard_asset_filter,
    reports.daily_oil_trend,
    reports.downtime_by_reason,
    reports.daily_downtime_trend,
    reports.dashboard_filtered_charts,
]


@pytest.mark.parametrize("query", DASHBOARD_QUERIES, ids=lambda query: query.__name__)
def test_asset_filter_is_pushed_down_to_all_fact_scans(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir, ["W-8", "W-8", "unknown"]))
    scan_filters = re.findall(r"Location: .*/fact_\w+\.parquet.*\n(.*)", plan)
    assert scan_filters and all(
        "EqualTo(asset_id,8)" in pushed_filters for pushed_filters in scan_filters
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_large_asset_filter_returns_same_charts(
    spark, awkward_dir, monkeypatch, broadcast_rows
):
    expected = collect_multiset(reports.dashboard_filtered_charts(spark, awkward_dir))
    monkeypatch.setattr(dashboard, "FILTER_IDS", 1)
    monkeypatch.setattr(dashboard, "BROADCAST_ROWS", broadcast_rows)
    assert (
        collect_multiset(reports.dashboard_filtered_charts(spark, awkward_dir))
        == expected
    )
    assert reports.dashboard_filtered_charts(spark, awkward_dir, []).isEmpty()


def test_skewed_date_partition_is_written_by_multiple_tasks(
    warehouse, flood, configure
):
    configure(LARGE_SCALE_CONF)
    warehouse.append(
        FACT_PRODUCTION,
        validation.parse_production(flood).withColumn("asset_id", F.col("load_id")),
    )
    assert len(warehouse.read(FACT_PRODUCTION).inputFiles()) >= 10


def get_failure_groups(spark, starts, **options):
    """Return each linked asset's group ID, group size and degree, given (asset ID, failure start time) pairs."""
    failures = [
        make_incident(event_id, asset_id, start, start)
        for event_id, (asset_id, start) in enumerate(starts)
    ]
    assets = create_df(spark, DIM_ASSET, map(asset, dict(starts)))
    return sorted(
        collect_tuples(
            co_failures.find_co_failure_groups(
                create_df(spark, FACT_DOWNTIME, failures), assets, **options
            )
        )
    )


def test_single_field_wide_outage_does_not_link_all_assets(spark):
    asset_ids = range(40_000)
    starts = [(asset_id, "2026-01-05 12:00:00") for asset_id in asset_ids] + [
        (7, "2026-01-01"),
        (8, "2026-01-01"),
    ]
    assert get_failure_groups(spark, starts) == [(7, 7, 2, 1), (8, 7, 2, 1)]


def test_repeated_field_wide_outages_link_all_assets_without_enumerating_pairs(spark):
    asset_ids = range(30_000)
    starts = [
        (n, datetime(2026, 1, day, 12) + timedelta(seconds=n * day % 301))
        for n in asset_ids
        for day in (1, 5)
    ]
    assert get_failure_groups(spark, starts) == [
        (n, 0, len(asset_ids), len(asset_ids) - 1) for n in asset_ids
    ]


def test_splitting_dense_time_buckets_across_tasks_preserves_edges(spark):
    asset_ids = range(30)
    starts = [
        (n, datetime(2026, 1, day, 23, 55) + timedelta(seconds=20 * n))
        for n in asset_ids
        for day in (1, 3, 5)
    ]
    edges = [
        (left, right)
        for left, right in combinations(asset_ids, 2)
        if right - left <= 15
    ]
    expected = [
        (n, 0, len(asset_ids), sum(n in edge for edge in edges)) for n in asset_ids
    ]
    assert (
        get_failure_groups(spark, starts, tile_assets=4, crowd_failures=1) == expected
    )


def test_sparse_failures_skip_tiling(spark, monkeypatch):
    original_fn = co_failures.repeated_coincidences
    tiled_counts = []

    def spy_repeated_coincidences(windows, points, *args):
        tiled_counts.append(points.count())
        return original_fn(windows, points, *args)

    monkeypatch.setattr(co_failures, "repeated_coincidences", spy_repeated_coincidences)
    starts = [
        (n, datetime(2026, month, 1) + timedelta(hours=n // 2))
        for n in range(600)
        for month in (1, 2)
    ]
    assert get_failure_groups(spark, starts) == [
        (n, n - n % 2, 2, 1) for n in range(600)
    ] and tiled_counts == [0]


@pytest.mark.parametrize(
    "tile_assets, crowd_failures", [(25, 1), (1_000, 1), (25, 15), (25, 1_000)]
)
def test_co_failure_groups_match_brute_force(spark, tile_assets, crowd_failures):
    rng = Random(8)
    # Failures cluster around midnights before and after the Unix epoch, often exactly 300 or 301 seconds apart.
    offsets = (
        86_400 * rng.randrange(-8, 8) + 150 * rng.randrange(-8, 8) - rng.randrange(2)
        for _ in range(500)
    )
    starts = [
        (rng.randrange(-20, 150), datetime(1970, 1, 1) + timedelta(seconds=offset))
        for offset in offsets
    ]
    co_failure_dates = defaultdict(set)
    adjacency = defaultdict(set)
    for (asset_id, start), (other_id, other_start) in permutations(starts, 2):
        if asset_id != other_id and abs(start - other_start) <= timedelta(seconds=300):
            co_failure_dates[asset_id, other_id].add(min(start, other_start).date())
            if len(co_failure_dates[asset_id, other_id]) > 1:
                adjacency[asset_id].add(other_id)
    groups = {asset_id: {asset_id} for asset_id in adjacency}
    for asset_id, neighbors in adjacency.items():
        merged_group = groups[asset_id].union(
            *(groups[other_id] for other_id in neighbors)
        )
        groups |= dict.fromkeys(merged_group, merged_group)
    expected = [
        (n, min(groups[n]), len(groups[n]), len(adjacency[n]))
        for n in sorted(adjacency)
    ]
    assert len({group_id for _, group_id, *_ in expected}) > 3
    assert (
        get_failure_groups(
            spark, starts, tile_assets=tile_assets, crowd_failures=crowd_failures
        )
        == expected
    )
