"""Tests for dimension, fact table and data file maintenance. The invalid records are synthetic test data."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from gaugebook.jobs import dimensions, loads, maintenance
from gaugebook.jobs.audits import ORPHANS_VIEW, audit_foreign_keys
from gaugebook.plans.dimensions import build_dim_date
from gaugebook.plans.validation import production_fact_rows, validate_production
from gaugebook.schema import (
    DIM_ASSET,
    DIM_DATE,
    DIM_FIELD,
    ERROR_LOG,
    FACT_DOWNTIME,
    FACT_PRODUCTION,
    QUARANTINED_ASSETS,
    QUARANTINED_FIELDS,
    QUARANTINED_LINES,
    QUARANTINED_READINGS,
    STG_ASSET,
    STG_DOWNTIME,
    STG_FIELD,
    STG_PRODUCTION,
)
from tests.rows import (
    NOW,
    asset,
    collect_multiset,
    calendar_day,
    create_df,
    make_incident,
    collect_tuples,
    make_raw_incident,
    make_raw_reading,
    make_reading,
    store,
)


def to_staging_rows(rows):
    return [(load_id, *row, NOW) for load_id, row in enumerate(rows, 1)]


def read_rows_by_file(rows, *columns):
    """Read the given columns from each input file of a DataFrame, preserving row order within each file."""
    tables = (
        pq.ParquetFile(unquote(urlparse(path).path)).read(list(columns))
        for path in rows.inputFiles()
    )
    return sorted(
        list(zip(*table.to_pydict().values())) for table in tables if table.num_rows
    )


def test_invalid_field_record_is_quarantined_without_replacing_valid_record(
    spark, mart
):
    records = [
        (1, "Renamed", None, None, None),
        (1, None, "b", "p", "o"),
        (2, "", "", "p" * 11, ""),
    ]
    for _ in range(2):
        dimensions.load_dim_field(
            mart, create_df(spark, STG_FIELD, to_staging_rows(records))
        )
        assert collect_tuples(mart.read(DIM_FIELD)) == records[:1]
        quarantined = sorted(
            collect_tuples(mart.read(QUARANTINED_FIELDS), "load_id", "reason")
        )
        assert quarantined == [(2, "MISSING field_name"), (3, "TOO_LONG province")]


def test_invalid_asset_records_are_quarantined_with_reason(spark, mart):
    records = {
        asset(1, "w-1 ", status="INACTIVE"): None,
        asset(4, "OLDER"): None,
        asset(4, " w-2"): "SHARED asset_name",
        asset(5, "TWIN"): "SHARED asset_name",
        asset(6, "twin"): "SHARED asset_name",
        asset(7, field_id=404): "UNKNOWN field_id",
        asset(8, kind="PIPE"): "NOT_ALLOWED asset_type",
        asset(9): None,
    }
    dimensions.load_dim_asset(
        mart, create_df(spark, STG_ASSET, to_staging_rows(records))
    )
    assert dict(collect_tuples(mart.read(DIM_ASSET), "asset_id", "asset_name")) == {
        1: "w-1 ",
        2: "W-2",
        3: "C-3",
        9: "W-9",
    }
    expected_reasons = {
        load_id: reason for load_id, reason in enumerate(records.values(), 1) if reason
    }
    assert (
        dict(collect_tuples(mart.read(QUARANTINED_ASSETS), "load_id", "reason"))
        == expected_reasons
    )


@pytest.mark.parametrize("first", [date(1, 1, 1), date(1582, 10, 1), date(2024, 2, 20)])
def test_dim_date_uses_proleptic_gregorian_calendar(spark, first):
    days = [first + timedelta(offset) for offset in range(20)]
    assert collect_tuples(build_dim_date(spark, first, days[-1])) == collect_tuples(
        create_df(spark, DIM_DATE, map(calendar_day, days))
    )
    assert build_dim_date(spark, days[-1], first).isEmpty()


def test_calendar_is_extended_only_for_valid_readings(mart):
    staged_rows = [
        make_raw_reading(1, "W-1", "2026-01-08"),
        make_raw_reading(2, "W-1", "2026-06-01", "-1"),
    ]
    store(mart, STG_PRODUCTION, staged_rows)
    for _ in range(2):
        dimensions.extend_calendar(mart)
        assert sorted(collect_tuples(mart.read(DIM_DATE), "date_key")) == list(
            zip(range(20260101, 20260109))
        )


def test_clustered_files_are_sorted_and_do_not_overlap(mart, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    starts = (
        datetime(2026, 1, 1) + timedelta(minutes=rng.randrange(10**6))
        for _ in range(900)
    )
    rows = [
        make_incident(event_id, rng.choice([7, rng.randrange(99)]), start, start)
        for event_id, start in enumerate(starts)
    ]
    store(mart, FACT_DOWNTIME, rows)
    before = collect_multiset(mart.read(FACT_DOWNTIME))
    maintenance.cluster_table(mart, FACT_DOWNTIME)
    assert collect_multiset(mart.read(FACT_DOWNTIME)) == before
    files = read_rows_by_file(mart.read(FACT_DOWNTIME), "asset_id", "start_dt")
    assert all(
        file_rows == sorted(file_rows) and len(file_rows) < len(rows) / 4
        for file_rows in files
    )
    assert all(
        prev_file[-1] <= next_file[0] for prev_file, next_file in pairwise(files)
    )


def test_clustering_compacts_each_partition_and_preserves_load_ids(spark, mart):
    for load_id, name in [(9, "W-2"), (8, "W-1")]:
        staged_df = create_df(
            spark, STG_PRODUCTION, [make_raw_reading(load_id, name, "2026-01-01")]
        )
        validated = validate_production(
            staged_df, mart.read(DIM_ASSET), mart.read(DIM_DATE)
        )
        mart.append(FACT_PRODUCTION, production_fact_rows(validated))
    store(mart, FACT_PRODUCTION, [make_reading(1, "2026-01-02", 1)])
    maintenance.cluster_table(mart, FACT_PRODUCTION)
    assert read_rows_by_file(
        mart.read(FACT_PRODUCTION, [20260101]), "asset_id", "load_id"
    ) == [[(1, 8), (2, 9)]]


@pytest.mark.parametrize(
    "table", [STG_PRODUCTION, QUARANTINED_LINES], ids=lambda table: table.name
)
def test_clustering_rejects_staging_and_keyless_tables(mart, table):
    with pytest.raises(ValueError, match=table.name):
        maintenance.cluster_table(mart, table)


def test_resent_files_overwrite_requested_date_range(mart, tmp_path):
    store(
        mart,
        FACT_PRODUCTION,
        [make_reading(1, f"2026-01-0{day} 05:00:00", day) for day in (1, 2, 3, 4)],
    )
    lines = [
        "header",
        "W-1,2026-01-02,7,0,0,",
        "W-1,2026-01-02,8,0,0,",
        "W-1,2026-01-04,9,0,0,",
        "cut short",
    ]
    input_dir = tmp_path / "resent"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join([*lines, "W-1,2026-01-03,1e1,0,0,"]))

    version = mart.version
    maintenance.replace_production_range(
        mart, str(input_dir), date(2026, 1, 3), date(2026, 1, 2)
    )
    assert mart.version == version

    maintenance.replace_production_range(
        mart, str(input_dir), date(2026, 1, 2), date(2026, 1, 3)
    )
    stored = sorted(collect_tuples(mart.read(FACT_PRODUCTION), "date_key", "oil_bbl"))
    assert stored == [(20260101, "1.00"), (20260102, "8.00"), (20260104, "4.00")]
    assert collect_tuples(mart.read(QUARANTINED_LINES), "line_no", "line_text") == [
        (5, "cut short")
    ]
    assert collect_tuples(
        mart.read(QUARANTINED_READINGS), "line_no", "oil_bbl", "reason"
    ) == [(6, "1e1", "BAD_NUMERIC")]


def test_replay_recovers_rejected_readings_after_asset_is_added(spark, mart):
    raw_readings = [
        make_raw_reading(day, "NEW; WELL", f"2026-01-0{day}", "5") for day in (1, 2)
    ]
    loads.load_production(mart, create_df(spark, STG_PRODUCTION, raw_readings))
    store(mart, DIM_ASSET, [asset(4, "NEW; WELL")])
    store(mart, FACT_PRODUCTION, [make_reading(4, "2026-01-02", 1)])
    assert collect_tuples(
        maintenance.replay_rejected_readings(mart), "asset_id", "prod_dt"
    ) == [(4, "2026-01-01 00:00:00")]
    assert maintenance.replay_rejected_readings(mart).isEmpty()
    assert collect_multiset(
        mart.read(FACT_PRODUCTION), "oil_bbl", "source_system"
    ) == Counter([("5.00", None), ("1.00", "RTU")])
    assert mart.read(ERROR_LOG).count() == 2


def test_event_ids_are_not_reused_after_deduplication(spark, mart):
    store(
        mart,
        FACT_DOWNTIME,
        [make_incident(event_id, 1, "2026-01-01", "2026-01-02") for event_id in (3, 9)],
    )
    assert collect_tuples(
        maintenance.remove_duplicate_incidents(mart), "event_id", "copies"
    ) == [(3, 2)]
    loads.load_downtime(
        mart,
        create_df(
            spark,
            STG_DOWNTIME,
            [make_raw_incident(1, "W-1", "2026-01-03", "2026-01-04")],
        ),
    )
    assert sorted(collect_tuples(mart.read(FACT_DOWNTIME), "event_id")) == [(3,), (10,)]


def test_foreign_key_audit_exposes_orphan_rows_as_parquet_and_view(
    spark, mart, tmp_path
):
    assets = create_df(
        spark,
        DIM_ASSET,
        [asset(1), asset(2, field_id=7), asset(3, field_id=7), asset(4, field_id=None)],
    )
    counts = audit_foreign_keys(
        {DIM_ASSET: assets},
        {"dim_field": mart.read(DIM_FIELD)},
        str(tmp_path / "orphans"),
    )
    assert collect_tuples(counts) == [("dim_asset.field_id", 3, 2, 1)]
    for orphans in (
        spark.read.parquet(str(tmp_path / "orphans")),
        spark.table(ORPHANS_VIEW),
    ):
        assert sorted(
            collect_tuples(
                orphans.selectExpr("get_json_object(orphan_row, '$.asset_name')")
            )
        ) == [("W-2",), ("W-3",)]
