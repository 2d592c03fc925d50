"""Tests for warehouse storage: atomic writes, failure recovery and table constraints."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugebook.jobs.tables import create_warehouse, insert_rows
from gaugebook.operators.constraints import ConstraintViolation
from gaugebook.schema import DIM_ASSET, FACT_PRODUCTION, MART_TABLES
from gaugebook.sources.dataset import create_scratch_warehouse
from gaugebook.sources.scratch import materialized, new_scratch_path
from gaugebook.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.rows import (
    asset,
    collect_multiset,
    create_df,
    collect_tuples,
    make_reading,
    store,
    write_data_set,
)

THREE_DAY_READINGS = [make_reading(1, f"2026-01-0{day}", day) for day in (1, 2, 3)]


def read_oil_by_day(warehouse):
    return dict(
        collect_tuples(warehouse.reopen().read(FACT_PRODUCTION), "date_key", "oil_bbl")
    )


def test_new_tables_are_empty_with_declared_schema(spark, tmp_path):
    warehouse = create_warehouse(spark, str(tmp_path)).reopen()
    for table in MART_TABLES:
        assert warehouse.exists(table)
        assert warehouse.read(table).schema == StructType.fromDDL(table.ddl)
        assert warehouse.read(table).isEmpty()


def test_create_warehouse_preserves_existing_data(spark, tmp_path):
    first = create_warehouse(
        spark,
        str(tmp_path),
        {FACT_PRODUCTION: create_df(spark, FACT_PRODUCTION, THREE_DAY_READINGS)},
    )
    second = create_warehouse(
        spark,
        str(tmp_path),
        {FACT_PRODUCTION: create_df(spark, FACT_PRODUCTION, THREE_DAY_READINGS[:1])},
    )
    assert second.version == first.version
    assert collect_multiset(second.read(FACT_PRODUCTION)) == collect_multiset(
        create_df(spark, FACT_PRODUCTION, THREE_DAY_READINGS)
    )


@pytest.mark.parametrize(
    ("assets", "complaint"),
    [
        ([asset(1), asset(1, "other")], "bad keys"),
        ([asset(1, kind=None)], "missing values"),
    ],
)
def test_invalid_import_commits_nothing(spark, tmp_path, assets, complaint):
    with pytest.raises(ConstraintViolation, match=f"{complaint} in dim_asset"):
        create_warehouse(
            spark, str(tmp_path), {DIM_ASSET: create_df(spark, DIM_ASSET, assets)}
        )
    assert Warehouse(spark, str(tmp_path)).version == 0


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, warehouse
):
    store(warehouse, FACT_PRODUCTION, THREE_DAY_READINGS)
    snapshot = warehouse.read(FACT_PRODUCTION)
    replacement = create_df(spark, FACT_PRODUCTION, [make_reading(1, "2026-01-02", 20)])
    warehouse.replace_partitions(FACT_PRODUCTION, replacement, [20260102, 20260103])
    assert read_oil_by_day(warehouse) == {20260101: "1.00", 20260102: "20.00"}
    assert snapshot.count() == 3
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "date_key=20260102",
        "date_key=20260103",
    ]


def test_failed_write_preserves_existing_data(warehouse):
    store(warehouse, FACT_PRODUCTION, THREE_DAY_READINGS)
    failing_expr = F.when(
        F.col("oil_bbl") == 3, F.raise_error(F.lit("disk full"))
    ).otherwise(F.col("oil_bbl"))
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        warehouse.replace_all(
            FACT_PRODUCTION,
            warehouse.read(FACT_PRODUCTION).withColumn("oil_bbl", failing_expr),
        )
    assert (
        warehouse.read(FACT_PRODUCTION).count() == len(read_oil_by_day(warehouse)) == 3
    )


def test_transaction_is_atomic(warehouse):
    warehouse.create(FACT_PRODUCTION)
    with pytest.raises(KeyboardInterrupt), warehouse.transaction():
        store(warehouse, FACT_PRODUCTION, THREE_DAY_READINGS)
        warehouse.record_progress("job", 1)
        assert warehouse.read(FACT_PRODUCTION).count() == 3
        assert read_oil_by_day(warehouse) == {}
        raise KeyboardInterrupt
    assert warehouse.read(FACT_PRODUCTION).isEmpty()
    assert warehouse.progress("job") is warehouse.reopen().progress("job") is None
    assert len(warehouse.unused_folders()) == 1


def test_stale_handle_does_not_report_active_folders_as_unused(warehouse):
    warehouse.create(FACT_PRODUCTION)
    store(warehouse.reopen(), FACT_PRODUCTION, THREE_DAY_READINGS)
    assert warehouse.unused_folders() == []


def test_concurrent_write_is_rejected(warehouse):
    concurrent_writer = warehouse.reopen()
    warehouse.record_progress("job", "first")
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.record_progress("job", "second")
    assert warehouse.reopen().progress("job") == "first"


def test_scratch_warehouse_writes_do_not_modify_source_dataset(spark, tmp_path):
    data_dir = write_data_set(tmp_path, {FACT_PRODUCTION: THREE_DAY_READINGS})
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}
    warehouse = create_scratch_warehouse(spark, data_dir, FACT_PRODUCTION)
    warehouse.replace_partitions(
        FACT_PRODUCTION, create_df(spark, FACT_PRODUCTION, []), [20260102]
    )
    assert read_oil_by_day(warehouse) == {20260101: "1.00", 20260103: "3.00"}
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_contents


def test_insert_matches_columns_by_name_and_applies_defaults(spark, mart):
    ddl = "gas_mcf string, prod_dt string, date_key bigint, asset_id smallint"
    insert_rows(
        mart,
        FACT_PRODUCTION,
        create_df(spark, ddl, [("7.5", "2026-01-02 03:00:00", 20260102, 3)]),
    )
    assert collect_tuples(mart.read(FACT_PRODUCTION)) == [
        (3, 20260102, "2026-01-02 03:00:00", "0.00", "7.50", "0.00", None)
    ]
    with pytest.raises(ConstraintViolation, match="bad keys"):
        insert_rows(mart, FACT_PRODUCTION, mart.read(FACT_PRODUCTION))
    with pytest.raises(
        ConstraintViolation, match="prod_dt is required and has no default"
    ):
        insert_rows(mart, FACT_PRODUCTION, mart.read(FACT_PRODUCTION).drop("prod_dt"))


@pytest.mark.parametrize(
    ("table", "row", "complaint"),
    [
        (FACT_PRODUCTION, make_reading(1, "2026-01-01", None), "invalid rows"),
        (FACT_PRODUCTION, (1, 20260102, "2026-01-01", 1, 1, 1, None), "invalid rows"),
        (FACT_PRODUCTION, (1, None, "2026-01-01", 1, 1, 1, None), "must name a period"),
        (FACT_PRODUCTION, make_reading(1, "2030-01-01", 1), "date_key not in dim_date"),
        (DIM_ASSET, asset(9, "n" * 101), "invalid rows"),
        (DIM_ASSET, asset(9, kind="well"), "invalid rows"),
        (DIM_ASSET, asset(9, "W-1"), "repeated asset_name"),
        (DIM_ASSET, asset(9, field_id=404), "field_id not in dim_field"),
    ],
)
def test_insert_rejects_constraint_violations(spark, mart, table, row, complaint):
    version = mart.version
    with pytest.raises(ConstraintViolation, match=complaint):
        insert_rows(mart, table, create_df(spark, table, [row]))
    assert mart.reopen().version == version


def test_materialized_writes_to_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "other job").mkdir()
    with materialized(session.range(3)) as df:
        assert df.count() == 3
        assert all(tmp_path.name in path for path in df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["other job"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "rows")


def test_parallel_steps_commit_atomically(warehouse):
    def failing_step(handle):
        raise ConnectionError

    steps = [
        partial(store, table=FACT_PRODUCTION, rows=[make_reading(1, "2026-01-01", 1)])
    ]
    steps.append(lambda handle: handle.record_progress("done", True))
    with pytest.raises(ConnectionError):
        warehouse.side_by_side(*steps, failing_step)
    assert warehouse.reopen().version == 0
    warehouse.side_by_side(*steps)
    reopened = warehouse.reopen()
    assert (
        reopened.version,
        reopened.progress("done"),
        reopened.read(FACT_PRODUCTION).count(),
    ) == (1, True, 1)
