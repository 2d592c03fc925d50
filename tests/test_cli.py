"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from gaugebook.cli import main
from gaugebook.schema import (
    DIM_ASSET,
    KPI_DAILY,
    MART_TABLES,
    STG_ASSET,
    STG_DOWNTIME,
    STG_FIELD,
    STG_PRODUCTION,
)
from gaugebook.sources.files import Folder
from gaugebook.sources.scratch import new_scratch_path
from tests.rows import (
    NOW,
    asset,
    collect_tuples,
    make_raw_incident,
    make_raw_reading,
    store,
    write_data_set,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def write_feed_file(feed_dir, filename, *lines):
    feed_dir.mkdir(exist_ok=True)
    (feed_dir / filename).write_text("\n".join(["header", *lines]))


def test_create_load_and_restate_end_to_end(spark, tmp_path):
    mart_dir = tmp_path / "mart"
    production_dir = tmp_path / "production"
    downtime_dir = tmp_path / "downtime"

    def run_report(name):
        run("sql", mart_dir, "SELECT * FROM vw_kpi_daily", "--output", tmp_path / name)
        return collect_tuples(
            spark.read.parquet(str(tmp_path / name)),
            "field_name",
            "oil_bbl_day",
            "uptime_pct",
        )

    write_data_set(
        tmp_path,
        {
            STG_FIELD: [(1, 1, "North", None, None, None, NOW)],
            STG_ASSET: [(1, *asset(1), NOW)],
        },
    )
    run("create", mart_dir)
    run("calendar", mart_dir, "--range", "2026-01-01", "2026-12-31")
    run("load-dimensions", mart_dir, tmp_path)
    write_feed_file(
        downtime_dir, "1.csv", "W-1,2026-01-01 00:00,2026-01-01 06:00,TRIP,,N"
    )
    for hour in (8, 9):
        write_feed_file(
            production_dir, f"{hour}.csv", f"W-1,2026-01-01 0{hour}:00,{hour},0,0,RTU"
        )
        run(
            "stage",
            mart_dir,
            "--production",
            production_dir,
            "--downtime",
            downtime_dir,
        )
    run("load-new", mart_dir)
    assert run_report("first") == [("North", "17.00", "75.00")]

    write_feed_file(tmp_path / "resent", "all.csv", "W-1,2026-01-01 10:00,5,0,0,RTU")
    run(
        "restate",
        mart_dir,
        "--production",
        tmp_path / "resent",
        "--range",
        "2026-01-01",
        "2026-01-01",
    )
    run("cluster", mart_dir, "kpi_daily_asset")
    assert run_report("second") == [("North", "5.00", "75.00")]


def test_repair_commands_refresh_kpis(mart):
    def run_and_get_kpis(command):
        run(command, mart.location)
        return sorted(
            collect_tuples(
                mart.reopen().read(KPI_DAILY), "date_key", "asset_id", "uptime_pct"
            )
        )

    readings = [("W-1", "2026-01-01"), ("W-9", "2026-01-02"), ("W-1", "2026-01-07")]
    store(
        mart,
        STG_PRODUCTION,
        [make_raw_reading(load_id, *values) for load_id, values in enumerate(readings)],
    )
    store(
        mart,
        STG_DOWNTIME,
        [
            make_raw_incident(load_id, "W-1", "2026-01-01", "2026-01-01 06:00")
            for load_id in (1, 2)
        ],
    )
    assert run_and_get_kpis("load-new") == [(20260101, 1, "50.00")]
    assert run_and_get_kpis("remove-copies") == [(20260101, 1, "75.00")]
    store(mart.reopen(), DIM_ASSET, [asset(9)])
    assert run_and_get_kpis("replay-rejects") == [
        (20260101, 1, "75.00"),
        (20260102, 9, "100.00"),
    ]
    assert run_and_get_kpis("calendar")[2:] == [(20260107, 1, "100.00")]


def test_import_data_set_and_load_all_staged_rows(small_dir, tmp_path, capsys):
    run("create", tmp_path, "--data-set", small_dir)
    run("load-all", tmp_path, "--run-id", "first")
    run("refresh-kpis", tmp_path, "--range", "2026-02-01", "2026-02-03")
    run(
        "sql",
        tmp_path,
        "SELECT min(date_key) || ' to ' || max(date_key) FROM kpi_daily_asset",
    )
    assert "20260201 to 20260203" in capsys.readouterr().out


def test_runs_query_by_name(small_dir, tmp_path):
    run("query", "table_row_counts", small_dir, "--output", tmp_path / "counts")
    assert pq.read_table(tmp_path / "counts").num_rows == 5


def test_command_cleans_up_scratch_files(spark, small_dir, tmp_path):
    scratch_dir = Folder(spark, new_scratch_path(spark, "any").rpartition("/")[0])
    entries_before = set(scratch_dir.names(""))
    run("query", "rebuild_kpi_daily", small_dir, "--output", tmp_path / "kpis")
    assert (
        pq.read_table(tmp_path / "kpis").num_rows
        and set(scratch_dir.names("")) == entries_before
    )


def test_errors_print_message_and_return_nonzero_exit_code(tmp_path, capsys):
    assert main(["load-new", str(tmp_path / "mart")]) == 1
    assert "There is no warehouse" in capsys.readouterr().err
    write_data_set(
        tmp_path, dict.fromkeys(MART_TABLES, []) | {DIM_ASSET: [asset(1), asset(1)]}
    )
    assert main(["create", str(tmp_path / "mart"), "--data-set", str(tmp_path)]) == 1
    assert "bad keys in dim_asset" in capsys.readouterr().err
