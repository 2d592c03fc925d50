"""Tests for published reports, read from Parquet as a dashboard tool would read them."""

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugebook.cli import main
from gaugebook.jobs import kpi, publishing
from gaugebook.plans import views
from gaugebook.schema import FACT_PRODUCTION
from tests.rows import create_df, make_reading


def restate_production(mart, *rows):
    mart.replace_all(FACT_PRODUCTION, create_df(mart.spark, FACT_PRODUCTION, rows))
    kpi.rebuild_kpi_daily(mart)


def read_published_oil(reports_dir):
    oil_columns = {"vw_kpi_daily": "oil_bbl_day", "vw_production_hourly": "oil_bbl"}
    return [
        duckdb.sql(f"SELECT {col} FROM '{reports_dir}/{view}/*.parquet'").fetchall()
        for view, col in oil_columns.items()
    ]


def test_publish_overwrites_reports_idempotently(mart, tmp_path):
    restate_production(mart, make_reading(1, "2026-01-01", 1))
    publishing.publish_reports(mart, str(tmp_path / "reports"))
    restate_production(mart, make_reading(1, "2026-01-02", 2))
    for _ in range(2):
        assert main(["publish", mart.location, str(tmp_path / "reports")]) == 0
        assert read_published_oil(tmp_path / "reports") == [[(2,)], [(2,)]]
    empty_report = duckdb.sql(
        f"FROM '{tmp_path}/reports/vw_downtime_reason_daily/*.parquet'"
    )
    assert "downtime_hours" in empty_report.columns and not empty_report.fetchall()


def test_failure_in_last_view_preserves_all_previous_reports(
    mart, tmp_path, monkeypatch
):
    restate_production(mart, make_reading(1, "2026-01-01", 1))
    publishing.publish_reports(mart, str(tmp_path / "reports"))
    restate_production(mart, make_reading(1, "2026-01-01", 2))
    monkeypatch.setattr(
        views,
        "vw_production_hourly",
        lambda df, *_: df.filter(F.raise_error("disk full").isNull()),
    )
    with pytest.raises(Exception, match="disk full"):
        publishing.publish_reports(mart, str(tmp_path / "reports"))
    assert read_published_oil(tmp_path / "reports") == [[(1,)], [(1,)]]
