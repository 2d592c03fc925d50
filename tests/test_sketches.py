"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from gaugebook.functions.times import time_literal
from gaugebook.operators.merge import union_all
from gaugebook.plans import sketches
from gaugebook.queries import production
from gaugebook.schema import DIM_ASSET, VOLUMES
from tests.compare import run_sql
from tests.rows import NOW, asset, create_df, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *key_cols):
    return {tuple(row[col] for col in key_cols): row for row in table.to_pylist()}


def test_volume_quantiles_are_within_rank_error_bound(spark, data_dir):
    key_cols = "asset_type", "month_start", "product"
    estimates = index_by_key(
        production.approx_volume_quantiles(spark, data_dir).toArrow(), *key_cols
    )
    exact = index_by_key(run_sql(production.SORTED_VOLUMES_SQL, data_dir), *key_cols)
    assert estimates.keys() == exact.keys()
    for group, estimate in estimates.items():
        volumes = exact[group]["volumes"]
        assert estimate["readings"] == len(volumes)
        for col, quantile in sketches.QUANTILES.items():
            lo_rank = bisect_left(volumes, estimate[col])
            hi_rank = bisect_right(volumes, estimate[col])
            assert lo_rank < hi_rank
            assert (
                lo_rank <= (quantile + 0.001) * len(volumes) + 1
                and hi_rank >= (quantile - 0.001) * len(volumes) - 1
            )


def test_rank_error_bound_holds_when_input_exceeds_sketch_size(spark):
    row_count = 2_000_000
    key_cols = {"asset_id": F.lit(1), "prod_dt": time_literal(NOW)}
    readings = spark.range(row_count, numPartitions=40).withColumns(
        key_cols | dict.fromkeys(VOLUMES, F.col("id"))
    )
    estimates = sketches.approx_volume_quantiles(
        readings, create_df(spark, DIM_ASSET, [asset(1)])
    ).collect()
    assert [row.readings for row in estimates] == [row_count] * 3
    for col, quantile in sketches.QUANTILES.items():
        assert all(
            abs(int(row[col]) - quantile * row_count) <= 0.001 * row_count
            for row in estimates
        )


def test_producing_asset_counts_are_within_five_percent(spark, data_dir):
    key_cols = "period_type", "period_start"
    estimates = index_by_key(
        production.approx_producing_assets(spark, data_dir).toArrow(), *key_cols
    )
    exact = index_by_key(
        run_sql(production.EXACT_PRODUCING_ASSETS_SQL, data_dir), *key_cols
    )
    assert estimates.keys() == exact.keys()
    for period, expected in exact.items():
        assert estimates[period]["readings"] == expected["readings"]
        abs_error = abs(
            estimates[period]["producing_assets"] - expected["producing_assets"]
        )
        assert abs_error <= max(1, 0.05 * expected["producing_assets"])


def test_daily_sketches_stay_small_and_merge_into_weekly_distinct_count(spark):
    asset_days = spark.range(600_000).selectExpr(
        "id % 300000 AS asset_id", "20260105 + id DIV 200000 AS date_key"
    )
    daily_sketches = sketches.daily_asset_sketches(
        asset_days.withColumns(dict.fromkeys(VOLUMES, F.lit(1)))
    )
    assert daily_sketches.agg(F.max(F.length("assets"))).first()[0] < 20_000
    weekly_estimate = (
        sketches.approx_producing_assets(daily_sketches)
        .filter("period_type = 'WEEK'")
        .first()
    )
    assert abs(weekly_estimate.producing_assets - 300_000) < 15_000


def test_finds_frequent_names_in_high_cardinality_input(spark):
    total = 400_000
    name_counts = {"FLOOD": 130_000, "JUST ENOUGH": 800, "JUST TOO FEW": 399}
    rare_df = spark.range(total - sum(name_counts.values())).select(
        F.col("id").cast("string").alias("asset_name")
    )
    raw_counts = {
        **{f" {name.lower()}": n for name, n in name_counts.items()},
        " ": 5_000,
        None: 5_000,
    }
    common_dfs = (
        spark.range(n).select(F.lit(name).cast("string").alias("asset_name"))
        for name, n in raw_counts.items()
    )
    estimates = collect_tuples(
        sketches.approx_frequent_feed_names(
            union_all([rare_df, *common_dfs]).repartition(5)
        )
    )
    assert {name for name, _, _ in estimates} == {"FLOOD", "JUST ENOUGH"}
    for name, estimated_rows, total_rows in estimates:
        assert total_rows == total
        assert abs(estimated_rows - name_counts[name]) <= 0.001 * total
