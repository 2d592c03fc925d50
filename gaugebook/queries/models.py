"""Curve fitting, forecasting and classification queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugebook.models import (
    decline,
    failure_risk,
    level_shifts,
    peer_groups,
    reason_codes,
    weibull,
)
from gaugebook.queries import sql_parts as sql
from gaugebook.schema import DIM_ASSET, FACT_DOWNTIME, FACT_PRODUCTION
from gaugebook.sources.dataset import read_table, read_tables


def decline_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decline curve to each well's daily oil production."""
    return decline.decline_curve_fit(
        *read_tables(spark, data_dir, FACT_PRODUCTION, DIM_ASSET)
    )


EXPONENTIAL_DECLINE_SQL = f"""
WITH days AS (
    SELECT *, prod_date - min(prod_date) OVER (PARTITION BY asset_id) AS age, ln(oil_bbl) AS log_oil
    FROM {sql.DAILY_VOLUMES} JOIN dim_asset USING (asset_id) WHERE asset_type = 'WELL' AND oil_bbl > 0)
SELECT asset_id, min(prod_date) AS first_date, count(*) AS days_used,
    exp(regr_intercept(log_oil, age)) AS initial_rate, exp(regr_slope(log_oil, age)) AS daily_factor,
    initial_rate * pow(daily_factor, max(age) + 30) AS rate_in_30_days
FROM days GROUP BY asset_id HAVING days_used >= 14"""


def remaining_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each well's remaining recoverable oil from a hyperbolic fit to its downtime-adjusted production."""
    return decline.remaining_reserves(
        *read_tables(spark, data_dir, FACT_PRODUCTION, FACT_DOWNTIME, DIM_ASSET)
    )


def forecast_daily_oil(
    spark: SparkSession, data_dir: str, first_date: date = date(2026, 1, 4)
) -> DataFrame:
    """Forecast each well's daily oil production for one week and return predicted and actual volumes."""
    tables = read_tables(spark, data_dir, FACT_PRODUCTION, FACT_DOWNTIME, DIM_ASSET)
    return decline.forecast_daily_oil(*tables, first_date)


def production_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each asset's oil history at change points, which indicate workovers and sustained production losses."""
    return level_shifts.production_level_shifts(
        read_table(spark, data_dir, FACT_PRODUCTION)
    )


def asset_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into at most five peer groups by production volume and product mix."""
    return peer_groups.asset_peer_groups(read_table(spark, data_dir, FACT_PRODUCTION))


def failure_interval_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to time between failures per field and asset type, for maintenance planning."""
    return weibull.failure_interval_weibull(
        *read_tables(spark, data_dir, FACT_DOWNTIME, DIM_ASSET)
    )


def failure_risk_scores(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 12, 31),
    last_date: date = date(2026, 1, 9),
) -> DataFrame:
    """Return each asset's next-day unplanned incident probability and the actual outcome over a date range."""
    tables = read_tables(spark, data_dir, FACT_PRODUCTION, FACT_DOWNTIME, DIM_ASSET)
    return failure_risk.failure_risk_scores(*tables, first_date, last_date)


def infer_reason_codes(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict reason codes for unlabelled or recent incidents, training on earlier labelled descriptions."""
    return reason_codes.infer_reason_codes(
        read_table(spark, data_dir, FACT_DOWNTIME), train_before
    )
