"""Daily volumes, downtime and uptime per asset."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import checked_cast, uptime_pct, volume_sum
from gaugebook.functions.times import from_date_key, time_literal, to_date_key
from gaugebook.schema import KPI_DAILY, VOLUMES

ASSET_DAY_KEY = list(KPI_DAILY.key)


def daily_production(readings: DataFrame) -> DataFrame:
    """Compute exact volume totals by ``date_key`` and asset."""
    return readings.groupBy(*ASSET_DAY_KEY).agg(*map(volume_sum, VOLUMES))


def daily_production_series(readings: DataFrame) -> DataFrame:
    """Return `daily_production` as a time series, with ``prod_date`` and epoch ``day`` columns."""
    daily = daily_production(readings).withColumn(
        "prod_date", from_date_key("date_key")
    )
    return daily.withColumn("day", F.unix_date("prod_date").cast("bigint")).drop(
        "date_key"
    )


def daily_downtime(incidents: DataFrame) -> DataFrame:
    """Aggregate incident counts and hours by ``date_key`` and asset. Each incident counts entirely on its start day."""
    return incidents.groupBy(to_date_key("start_dt").alias("date_key"), "asset_id").agg(
        F.count("*").alias("incidents"),
        F.zeroifnull(F.sum("duration_hours")).alias("downtime_hours"),
    )


def daily_kpis(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute one KPI row for each asset and day with readings.

    Overlapping, duplicate and planned incidents are all summed, so uptime can be negative. Both inputs are
    aggregated first, which leaves one row per join key on each side, already partitioned for the join.
    """
    return kpis_from_aggregates(daily_production(readings), daily_downtime(incidents))


def kpis_from_aggregates(production: DataFrame, downtime: DataFrame) -> DataFrame:
    """Compute `daily_kpis` from the outputs of `daily_production` and `daily_downtime`."""
    metrics = {f"{volume}_day": F.col(volume) for volume in VOLUMES}
    metrics["downtime_hours"] = F.zeroifnull("downtime_hours")
    typed_cols = (
        checked_cast(value, KPI_DAILY.column(name).type, name).alias(name)
        for name, value in metrics.items()
    )
    joined = production.join(downtime, ASSET_DAY_KEY, "left")
    return joined.select(*ASSET_DAY_KEY, *typed_cols).withColumn(
        "uptime_pct", uptime_pct(F.col("downtime_hours"))
    )


def filter_start_date_range(
    incidents: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Keep incidents that start within the inclusive date range. The filter is pushed down to the Parquet scan."""
    upper_bound = datetime.combine(to_date, time.max)
    return incidents.filter(
        F.col("start_dt").between(time_literal(from_date), time_literal(upper_bound))
    )


def sort_kpis(kpis: DataFrame) -> DataFrame:
    """Sort KPI rows by day and asset."""
    return kpis.orderBy(*ASSET_DAY_KEY)
