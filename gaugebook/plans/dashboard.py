"""Metrics for the operations dashboard, computed from the reporting views."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugebook.functions.numbers import exact_sum, rounded_mean
from gaugebook.operators.merge import BROADCAST_ROWS, union_all
from gaugebook.schema import KPI_DAILY, PRODUCTS

TOTALS = {f"total_{product}": f"{volume}_day" for product, volume in PRODUCTS.items()}
# Maximum number of asset ids to inline in a query plan as an IN filter.
FILTER_IDS = 1_000


def filter_assets(view: DataFrame, names: DataFrame | Collection[str]) -> DataFrame:
    """Filter a view by exact asset names, given as a collection or, for large selections, an ``asset_name`` DataFrame."""
    if isinstance(names, DataFrame):
        return view.join(names, "asset_name", "left_semi").select(*view.columns)
    return view.filter(F.col("asset_name").isin(list(names)))


def prefilter_facts_by_assets(
    facts: Sequence[DataFrame], selected_assets: DataFrame
) -> list[DataFrame]:
    """Prefilter fact tables to ``selected_assets`` before aggregation. Callers must still join the selection afterwards.

    Small selections become a pushed-down filter, and larger ones are broadcast. If the selection is too large to
    broadcast, the facts are returned unfiltered, because aggregating first is cheaper than shuffling them.
    """
    ids = selected_assets.select("asset_id")
    collected_ids = [row.asset_id for row in ids.head(FILTER_IDS + 1)]
    if len(collected_ids) <= FILTER_IDS:
        return [
            df.filter(f"asset_id IN ({', '.join(map(str, collected_ids)) or 'NULL'})")
            for df in facts
        ]
    if ids.count() <= BROADCAST_ROWS:
        return [df.join(F.broadcast(ids), "asset_id", "left_semi") for df in facts]
    return list(facts)


def summary_metrics(kpi_view: DataFrame) -> DataFrame:
    """Return one row with total oil, gas and water, and the mean uptime over all asset-days."""
    return _with_average_uptime(
        _sum_metrics(_select_metric_inputs(kpi_view).groupBy())
    ).drop("asset_days")


def summary_metrics_by_asset(kpi_view: DataFrame) -> DataFrame:
    """Return summary metrics per asset (``row_scope`` ASSET), plus a grand total row (ALL)."""
    per_asset = _sum_metrics(_select_metric_inputs(kpi_view).groupBy("asset_name"))
    grand_total = _sum_metrics(per_asset.groupBy())
    return _with_average_uptime(
        per_asset.select(F.lit("ASSET").alias("row_scope"), "*").unionByName(
            grand_total.withColumn("row_scope", F.lit("ALL")), allowMissingColumns=True
        )
    )


def _select_metric_inputs(kpi_view: DataFrame) -> DataFrame:
    volumes = (F.col(volume).alias(total) for total, volume in TOTALS.items())
    return kpi_view.select(
        "asset_name",
        F.lit(1).alias("asset_days"),
        *volumes,
        F.col("uptime_pct").alias("uptimes"),
    )


def _sum_metrics(grouped: GroupedData) -> DataFrame:
    sums = (exact_sum(name).alias(name) for name in (*TOTALS, "uptimes"))
    return grouped.agg(F.zeroifnull(F.sum("asset_days")).alias("asset_days"), *sums)


def _with_average_uptime(sums: DataFrame) -> DataFrame:
    mean = rounded_mean(
        F.col("uptimes"), F.col("asset_days"), KPI_DAILY.column("uptime_pct").type
    )
    return sums.withColumn("average_uptime", mean).drop("uptimes")


def daily_oil_trend(kpi_view: DataFrame) -> DataFrame:
    """Sum oil volume by day and asset."""
    return kpi_view.groupBy("full_date", "asset_name").agg(
        exact_sum("oil_bbl_day").alias("oil_bbl")
    )


def downtime_by_reason(downtime_view: DataFrame) -> DataFrame:
    """Sum downtime hours by reason code, without normalizing the codes."""
    return downtime_view.groupBy("reason_code").agg(
        exact_sum("downtime_hours").alias("downtime_hours")
    )


def daily_downtime_trend(downtime_view: DataFrame) -> DataFrame:
    """Sum downtime hours by start date and asset. The total reconciles with `downtime_by_reason`."""
    return downtime_view.groupBy("event_date", "asset_name").agg(
        exact_sum("downtime_hours").alias("downtime_hours")
    )


def build_chart_data(kpi_view: DataFrame, downtime_view: DataFrame) -> DataFrame:
    """Union the data points of the three charts. Columns that do not apply to a ``chart`` are null."""
    null_date = F.lit(None).cast("date")
    null_string = F.lit(None).cast("string")
    charts = {
        daily_oil_trend: (kpi_view, "full_date", "asset_name", null_string, "oil_bbl"),
        downtime_by_reason: (
            downtime_view,
            null_date,
            null_string,
            "reason_code",
            "downtime_hours",
        ),
        daily_downtime_trend: (
            downtime_view,
            "event_date",
            "asset_name",
            null_string,
            "downtime_hours",
        ),
    }
    output_cols = "chart", "chart_date", "asset_name", "reason_code", "amount"
    return union_all(
        chart(view).select(F.lit(chart.__name__), *columns).toDF(*output_cols)
        for chart, (view, *columns) in charts.items()
    )
