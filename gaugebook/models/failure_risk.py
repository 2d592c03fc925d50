"""Predict each asset's probability of an unplanned incident on the next day, to guide crew dispatch."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.numbers import has_positive_volume
from gaugebook.functions.times import date_literal, event_date
from gaugebook.plans.kpi import daily_production_series
from gaugebook.plans.outages import is_unplanned
from gaugebook.sources.scratch import materialize


def failure_risk_scores(
    readings: DataFrame,
    incidents: DataFrame,
    assets: DataFrame,
    first_date: date,
    last_date: date,
) -> DataFrame:
    """Score each asset-day with readings in a date range, using logistic regression trained on all earlier days.

    ``failed_next_day`` holds the actual outcome, so that the scores can be evaluated.
    """
    score_date = F.col("score_date")
    examples = materialize(
        failure_examples(readings, incidents, assets).filter(
            score_date <= date_literal(last_date)
        )
    )
    is_train = score_date < date_literal(first_date)
    risk = _fit_risk_model(examples.filter(is_train))
    return examples.filter(~is_train).select(
        "asset_id", "score_date", risk.alias("risk"), "failed_next_day"
    )


def failure_examples(
    readings: DataFrame, incidents: DataFrame, assets: DataFrame
) -> DataFrame:
    """Build one labelled example per asset-day with readings, using only ``features`` known by the end of that day."""
    day, failed = F.col("day"), F.col("failed")
    failure_days = (
        incidents.filter(is_unplanned())
        .select(
            "asset_id", F.unix_date(event_date("start_dt")).cast("bigint").alias("day")
        )
        .distinct()
        .withColumn("failed", F.lit(True))
    )
    asset_window = Window.partitionBy("asset_id").orderBy(day)
    n_failures = F.count(failed).over(asset_window)
    history_days = day - F.min(day).over(asset_window) + 1
    features = (
        # The asset's log-odds of a failure day, smoothed towards a prior probability of 0.25 for short histories.
        F.log((n_failures + 1) / (history_days - n_failures + 3)),
        failed.isNotNull(),
        F.count(failed).over(asset_window.rangeBetween(-2, 0)),
        F.count(failed).over(asset_window.rangeBetween(-13, 0))
        / F.least(history_days, F.lit(14)),
        F.log1p(
            F.coalesce(
                day - F.max(F.when(failed, day)).over(asset_window), history_days
            )
        ),
        has_positive_volume(),
        F.col("asset_type") == "WELL",
        F.col("asset_type") == "COMPRESSOR",
    )
    return (
        daily_production_series(readings)
        .join(failure_days, ["asset_id", "day"], "full")
        .join(assets, "asset_id")
        .select(
            "asset_id",
            F.col("prod_date").alias("score_date"),
            F.array(*(feature.cast("double") for feature in features)).alias(
                "features"
            ),
            (F.count(failed).over(asset_window.rangeBetween(1, 1)) > 0).alias(
                "failed_next_day"
            ),
        )
        .filter(F.col("score_date").isNotNull())
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Return the fitted risk as an expression over ``features``, or the smoothed base rate if a class is missing."""
    n_examples, n_failures = examples.agg(
        F.count("*"), F.count_if("failed_next_day")
    ).first()
    if n_failures in (0, n_examples):
        return F.lit((n_failures + 1) / (n_examples + 2))
    # The features have low cardinality, so aggregate identical examples into weighted rows to keep iterations cheap.
    counts = examples.groupBy(
        "features", F.col("failed_next_day").cast("double").alias("label")
    ).count()
    weighted = counts.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=50, tol=1e-5
    ).fit(weighted)
    terms = (
        weight * F.col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
