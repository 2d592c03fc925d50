"""Cluster assets by production volume and product mix for peer comparison."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import safe_divide
from gaugebook.plans.kpi import daily_production
from gaugebook.schema import PRODUCTS
from gaugebook.sources.scratch import materialize, materialized

LEVELS = {f"{product}_level": volume for product, volume in PRODUCTS.items()}

# Assets whose volumes are within about 0.5% of each other are binned into one weighted training point.
CELL_WIDTH = 0.005


def asset_peer_groups(
    readings: DataFrame, num_groups: int = 5, starts: int = 3
) -> DataFrame:
    """Cluster assets with k-means on ln(1 + mean daily volume) of each product.

    The log transform prevents a few large facilities from dominating the clusters. K-means can converge to a
    poor local optimum, so the lowest-cost model of several seeded runs is kept. Training iterates over the
    non-empty cells of a fine grid, whose count plateaus as assets are added.
    """
    mean_volumes = {
        level: safe_divide(F.sum(volume), F.count("*"))
        for level, volume in LEVELS.items()
    }
    levels = materialize(
        daily_production(readings)
        .groupBy("asset_id")
        .agg(
            *(
                F.log1p(F.greatest(mean, F.lit(0.0))).alias(level)
                for level, mean in mean_volumes.items()
            )
        )
    )
    if levels.isEmpty():
        return levels.withColumn("peer_group", F.lit(0))
    features = array_to_vector(F.array(*LEVELS)).alias("features")
    grid_cells = levels.groupBy(
        *(F.floor(F.col(level) / CELL_WIDTH) for level in LEVELS)
    ).agg(
        F.count("*").alias("assets"), *(F.avg(level).alias(level) for level in LEVELS)
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_groups,
        solver="row",
        maxIter=100,
        weightCol="assets",
        predictionCol="peer_group",
    )
    with materialized(
        grid_cells.select(features, "assets")
    ) as points, ThreadPoolExecutor(starts) as pool:
        fit = inheritable_thread_target(readings.sparkSession)(
            lambda seed: kmeans.fit(points, {kmeans.seed: seed})
        )
        models = list(pool.map(fit, range(starts)))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(levels.select("*", features)).drop("features")
