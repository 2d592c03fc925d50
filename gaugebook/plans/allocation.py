"""Production accounting: allocate measured volumes to wells and attribute them to fields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.conditions import first_match
from gaugebook.functions.numbers import (
    exact_sum,
    from_hundredths,
    safe_divide,
    to_hundredths,
)
from gaugebook.functions.times import from_date_key, to_date_key
from gaugebook.operators.merge import join_summary
from gaugebook.operators.shares import allocate_by_weight
from gaugebook.plans.kpi import daily_production
from gaugebook.schema import PRODUCTS, TOTAL_TYPE, VOLUMES
from gaugebook.sources.scratch import materialize

# Expected range of the allocation factor for working meters on a closed network.
ALLOCATION_FACTOR_BOUNDS = (0.8, 1.25)


def allocate_facility_volumes(
    readings: DataFrame, assets: DataFrame, network_col: str = "field_id"
) -> DataFrame:
    """Allocate each network's daily facility volumes to its wells, in proportion to the wells' metered volumes.

    Facility meters are more accurate, so royalties and reserves are booked on the allocated volume.
    ``network_col`` is the column of ``assets`` that links wells to the facilities they flow into. Only positive daily
    volumes count. Allocated volumes sum exactly to the facility total: volume received on a day with no well volume
    goes to a row with a null asset and ``status`` UNALLOCATED. Well rows are marked ALLOCATED, or
    IMPLAUSIBLE_FACTOR, which indicates a faulty meter or an incorrect network mapping.
    """
    keys = [network_col, "date_key", "product"]
    is_facility = F.col("asset_type") == "FACILITY"
    is_connected_well = (F.col("asset_type") == "WELL") & F.col(network_col).isNotNull()
    hundredths = (
        to_hundredths(F.col(volume)).alias(product)
        for product, volume in PRODUCTS.items()
    )
    metered = materialize(
        daily_production(readings)
        .join(assets.filter(is_facility | is_connected_well), "asset_id")
        .select(network_col, "date_key", "asset_id", "asset_type", *hundredths)
        .unpivot(
            [network_col, "date_key", "asset_id", "asset_type"],
            list(PRODUCTS),
            "product",
            "metered",
        )
        .filter(F.col("metered") > 0)
    )
    facility_totals = (
        metered.filter(is_facility)
        .groupBy(*keys)
        .agg(F.sum("metered").alias("received"))
    )
    well_volumes = join_summary(
        metered.filter(~is_facility).drop("asset_type"), facility_totals, keys
    )
    network_totals = metered.groupBy(*keys).agg(
        F.sum("metered").alias("share"), F.every(is_facility).alias("no_well")
    )
    allocations = allocate_by_weight(
        well_volumes, keys, "asset_id", "metered", "received"
    )
    factor = safe_divide(F.col("received"), F.col("total_weight"))
    status = first_match(
        {
            "UNALLOCATED": F.col("no_well"),
            "ALLOCATED": factor.between(*ALLOCATION_FACTOR_BOUNDS),
        },
        "IMPLAUSIBLE_FACTOR",
    )
    return allocations.unionByName(
        network_totals.filter("no_well"), allowMissingColumns=True
    ).select(
        network_col,
        from_date_key("date_key").alias("prod_date"),
        "product",
        "asset_id",
        from_hundredths(F.col("metered"), TOTAL_TYPE).alias("metered_volume"),
        from_hundredths(F.col("share"), TOTAL_TYPE).alias("allocated_volume"),
        factor.alias("allocation_factor"),
        status.alias("status"),
    )


def point_in_time_field_volumes(
    readings: DataFrame, assets: DataFrame, versions: DataFrame
) -> DataFrame:
    """Aggregate daily volumes by each asset's field and status as of the end of that day.

    The reporting views attribute all history to an asset's current field, so a transfer restates both fields.
    Here each of the ``versions`` stored by the dimension load takes effect on its load date, unless one with a higher
    ``load_id`` is already in effect. The oldest version also applies to all earlier days, and ``assets`` is the
    fallback for assets that never changed. The window processes at most two rows per asset and day.
    """
    changes = versions.groupBy(
        "asset_id", to_date_key("load_dtm").alias("date_key")
    ).agg(F.max(F.struct("load_id", "field_id", "status")).alias("change"))
    running_window = Window.partitionBy("asset_id").orderBy("date_key")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_cols = (
        F.coalesce(f"version.{name}", name).alias(name)
        for name in ("field_id", "status")
    )
    return (
        daily_production(readings)
        .unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "version",
            F.coalesce(
                F.max("change").over(running_window), F.min("change").over(full_window)
            ),
        )
        .filter(F.col("change").isNull())
        .join(assets, "asset_id", "left")
        .groupBy(from_date_key("date_key").alias("prod_date"), *state_cols)
        .agg(
            F.count("*").alias("assets"),
            *(exact_sum(volume).alias(volume) for volume in VOLUMES),
        )
    )
