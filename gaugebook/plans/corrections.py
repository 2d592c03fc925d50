"""Assess the impact of late, corrected, rejected and duplicate rows on the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.conditions import any_of, first_match
from gaugebook.functions.numbers import checked_cast, has_positive_volume, uptime_pct
from gaugebook.functions.times import seconds_between
from gaugebook.operators.merge import keep_latest
from gaugebook.operators.running import aggregate_as_of, min_following
from gaugebook.plans.kpi import (
    ASSET_DAY_KEY,
    daily_downtime,
    daily_kpis,
    daily_production,
)
from gaugebook.plans.rejects import parse_logged_readings
from gaugebook.plans.validation import (
    UNKNOWN_ASSET,
    is_accepted,
    production_fact_rows,
    validate_production,
)
from gaugebook.schema import FACT_DOWNTIME, FACT_PRODUCTION, PRODUCTS, VOLUMES
from gaugebook.sources.scratch import materialize

READING_KEY = list(FACT_PRODUCTION.key)


def find_duplicate_reading_keys(incoming: DataFrame) -> DataFrame:
    """Return keys that occur more than once in the incoming fact rows, even if the values are identical."""
    key_counts = incoming.groupBy(*READING_KEY).agg(
        F.count("*").alias("staged_rows"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
    )
    return key_counts.filter(F.col("staged_rows") > 1)


def preview_readings_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the readings that would result from upserting the incoming fact rows. Nothing is written."""
    combined = existing.unionByName(
        incoming.select(*existing.columns, "load_id"), allowMissingColumns=True
    )
    return keep_latest(combined, READING_KEY, "load_id").drop("load_id")


def production_change_feed(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the inserts and updates an upsert would make, with old and new values. No-op updates are excluded."""
    value_cols = (*VOLUMES, "source_system")
    old = existing.select(
        *READING_KEY,
        F.lit(True).alias("is_stored"),
        *(F.col(c).alias(f"old_{c}") for c in value_cols),
    )
    new = keep_latest(incoming, READING_KEY, "load_id").withColumnsRenamed(
        {c: f"new_{c}" for c in value_cols}
    )
    has_changed = any_of(
        ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in value_cols
    )
    change_type = first_match(
        {"INSERT": F.col("is_stored").isNull(), "UPDATE": has_changed}
    )
    diff_cols = (f"{prefix}_{name}" for name in value_cols for prefix in ("old", "new"))
    return (
        new.join(old, READING_KEY, "left")
        .select(*READING_KEY, change_type.alias("change_type"), "load_id", *diff_cols)
        .filter(F.col("change_type").isNotNull())
    )


def kpi_restatements(
    readings: DataFrame,
    incidents: DataFrame,
    new_readings: DataFrame,
    new_incidents: DataFrame,
) -> DataFrame:
    """Return the previously reported KPI rows that loading the new fact rows would change, with their deltas.

    Deltas are the incoming readings minus the ones they replace, which avoids computing the KPIs twice.
    """
    # Materialize so that Spark knows the size of the incoming keys and shuffles the facts only if necessary.
    incoming = materialize(
        keep_latest(new_readings, READING_KEY, "load_id").select(*readings.columns)
    )
    replaced = readings.join(incoming, READING_KEY, "left_semi")
    deltas = incoming.unionByName(
        replaced.withColumns({volume: -F.col(volume) for volume in VOLUMES})
    )
    added_downtime = daily_downtime(new_incidents).select(
        *ASSET_DAY_KEY, F.col("downtime_hours").alias("added_hours")
    )
    metrics = {
        f"{product}_change": (volume, "decimal(15,2)")
        for product, volume in PRODUCTS.items()
    }
    metrics["downtime_change"] = ("added_hours", "decimal(11,2)")
    return (
        daily_kpis(readings, incidents)
        .join(daily_production(deltas), ASSET_DAY_KEY, "left")
        .join(added_downtime, ASSET_DAY_KEY, "left")
        .filter(any_of(F.col(source) != 0 for source, _ in metrics.values()))
        .select(
            *ASSET_DAY_KEY,
            *(
                checked_cast(F.zeroifnull(source), dtype, name).alias(name)
                for name, (source, dtype) in metrics.items()
            ),
            F.col("uptime_pct").alias("uptime_before"),
            uptime_pct(F.col("downtime_hours") + F.zeroifnull("added_hours")).alias(
                "uptime_after"
            ),
        )
    )


def find_recoverable_readings(
    reject_log: DataFrame, assets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return fact rows for readings rejected for an unknown asset that now pass validation, keeping the latest per key."""
    validated = validate_production(
        parse_logged_readings(reject_log, UNKNOWN_ASSET), assets, calendar
    )
    return keep_latest(production_fact_rows(validated), READING_KEY, "load_id")


def deduplicate_incidents(incidents: DataFrame) -> DataFrame:
    """Deduplicate incidents that differ only by id, keeping the lowest id and adding the number of ``copies``."""
    dedup_cols = [name for name in FACT_DOWNTIME.names if name != "event_id"]
    deduplicated = incidents.groupBy(*dedup_cols).agg(
        F.min("event_id").alias("event_id"), F.count("*").alias("copies")
    )
    return deduplicated.select(*FACT_DOWNTIME.names, "copies")


def propose_incident_end_times(validated: DataFrame, readings: DataFrame) -> DataFrame:
    """Propose an end time for each asset and start time reported without one. The load rejects these incidents.

    Uses the end time of the latest accepted message with the same start (``closed_by`` MESSAGE), falling back to
    the asset's first productive reading after the start (READING). If neither exists, the end time stays null.
    """
    incident_key = ["asset_id", "start_dt"]
    is_open = F.coalesce(F.trim("end_ts"), F.lit("")) == ""
    latest_end = F.max_by("end_dt", F.when(is_accepted(), F.col("load_id")))
    open_incidents = materialize(
        validated.dropna(subset=incident_key)
        .groupBy(*incident_key)
        .agg(
            F.count_if(is_open).alias("open_messages"), latest_end.alias("reported_end")
        )
        .filter(F.col("open_messages") > 0)
        .withColumn("prod_dt", F.col("start_dt") + F.expr("INTERVAL 1 SECOND"))
    )
    productive = materialize(
        readings.filter(has_positive_volume())
        .select(*READING_KEY)
        .join(open_incidents, "asset_id", "left_semi")
    )
    production_times = productive.withColumn("produced", F.col("prod_dt"))
    restarts = aggregate_as_of(
        open_incidents,
        production_times,
        ["asset_id"],
        "prod_dt",
        {"restart": min_following("produced")},
    )
    end = F.coalesce("reported_end", "restart")
    closed_by = first_match(
        {
            "MESSAGE": F.col("reported_end").isNotNull(),
            "READING": F.col("restart").isNotNull(),
        }
    )
    return open_incidents.join(restarts, READING_KEY).select(
        *incident_key,
        "open_messages",
        end.alias("end_dt"),
        closed_by.alias("closed_by"),
        seconds_between(F.col("start_dt"), end).alias("down_seconds"),
    )
