"""Validate incoming dimension records, track their history, and build the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.conditions import first_match
from gaugebook.functions.text import normalize_name
from gaugebook.functions.times import date_literal, to_date_key
from gaugebook.operators.constraints import check_unique, conform_schema, row_rules
from gaugebook.operators.merge import join_summary, keep_latest
from gaugebook.operators.running import (
    max_before,
    min_following,
    with_running_aggregates,
    sum_before,
    with_range_blocks,
)
from gaugebook.schema import DIM_ASSET, DIM_DATE, DIM_FIELD


def validate_field_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each field's latest record that satisfies the schema, and the invalid records with their ``reason``."""
    valid, invalid = _split(
        records.withColumn("reason", first_match(row_rules(DIM_FIELD)))
    )
    return keep_latest(valid, DIM_FIELD.key, "load_id"), invalid


def validate_asset_records(
    records: DataFrame, assets: DataFrame, fields: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the asset records to load, and the rejected records with their ``reason``.

    Each asset's latest valid record is its candidate. The loaders' name lookups ignore case and surrounding
    spaces, so a candidate is rejected if another asset or candidate has the same normalized name.
    """
    valid, invalid = _check_asset_records(records, fields)
    name_key = normalize_name("asset_name").alias("name_key")
    candidates = keep_latest(valid, DIM_ASSET.key, "load_id")
    all_names = candidates.select(name_key, "asset_id").unionByName(
        assets.select(name_key, "asset_id")
    )
    duplicate_names = check_unique(all_names, "name_key", "asset_id").select(
        "name_key", F.lit("SHARED asset_name").alias("reason")
    )
    validated = join_summary(
        candidates.select("*", name_key), duplicate_names, ["name_key"], "left"
    ).drop("name_key")
    accepted, rejected = _split(validated)
    return accepted, invalid.unionByName(rejected)


def new_asset_versions(
    records: DataFrame,
    accepted: DataFrame,
    assets: DataFrame,
    fields: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Return the rows that loading the ``accepted`` records appends to the stored ``versions``.

    These are each accepted asset's valid records not yet stored and, on its first change, the dimension row it replaces.
    """
    changed_ids = accepted.select("asset_id")
    valid, _ = _check_asset_records(records, fields)
    new_versions = valid.join(versions, ["asset_id", "load_id"], "left_anti")
    initial_versions = assets.join(versions, "asset_id", "left_anti")
    combined = new_versions.unionByName(initial_versions, allowMissingColumns=True)
    return combined.select(*versions.columns).join(changed_ids, "asset_id")


def _check_asset_records(
    records: DataFrame, fields: DataFrame
) -> tuple[DataFrame, DataFrame]:
    rules = {**row_rules(DIM_ASSET), "UNKNOWN field_id": F.col("_known_field").isNull()}
    known_fields = fields.select("field_id", F.lit(True).alias("_known_field"))
    joined = records.join(known_fields, "field_id", "left")
    return _split(joined.select(*records.columns, first_match(rules).alias("reason")))


def _split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = F.col("reason").isNull()
    return validated.filter(is_valid).drop("reason"), validated.filter(~is_valid)


def build_dim_date(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension with one row per day in the inclusive range. A reversed range yields no rows."""
    day = F.date_add(date_literal(start_date), F.col("id").cast("int"))
    days = spark.range(max((end_date - start_date).days + 1, 0)).select(
        to_date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year_num"),
        F.month(day).alias("month_num"),
        F.dayofmonth(day).alias("day_num"),
        F.dayname(day).alias("day_name"),
    )
    return conform_schema(days, DIM_DATE)


def filter_valid_status_records(records: DataFrame) -> DataFrame:
    """Keep the records that have an asset id, a field id and an allowed status."""
    has_valid_status = F.col("status").isin(*DIM_ASSET.column("status").allowed)
    return records.dropna(subset=["asset_id", "field_id"]).filter(has_valid_status)


def asset_status_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of asset status and field, with each version valid from its load time until the next.

    Records are ordered by ``load_id``. Those without an asset, a field or an allowed status are ignored.
    """
    state = F.struct("status", "field_id")
    valid = filter_valid_status_records(records)
    keys, order_by = ["asset_id"], ["load_id"]
    blocks = with_range_blocks(
        valid.select(*keys, *order_by, "load_dtm", state.alias("state")),
        keys,
        order_by,
        "block",
    )
    with_previous = with_running_aggregates(
        blocks,
        keys,
        "block",
        order_by,
        {"previous": max_before(F.struct("load_id", "state"))},
    )
    changes = with_previous.filter(~F.col("state").eqNullSafe(F.col("previous.state")))
    aggregates = {
        "earlier": sum_before(F.lit(1)),
        "next": min_following(F.struct("load_id", "load_dtm")),
    }
    return with_running_aggregates(changes, keys, "block", order_by, aggregates).select(
        "asset_id",
        (F.col("earlier") + 1).alias("version_no"),
        "state.*",
        F.col("load_dtm").alias("valid_from"),
        F.col("next.load_dtm").alias("valid_to"),
    )
