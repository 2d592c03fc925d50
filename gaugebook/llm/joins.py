"""Skew-resistant joins that stay balanced when a hot key holds a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.merge import broadcast_if_small
from gaugebook.sources.scratch import materialize

# One salt per bit of a 64-bit mask.
NUM_SALTS = 64

IDENTITY_TYPE = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group into one task.

    Rows are salted by the column ``salt_by``. Groups are partially aggregated before the shuffle and track which salts
    occur, so aggregates are replicated only to those salts. Groups that fail ``having`` or have a null key are dropped.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)).cast("int")
    )
    agg_df = salted_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items()),
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    )
    if having is not None:
        agg_df = agg_df.filter(having)
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    return salted_df.join(
        agg_df.withColumn("_salt", F.explode(used_salts)), [*keys, "_salt"]
    ).drop("_salt", "_salts")


def binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 label per ``doc_id`` to avoid join fan-out. Other values are ignored, and 1 takes precedence."""
    label = F.col(label_col).cast("int")
    return (
        labels_df.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias(label_col))
    )


def row_identity() -> Column:
    """Build a composite key of id and text hash that distinguishes documents even with null or duplicate ids.

    The key sorts by id with nulls last, so a group's minimum identity is the row to keep.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter documents by the keep/drop decisions in ``decisions_df`` (``identity``, ``kept``), preserving all columns.

    Repeated rows are deduplicated. Only dropped or repeated keys are joined, so text is not shuffled if these are few.
    """
    dropped_or_repeated_df = materialize(
        decisions_df.groupBy("identity")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
        .filter(~F.col("kept") | (F.col("repeats") > 1))
    )
    n_keys, n_repeated = dropped_or_repeated_df.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    keyed_df = docs.select(
        row_identity().alias("identity"), F.struct("*").alias("document")
    )
    kept_df = keyed_df.join(
        broadcast_if_small(dropped_or_repeated_df.select("identity"), n_keys),
        "identity",
        "left_anti",
    )
    if n_repeated:
        repeated_df = broadcast_if_small(
            dropped_or_repeated_df.filter("kept").select("identity"), n_repeated
        )
        kept_df = kept_df.unionByName(
            keyed_df.join(repeated_df, "identity", "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return kept_df.select("document.*")
