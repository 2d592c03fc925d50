"""Fuzzy name matching by edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.session import get_shuffle_partitions


def fuzzy_match_names(
    queries: DataFrame, reference: DataFrame, name_col: str, id_col: str, max_edits: int
) -> DataFrame:
    """Match each distinct query name to the reference id with the smallest ``edit_distance``; the lowest id wins ties.

    Uses symmetric deletion: two names within k edits become equal after deleting at most k characters from each.
    Names are joined on these variants, and distance is computed only for the matches. The number of names sharing
    a variant depends on its length and the alphabet, not on table size. Unmatched names are dropped.
    """
    distinct_reference = reference.groupBy(F.col(name_col).alias("_listed")).agg(
        F.min(id_col).alias(id_col)
    )
    candidates = _with_deletion_variants(
        queries.select(name_col), name_col, max_edits
    ).join(
        _with_deletion_variants(distinct_reference, "_listed", max_edits), "_remainder"
    )
    distance = F.levenshtein(name_col, "_listed", max_edits)
    return (
        candidates.select(name_col, "_listed", id_col)
        .distinct()
        .select(name_col, distance.alias("edit_distance"), id_col)
        .filter(F.col("edit_distance") >= 0)
        .groupBy(name_col)
        .agg(F.min(F.struct("edit_distance", id_col)).alias("nearest"))
        .select(name_col, f"nearest.{id_col}", "nearest.edit_distance")
    )


def _with_deletion_variants(
    rows: DataFrame, name_col: str, max_deletions: int
) -> DataFrame:
    """Explode each name into hashes of its variants with up to ``max_deletions`` characters deleted."""
    variant = F.col("_rest")
    delete_pos = F.col("_cut")

    def char_at(position: Column) -> Column:
        return F.substring(variant, position, 1)

    # Spark cannot estimate that each name explodes into hundreds of rows, so repartition and prevent a broadcast join.
    rows = rows.repartition(get_shuffle_partitions(rows.sparkSession))
    rows = rows.withColumns({"_rest": F.col(name_col), "_cut": F.length(name_col) + 1})
    for _ in range(max_deletions):
        # Delete from right to left; position 0 is a no-op. Within a run of identical characters every
        # deletion gives the same variant, so only the rightmost eligible position is used.
        max_pos = F.greatest(F.col("_previous") - 1, F.lit(0))
        shortened = F.concat(
            F.left(variant, delete_pos - 1), F.substr(variant, delete_pos + 1)
        )
        rows = (
            rows.withColumn("_previous", delete_pos)
            .withColumn("_cut", F.explode(F.sequence(F.lit(0), max_pos)))
            .filter(
                (delete_pos == 0)
                | (delete_pos == max_pos)
                | (char_at(delete_pos) != char_at(delete_pos + 1))
            )
            .withColumn("_rest", shortened)
        )
    return (
        rows.withColumn("_remainder", F.xxhash64(variant))
        .drop("_rest", "_cut", "_previous")
        .hint("merge")
    )
