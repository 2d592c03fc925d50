"""Skew-resistant exact deduplication.

Duplicates are aggregated in three stages. Each compares full content, so the digest is only used for partitioning:

1. within each batch of a partition, before any shuffle;
2. across the batch representatives that share a digest and a salt;
3. across the per-salt representatives.

Every row keeps a reference to its representative. Results propagate back through the same three stages, so no task
ever sees more of a group than one batch, one salt's batch representatives, or one row per salt.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.llm.joins import IDENTITY_TYPE, filter_kept_documents, row_identity
from gaugebook.llm.texts import WHITESPACE_PATTERN, sanitize_text
from gaugebook.operators.merge import broadcast_if_small
from gaugebook.sources.scratch import materialize, materialized

NUM_SALTS = 256

_COMBINED_TYPE = f"""identity {IDENTITY_TYPE}, digest string, batch_winner bigint, keeper {IDENTITY_TYPE},
    group_size bigint, won boolean, content string"""


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. The pattern skips runs that are already one space."""
    return F.regexp_replace(
        sanitize_text(text),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))",
        " ",
    )


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = NUM_SALTS
) -> DataFrame:
    """Group documents whose texts are identical after `collapse_whitespace`, marking the smallest id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the text's ``digest`` and the row's ``identity``.
    Null and empty texts form one group. Null ids sort last. Rows with the same id and text all count toward the group
    size and get the same result. Collisions in ``digest`` affect performance, but not correctness.
    """
    hashed_df = docs.select(
        row_identity().alias("identity"), collapse_whitespace("text").alias("content")
    ).withColumns(
        {
            "digest": digest(F.col("content")).cast("string"),
            "row": F.monotonically_increasing_id(),
        }
    )
    with materialized(
        hashed_df.mapInArrow(_combine_batches, _COMBINED_TYPE)
    ) as combined_df:
        representatives_df = combined_df.filter("won").withColumn(
            "salt", F.pmod(F.xxhash64("batch_winner"), F.lit(salts))
        )
        resolved_df = _combine_winners(
            _find_cross_batch_duplicates(representatives_df.drop("identity", "won"))
        )
        kept_identity = F.coalesce("final_keeper", "keeper")
        return materialize(
            combined_df.join(resolved_df, "batch_winner", "left").select(
                "identity.doc_id",
                kept_identity["doc_id"].alias("keep_id"),
                F.coalesce("final_size", "group_size").alias("group_size"),
                (F.col("identity") == kept_identity).alias("kept"),
                "digest",
                "identity",
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group from `find_exact_duplicates`, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each row to the smallest identity in its batch with the same content. Only that row retains the content."""
    for batch in batches:
        group_ids = batch["content"].dictionary_encode().indices.to_numpy()
        sort_keys = [(field.name, "ascending") for field in batch["identity"].type]
        sorted_indices = (
            pc.sort_indices(batch["identity"], sort_keys).to_numpy().astype(np.int64)
        )
        _, first_positions, group_sizes = np.unique(
            group_ids[sorted_indices], return_index=True, return_counts=True
        )
        representative_indices = sorted_indices[first_positions]
        is_representative = representative_indices[group_ids] == np.arange(
            len(group_ids)
        )
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "digest": batch["digest"],
                "batch_winner": batch["row"].take(representative_indices[group_ids]),
                "keeper": batch["identity"].take(representative_indices[group_ids]),
                "group_size": group_sizes[group_ids],
                "won": is_representative,
                "content": pc.if_else(is_representative, batch["content"], None),
            }
        )


def _find_cross_batch_duplicates(representatives_df: DataFrame) -> DataFrame:
    """Return batch representatives with a non-unique digest. The rest are already final and need no shuffle."""
    duplicate_keys_df = materialize(
        representatives_df.groupBy("digest", "salt")
        .count()
        .withColumn("rivals", F.sum("count").over(Window.partitionBy("digest")))
        .filter(F.col("rivals") > 1)
        .select("digest", "salt")
    )
    return representatives_df.join(
        broadcast_if_small(duplicate_keys_df, duplicate_keys_df.count()),
        ["digest", "salt"],
        "left_semi",
    )


def _combine_winners(representatives_df: DataFrame) -> DataFrame:
    """Compute the group-wide ``final_keeper`` and ``final_size`` for each batch representative."""
    salt_window = Window.partitionBy("digest", "salt", "content")
    content_window = Window.partitionBy("digest", "content")
    salted_df = representatives_df.withColumns(
        {
            "salt_winner": F.min("batch_winner").over(salt_window),
            "keeper": F.min("keeper").over(salt_window),
            "group_size": F.sum("group_size").over(salt_window),
        }
    )
    final_df = salted_df.filter(F.col("batch_winner") == F.col("salt_winner")).select(
        "salt_winner",
        F.min("keeper").over(content_window).alias("final_keeper"),
        F.sum("group_size").over(content_window).alias("final_size"),
    )
    return (
        salted_df.select("batch_winner", "salt_winner")
        .join(final_df, "salt_winner")
        .drop("salt_winner")
    )
