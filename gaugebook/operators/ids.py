"""Generate consecutive surrogate IDs without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.session import get_shuffle_partitions

BUCKETS_PER_TASK = 4


def assign_surrogate_ids(
    rows: DataFrame, id_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs from ``after + 1`` in no particular order, and return the rows and the last ID.

    Rows are hashed into buckets, and each bucket is offset by the total size of the preceding buckets. IDs
    depend only on the data, so task retries are deterministic. The input is scanned twice. If many rows may
    be identical, include a distinguishing column, or they will all hash to the same bucket.
    """
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    bucketed = rows.withColumn(
        "_bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets)).cast("int")
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    *offsets, last_id = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets)), initial=after
    )
    # Pass the offsets as one string literal to avoid a JVM call per bucket when building the plan.
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        F.col("_bucket")
    ]
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*rows.columns)
    )
    return bucketed.withColumn(id_col, offset + row_number).drop("_bucket"), last_id
