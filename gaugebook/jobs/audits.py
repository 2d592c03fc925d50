"""Data-quality audits that persist the failing rows for investigation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.constraints import check_foreign_key, count_orphans
from gaugebook.operators.merge import union_all
from gaugebook.schema import Table
from gaugebook.sources.scratch import materialize

ORPHANS_VIEW = "foreign_key_orphans"


def audit_foreign_keys(
    children: Mapping[Table, DataFrame],
    parents: Mapping[str, DataFrame],
    orphan_dir: str,
) -> DataFrame:
    """Count orphan rows for every foreign key declared by the child tables, one row per ``child_column``.

    Orphan rows are written to ``orphan_dir`` as JSON strings with their ``child_column``, and registered as the
    temp view ``foreign_key_orphans``. Only foreign keys with violations need a second scan to extract them.
    """
    foreign_keys = {
        f"{table.name}.{column.name}": (child_df, parents[column.parent], column.name)
        for table, child_df in children.items()
        for column in table.columns
        if column.parent
    }
    counts = materialize(
        union_all(
            count_orphans(*foreign_key).select(F.lit(name).alias("child_column"), "*")
            for name, foreign_key in foreign_keys.items()
        )
    )
    violated_keys = {
        row.child_column for row in counts.filter(F.col("orphan_rows") > 0).collect()
    }
    orphans = union_all(
        check_foreign_key(*foreign_key)
        .filter(F.lit(name in violated_keys))
        .select(
            F.lit(name).alias("child_column"),
            F.to_json(F.struct("*")).alias("orphan_row"),
        )
        for name, foreign_key in foreign_keys.items()
    )
    orphans.write.parquet(orphan_dir)
    orphans.sparkSession.read.schema(orphans.schema).parquet(
        orphan_dir
    ).createOrReplaceTempView(ORPHANS_VIEW)
    return counts
