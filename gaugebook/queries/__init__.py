"""Predefined queries and job runs over a dataset (a directory of Parquet tables).

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a scratch copy
under ``spark.checkpoint.dir`` and leave the dataset unchanged. Queries that can be expressed in SQL are
paired with a DuckDB reference query, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugebook.queries import (
    downtime,
    loads,
    maintenance,
    models,
    production,
    quality,
    reports,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, ordered by module."""
    return {
        name: function
        for module in (
            loads,
            maintenance,
            reports,
            quality,
            production,
            downtime,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
