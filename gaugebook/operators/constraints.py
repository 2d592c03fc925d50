"""Data integrity checks. Each check returns its violations, so valid data produces no rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gaugebook.functions.conditions import any_of, first_match
from gaugebook.functions.numbers import NUMBER_PATTERN
from gaugebook.functions.times import resolve_run_time, time_literal
from gaugebook.operators.merge import union_all
from gaugebook.schema import ColumnSpec, Table


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's declared constraints."""


def conform_schema(
    rows: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Reorder and cast columns to the table's schema, matching by name and dropping extra columns.

    Defaults apply to missing columns, never to explicit nulls. Raises `ConstraintViolation` if a required
    column is missing and has no default.
    """

    def resolve_column(column: ColumnSpec) -> Column:
        if column.name in rows.columns:
            return F.col(column.name)
        if column.stamped:
            return time_literal(resolve_run_time(now))
        if column.required and column.default is None:
            raise ConstraintViolation(
                f"{table.name}.{column.name} is required and has no default"
            )
        return F.lit(column.default)

    return rows.select(
        *(
            resolve_column(column).cast(column.type).alias(column.name)
            for column in table.columns
        )
    )


def is_too_long(value: Column, column: ColumnSpec) -> Column:
    """Check whether a string exceeds the column's maximum length in characters."""
    return F.length(value) > column.width


def is_too_large(value: Column, column: ColumnSpec) -> Column:
    """Check whether a number or well-formed numeric string overflows the column's decimal type."""
    decimal_type = DataType.fromDDL(column.type)
    text = value.cast("string")
    # Nearly every value is too short to overflow, so check the length first to skip parsing.
    may_overflow = F.octet_length(text) > decimal_type.precision - decimal_type.scale
    return (
        may_overflow
        & text.rlike(NUMBER_PATTERN)
        & value.try_cast(decimal_type).isNull()
    )


def is_outside_domain(value: Column, column: ColumnSpec) -> Column:
    """Check whether a value is outside the column's allowed values. Matching is exact; null is not a violation."""
    return ~value.isin(*column.allowed)


def row_rules(table: Table) -> dict[str, Column]:
    """Return the table's row-level constraints as violation rules for `first_match`."""
    rules = {}
    for column in table.columns:
        value = F.col(column.name)
        if column.required:
            rules[f"MISSING {column.name}"] = value.isNull()
        if column.width:
            rules[f"TOO_LONG {column.name}"] = is_too_long(value, column)
        if column.allowed:
            rules[f"NOT_ALLOWED {column.name}"] = is_outside_domain(value, column)
    return rules | {f"BREAKS {check}": ~F.expr(check) for check in table.checks}


def check_primary_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null (``NULL_KEY``) or are duplicated (``REPEATED_KEY``), with their ``row_count``."""
    problem = first_match(
        {
            "NULL_KEY": any_of(F.col(key).isNull() for key in keys),
            "REPEATED_KEY": F.col("row_count") > 1,
        }
    )
    counts = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts.select(*keys, problem.alias("problem"), "row_count").filter(
        F.col("problem").isNotNull()
    )


def check_unique(rows: DataFrame, value_col: str, key: str, *aggs: Column) -> DataFrame:
    """Return values shared by multiple keys, with the lowest and highest key and any extra aggregates."""
    min_col = f"lowest_{key}"
    max_col = f"highest_{key}"
    grouped = rows.dropna(subset=[value_col, key]).groupBy(value_col)
    return grouped.agg(
        *aggs, F.min(key).alias(min_col), F.max(key).alias(max_col)
    ).filter(f"{min_col} < {max_col}")


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows whose key is missing from the parent. Null keys are not treated as orphans."""
    return (
        child.filter(F.col(key).isNotNull())
        .join(parent, key, "left_anti")
        .select(*child.columns)
    )


def count_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row of totals for `check_foreign_key`, joining only distinct child keys to the parent's unique key."""
    key_counts = (
        child.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("uses"))
    )
    is_orphan = F.col("listed").isNull()
    return key_counts.join(
        parent.select(key, F.lit(True).alias("listed")), key, "left"
    ).agg(
        F.coalesce(F.sum("uses"), F.lit(0)).alias("checked_rows"),
        F.coalesce(F.sum(F.when(is_orphan, F.col("uses"))), F.lit(0)).alias(
            "orphan_rows"
        ),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def check_not_null(
    rows: DataFrame, id_col: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return the IDs of rows with nulls in required columns, listing those columns in ``missing_columns``."""
    missing = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in required_cols)
    )
    invalid_rows = rows.filter(any_of(F.col(name).isNull() for name in required_cols))
    return invalid_rows.select(id_col, missing.alias("missing_columns"))


def check_domain(
    rows: DataFrame, id_col: str, columns: Iterable[ColumnSpec]
) -> DataFrame:
    """Return each value outside its column's allowed values, as ``column_name`` and ``bad_value``."""
    checks = [
        (c.name, "NOT_ALLOWED", is_outside_domain(F.col(c.name), c))
        for c in columns
        if c.allowed
    ]
    return _find_invalid_values(rows, id_col, checks).drop("problem")


def check_width(
    rows: DataFrame, id_col: str, columns: Sequence[ColumnSpec]
) -> DataFrame:
    """Return each value that is ``TOO_LONG`` or ``TOO_LARGE``, as ``column_name``, ``problem`` and ``bad_value``."""
    checks = [
        (c.name, "TOO_LONG", is_too_long(F.col(c.name), c)) for c in columns if c.width
    ]
    checks += [
        (c.name, "TOO_LARGE", is_too_large(F.col(c.name), c))
        for c in columns
        if c.type.startswith("decimal")
    ]
    return _find_invalid_values(rows, id_col, checks)


def _find_invalid_values(
    rows: DataFrame, id_col: str, checks: Sequence[tuple[str, str, Column]]
) -> DataFrame:
    """Return one row per input row and failed check, in a single scan. Each check is (column, problem, condition)."""
    violations = (
        F.when(
            is_invalid,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(problem).alias("problem"),
                F.col(name).cast("string").alias("bad_value"),
            ),
        )
        for name, problem, is_invalid in checks
    )
    invalid_rows = rows.filter(any_of(is_invalid for _, _, is_invalid in checks))
    return invalid_rows.select(id_col, F.inline(F.array_compact(F.array(*violations))))


def raise_on_violations(checks: Mapping[str, DataFrame]) -> None:
    """Run named checks in one job, and raise `ConstraintViolation` if any of them returns a row."""
    all_violations = union_all(
        violations.select(F.lit(name).alias("check"))
        for name, violations in checks.items()
    )
    failed_checks = sorted(all_violations.groupBy("check").count().collect())
    if failed_checks:
        raise ConstraintViolation(
            "; ".join(f"{name}: {count} found" for name, count in failed_checks)
        )
