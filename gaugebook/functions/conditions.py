"""Helpers for combining conditions, such as the ordered rules of a data-quality check."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the code of the first matching rule, so that each row gets a single code."""
    (code, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, code)
    for code, condition in remaining_rules:
        case_expr = case_expr.when(condition, code)
    return case_expr.otherwise(otherwise)
