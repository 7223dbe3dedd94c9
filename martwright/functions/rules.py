"""Helpers for combining boolean conditions. A null condition counts as not satisfied."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input gives false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input gives true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*col_names: str) -> Column:
    """Return true if no column is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in col_names)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def yes_no_flag(condition: Column) -> Column:
    """Convert a condition to the 'Y'/'N' flag format used in the marts. Never null."""
    return when(condition, "Y").otherwise("N")


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition."""
    return first_match(
        ((condition, label) for label, condition in conditions.items()), default
    )
