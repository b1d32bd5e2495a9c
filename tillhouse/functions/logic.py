"""Null-safe boolean helpers that treat a null condition as false."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def any_true(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true; never null."""
    return holds(reduce(operator.or_, conditions))


def all_true(conditions: Iterable[Column]) -> Column:
    """Return whether every condition is true; never null."""
    return holds(reduce(operator.and_, conditions))


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
