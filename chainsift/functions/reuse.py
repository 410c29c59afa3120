"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr`, bound as a lambda variable so it is evaluated once however often it is referenced."""
    return transform(array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator, which must be selected as a top-level column.

    The optimizer inlines an ordinary column's expression into every filter that references it. Predicates are not
    pushed down through generators, so the expression is evaluated once per row however many filters use it.
    """
    return explode(array(expr))
