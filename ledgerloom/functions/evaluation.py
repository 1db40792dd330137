"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is used.

    Aggregating an empty array passes the initial value to the finish function without copying it.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project expensive columns through a generator so that each is computed once per row.

    Predicate pushdown inlines a plain column's expression into every filter that uses it, but
    Spark can't push such a filter below a generator.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
