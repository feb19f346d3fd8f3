"""Helpers for evaluating expensive expressions and rule sets."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, explode, get, lit, transform, when


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters use it.

    Predicate pushdown inlines projected expressions into filters, which would reparse a payload
    for every predicate. Spark does not push down filters on a generator's output, so ``explode``
    acts as a barrier. Use at most once per ``select``.
    """
    return explode(array(expr))


def evaluate_without_codegen(
    function: Callable[[Column], Column], value: Column
) -> Column:
    """Evaluate ``function(value)`` outside codegen, computing ``value`` only once.

    This is about twice as fast for regular expressions and casts from strings. Codegen would
    inline a copy per column into one huge method, which the JVM is slow to compile for every query.
    """
    return get(transform(array(value), function), 0)


def matching_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of all matching rules. A null condition does not match."""
    empty_array = array().cast("array<string>")
    return concat(
        *(
            when(condition, lit([name])).otherwise(empty_array)
            for name, condition in rules.items()
        )
    )
