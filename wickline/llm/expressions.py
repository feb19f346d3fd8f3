"""Column expression helpers for operators that run entirely in the JVM."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zeroifnull,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even when used in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or mapping. ``lit`` creates one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array in O(log n) passes."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - offset)))

    return aggregate(sequence(lit(0), floor(log2(size(numbers)))), numbers, add_shifted)
