"""Per-row array expressions that avoid a shuffle or repeated evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so downstream steps reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression, evaluating it
    twice. A generator blocks that predicate pushdown, and this one yields exactly one row.
    """
    return explode(array(expr))


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), body)[0]


def _run_lengths(sorted_values: Column) -> Column:
    def encode_run(end: Column, previous_end: Column) -> Column:
        length = end - coalesce(previous_end, lit(-1))
        return struct(sorted_values[end].alias("value"), length.alias("n"))

    run_ends = array_compact(
        transform(
            sorted_values,
            lambda v, i: when(~v.eqNullSafe(get(sorted_values, i + 1)), i),
        )
    )
    return bind(
        run_ends,
        lambda ends: transform(ends, lambda end, i: encode_run(end, get(ends, i - 1))),
    )


def value_counts(values: Column) -> Column:
    """Count an array's distinct values, as ``array<struct<value, n>>`` in ascending value order."""

    def count_sorted(sorted_values: Column) -> Column:
        # Fast path: most short posts have no duplicate words and can skip run-length encoding.
        size = F.size(sorted_values)
        unit_counts = arrays_zip(
            sorted_values.alias("value"), array_repeat(lit(1), size).alias("n")
        )
        all_distinct = F.size(array_distinct(sorted_values)) == size
        return when(all_distinct, unit_counts).otherwise(_run_lengths(sorted_values))

    return bind(sort_array(values), count_sorted)
