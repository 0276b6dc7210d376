"""Fixed-size sketches that merge across partitions, for when exact counts are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

# 2**14 HyperLogLog registers have a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch with m counters over N items has an error below this factor times N / m.
FREQUENT_ITEMS_ERROR_FACTOR = 3


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch."""
    return hll_sketch_agg(column, DISTINCT_SKETCH_BITS)


def sketch_estimate(sketch: Column) -> Column:
    """Return a sketch's estimated distinct count, or 0 if the sketch is null."""
    return coalesce(hll_sketch_estimate(sketch), lit(0))


def frequent_items(column: str, n: int, max_error: float) -> Column:
    """Aggregate a column into its ``n`` most frequent values, as ``array<struct<item, count>>``.

    Each count has an error of at most ``max_error`` times the total number of values.
    """
    n_counters = max(n, math.ceil(FREQUENT_ITEMS_ERROR_FACTOR / max_error))
    return call_function("approx_top_k", col(column), lit(n), lit(n_counters))
