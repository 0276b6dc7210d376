"""Ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from postgrove.runtime import materialize

Order = Sequence[Column | str]


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    Spark applies the limit within each input partition before the shuffle, so at most ``n`` rows
    per group and partition are shuffled, regardless of group size.
    """
    if not group_cols:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


class SortedGroups:
    """Rows sorted once by ``group_cols`` and then by ``order_by``, which must break all ties.

    A window function would send each group to a single task. This class uses balanced range
    partitions instead, so a group may span several partitions.
    """

    def __init__(
        self, df: DataFrame, group_cols: Sequence[str], order_by: Order
    ) -> None:
        self._groups = group_cols
        self._columns = df.columns
        self._keys = [*group_cols, *order_by]
        id_cols = {
            "_range": spark_partition_id(),
            "_place": monotonically_increasing_id(),
        }
        sorted_df = df.repartitionByRange(*self._keys).sortWithinPartitions(*self._keys)
        self._placed = materialize(sorted_df.withColumns(id_cols))

    def rows(self) -> DataFrame:
        """Return the rows sorted both within and across partitions."""
        return self._placed.select(*self._columns).sortWithinPartitions(*self._keys)

    def ranked(self) -> DataFrame:
        """Return each row with its 1-based ``rank`` within its group.

        This is its partition-local rank plus its group's row count in all earlier partitions.
        """
        join_keys = ["_range", *self._groups]
        stats = self._placed.groupBy(*join_keys).agg(
            count("*").alias("_rows"), F.min("_place").alias("_first")
        )
        running_total = F.sum("_rows").over(
            Window.partitionBy(*self._groups).orderBy("_range")
        )
        offset = running_total - col("_rows") - col("_first") + 1
        return self._placed.join(
            stats.select(*join_keys, offset.alias("_shift")), join_keys
        ).select(*self._columns, (col("_place") + col("_shift")).alias("rank"))
