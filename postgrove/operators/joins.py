"""Lookup joins with size-checked broadcasts and handling for skewed keys."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from postgrove.runtime import broadcast_limit, fits_broadcast, materialize

# A key is hot if it has more than 1 / HOT_KEYS of the rows, so fewer than HOT_KEYS keys can be hot.
HOT_KEYS = 200_000

# Maximum number of words to inline as a query literal, and the target number per hash bucket.
INLINE_WORDS = 200_000
WORDS_PER_SLOT = 4

# Number of consecutive rows whose distinct keys are looked up as one batch.
ROWS_PER_LOOKUP = 20_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the limit; otherwise leave it to a shuffle join."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, frequency: str | None = None
) -> DataFrame:
    """Left-join ``df`` to a lookup table of any size that has one row per ``key``.

    A small table is broadcast. For a large table, only the hot keys are broadcast; the remaining
    keys use a shuffle join, as none is frequent enough to overload a task.
    If the table has row counts for all frequent keys, pass that column's name as ``frequency`` to
    skip a counting pass.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return df.join(broadcast(table), key, "left")

    counts = table.select(key, frequency) if frequency else df.groupBy(key).count()
    counts = counts.toDF(key, "n")
    hot_keys = counts.where(
        col("n") > counts.agg(F.sum("n")).scalar() / HOT_KEYS
    ).select(key)
    hot_lookup = broadcast_if_small(materialize(hot_keys.join(table, key, "left")))
    cold_rows = df.join(hot_lookup, key, "left_anti")
    return df.join(hot_lookup, key).unionByName(cold_rows.join(table, key, "left"))


def lookup_elements(
    df: DataFrame, keys: Column, table: DataFrame, output: str
) -> DataFrame:
    """Look up every element of an array in a two-column table of keys and values.

    Adds ``output``, the values in the order of ``keys``, with nulls for unknown keys.
    The table stays on the executors. Each batch of rows receives only the distinct entries it
    needs, so even a key that occurs in every row can't overload a task.
    """
    indexed = materialize(
        df.withColumns({"_row": monotonically_increasing_id(), "_keys": keys})
    )
    batch_id = expr(f"_row div {ROWS_PER_LOOKUP}").alias("run")
    key_lists = indexed.where(size("_keys") > 0).select(batch_id, "_row", "_keys")
    batch_keys = indexed.select(batch_id, explode("_keys").alias("key")).distinct()
    entries = batch_keys.join(table.toDF("key", "value").hint("merge"), "key")
    schema = (
        StructType()
        .add("_row", "long")
        .add("values", ArrayType(table.schema[1].dataType))
    )
    batches = key_lists.groupBy("run").cogroup(entries.groupBy("run"))
    values = batches.applyInArrow(_group_values_by_row, schema).toDF("_row", output)
    return (
        indexed.join(values, "_row", "left")
        .withColumn(output, coalesce(output, array()))
        .drop("_row", "_keys")
    )


def _group_values_by_row(lists: pa.Table, entries: pa.Table) -> pa.Table:
    indices = pc.index_in(
        pc.list_flatten(lists["_keys"]), entries["key"].combine_chunks()
    )
    offsets = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(lists["_keys"]).to_numpy())]
    )
    values = pa.ListArray.from_arrays(
        offsets, entries["value"].take(indices).combine_chunks()
    )
    return pa.table({"_row": lists["_row"], "values": values})


class WordLookup:
    """Looks up the tokens of an array column in a two-column table of distinct words and values.

    A small table is inlined as a literal in the query plan, so token arrays are rewritten inside
    the JVM without a shuffle. A larger table is joined, with the same result.
    Pass ``n_words`` if it is known, to avoid collecting a table that is too large to inline.
    """

    def __init__(self, table: DataFrame, n_words: int | None = None) -> None:
        self._table = table.toDF("word", "value")
        exceeds_inline_limit = n_words is not None and n_words > INLINE_WORDS
        self._value_of = (
            None if exceeds_inline_limit else _build_inline_lookup(self._table)
        )

    def rewrite(
        self, df: DataFrame, column: str, func: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Replace each token in ``column`` with ``func(token, value)``.

        ``value`` is null for unknown tokens.
        """
        if self._value_of is not None:
            return df.withColumn(
                column,
                transform(column, lambda token: func(token, self._value_of(token))),
            )
        joined = lookup_elements(df, col(column), self._table, "_values")
        return joined.withColumn(column, zip_with(column, "_values", func)).drop(
            "_values"
        )


def _build_inline_lookup(table: DataFrame) -> Callable[[Column], Column] | None:
    """Build a column function that looks up a word, or return None if the table is too large.

    Spark map lookups are linear scans, so the words are hash-bucketed into many small maps.
    """
    entries = table.select(F.hash("word"), "word", "value").take(INLINE_WORDS + 1)
    buckets: list[dict] = [{} for _ in range(len(entries) // WORDS_PER_SLOT + 1)]
    for word_hash, word, value in entries:
        buckets[word_hash % len(buckets)][word] = value
    buckets_json = json.dumps(buckets)
    if len(entries) > INLINE_WORDS or len(buckets_json) > broadcast_limit(
        table.sparkSession
    ):
        return None

    value_type = table.schema["value"].dataType.simpleString()
    maps = from_json(lit(buckets_json), f"array<map<string,{value_type}>>")
    return lambda word: maps[pmod(F.hash(word), lit(len(buckets)))][word]
