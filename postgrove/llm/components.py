"""Compute the connected components of an edge list using only DataFrame operations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from postgrove.operators.joins import broadcast_if_small
from postgrove.runtime import materialize
from postgrove.sources.folders import scratch_folder
from postgrove.sources.tables import write_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node.

    ``input_edges`` must have two columns of the same orderable type. Edges are undirected;
    duplicates, self-loops and edges with a null endpoint are ignored.

    Each iteration sets every node's parent to its smallest neighbour, performs one pointer-jumping
    step and relinks the remaining edges to the parents (Liu and Tarjan, 2019). The edge count never
    grows, and path lengths halve until each component is a star. Adjacency lists are never
    collected: minima are pre-aggregated and joined back from a stored table, so partitions skewed
    by high-degree nodes can be split.
    """
    spark = input_edges.sparkSession
    edges = materialize(_canonicalize_edges(input_edges.toDF("one", "other")))
    with scratch_folder(spark, "components") as scratch_path:
        for iteration in count():
            # Unlike a checkpoint, writing a table resets size estimates that compound across joins.
            nodes = write_table(
                _find_min_neighbours(edges), f"{scratch_path}/{iteration}"
            )
            if not nodes.where("is_unsettled").count():
                return materialize(
                    nodes.select("node", col("parent").alias("component"))
                )
            parents = nodes.where(col("parent") < col("node")).select("node", "parent")
            edges = materialize(
                _canonicalize_edges(
                    _relink_to_parents(edges, broadcast_if_small(parents))
                )
            )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    return edges.where(col("one") != col("other")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each node's ``parent``. At convergence, a node's edges all share one lower endpoint."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    is_unconverged = (F.min("low") < F.max("low")).alias("is_unsettled")
    return endpoints.groupBy("node").agg(F.min("low").alias("parent"), is_unconverged)


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    with_high_parent = edges.join(parents.toDF("high", "high_parent"), "high", "left")
    with_both_parents = with_high_parent.join(
        parents.toDF("low", "low_parent"), "low", "left"
    )
    is_parent_edge = col("low") == col("high_parent")
    return with_both_parents.select(
        when(is_parent_edge, col("high")).otherwise(col("high_parent")).alias("one"),
        coalesce("low_parent", "low").alias("other"),
    )
