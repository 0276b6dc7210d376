"""Cluster centres computed from the ``features`` and ``prediction`` columns of clustered rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from postgrove.clustering.centres import (
    TIE_TOLERANCE,
    Centres,
    validate_model_size,
    with_assignment,
    zero_below,
)
from postgrove.functions import vectors
from postgrove.functions.sparse import SparseRows, batch_udf
from postgrove.runtime import broadcast_limit, materialize

MAX_CLUSTERS = 1_000_000

# Limits the size of the rows-by-centres matrix in each task.
MAX_CENTRES_PER_PASS = 1024


def _compute_bucket_stats(predictions: DataFrame) -> DataFrame:
    """Compute ``mean_weight``, ``wss`` and cluster size ``n_posts`` per cluster and bucket."""
    entries = posexplode_outer(arrays_zip("features.indices", "features.weights"))
    weight = col("entry.weights")
    n_stored = col("n_stored")
    total = col("total")
    n_posts = col("n_posts")
    # Sum of squares within the stored weights plus that between them and the implicit zeros. Unlike
    # subtracting two large sums of squares, this is exactly 0 for any number of identical rows.
    wss = n_stored * col("variance") + total * total * (
        try_divide(lit(1), n_stored) - 1 / n_posts
    )
    return (
        predictions.select(
            "prediction", "features.dim", entries.alias("position", "entry")
        )
        .groupBy("prediction", "dim", col("entry.indices").alias("bucket"))
        .agg(
            count(weight).alias("n_stored"),
            F.sum(weight).alias("total"),
            var_pop(weight).alias("variance"),
            count_if(coalesce("position", lit(0)) == 0).alias("n_first"),
        )
        .withColumn("n_posts", F.sum("n_first").over(Window.partitionBy("prediction")))
        .withColumns({"mean_weight": total / n_posts, "wss": coalesce(wss, lit(0.0))})
    )


def compute_centre_entries(predictions: DataFrame) -> DataFrame:
    """Return one ``prediction, bucket, mean_weight`` row per non-zero centre entry."""
    stats = _compute_bucket_stats(predictions)
    return stats.where(col("mean_weight") != 0).select(
        "prediction", "bucket", "mean_weight"
    )


def compute_centres(predictions: DataFrame) -> DataFrame:
    """Return one row per cluster with ``n_posts``, ``wss`` and the mean vector as ``features``."""
    entry = when(col("mean_weight") != 0, struct("bucket", "mean_weight"))
    entries = sort_array(collect_list(entry))
    mean = vectors.vector(F.max("dim"), entries["bucket"], entries["mean_weight"])
    return (
        _compute_bucket_stats(predictions)
        .groupBy("prediction")
        .agg(
            F.max("n_posts").alias("n_posts"),
            F.sum("wss").alias("wss"),
            mean.alias("features"),
        )
    )


def _pick_nearest(best: Column, candidate: Column, distance_field: str) -> Column:
    """Return the nearer of two results; ties go to ``best``, which has the lower cluster id."""
    is_nearer = best[distance_field].isNull() | (
        candidate[distance_field] < best[distance_field] - TIE_TOLERANCE
    )
    return when(is_nearer, candidate).otherwise(best)


def _centre_products(rows: SparseRows, model: dict) -> dict:
    return {"sq_norm": rows.sq_norms, "products": list(rows.times(model["matrix"]))}


class CentreTable:
    """Computes distances from rows to cluster centres without shuffling the rows.

    The number of clusters depends on the data, so the centres are broadcast in groups that fit
    the broadcast limit, with one pass over the rows per group. Usually there is one group.
    """

    def __init__(self, predictions: DataFrame) -> None:
        self.table = materialize(compute_centres(predictions))
        clusters = self.table.select("prediction", "features.dim").take(
            MAX_CLUSTERS + 1
        )
        if len(clusters) > MAX_CLUSTERS:
            raise ValueError(
                f"more than {MAX_CLUSTERS} clusters: is prediction the right column?"
            )
        self._ids = sorted(cluster.prediction for cluster in clusters)
        self._dim = max((cluster.dim for cluster in clusters), default=1)
        max_broadcast_centres = broadcast_limit(predictions.sparkSession) // (
            8 * self._dim
        )
        self._group_size = min(max(max_broadcast_centres, 1), MAX_CENTRES_PER_PASS)

    def load(self) -> Centres:
        """Collect all centres to the driver to initialize another fit."""
        if not self._ids:
            raise ValueError("the clustering has no rows to take centres from")
        validate_model_size(self._dim, len(self._ids))
        return Centres.from_arrow(self.table.toArrow(), self._dim)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's nearest centre as ``prediction``, and its ``sq_distance``."""
        scored = self._measure(
            rows,
            lambda centres: centres.predict("features"),
            lambda best, candidate: _pick_nearest(best, candidate, "sq_distance"),
        )
        return with_assignment(scored, col("_found")).drop("_found")

    def own_distances(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``sq_distance`` to the centre of its assigned cluster (``prediction``)."""
        scored = self._measure(
            rows,
            lambda centres: centres.own_centre("features", "prediction")["sq_distance"],
            coalesce,
        )
        return scored.withColumn("sq_distance", zero_below(col("_found"))).drop(
            "_found"
        )

    def separations(self, rows: DataFrame) -> DataFrame:
        """Add ``within``, ``between`` and ``neighbour``, as defined by ``Centres.separation``."""
        scored = self._measure(
            rows,
            lambda centres: centres.separation("features", "prediction"),
            lambda best, candidate: _pick_nearest(best, candidate, "between").withField(
                "within", coalesce(best["within"], candidate["within"])
            ),
        )
        return scored.select(*rows.columns, "_found.*")

    def pair_distances(self) -> DataFrame:
        """Return the pairwise ``sq_distance`` and ``cosine`` similarity between cluster centres."""

        def compute_pair_products(centres: Centres) -> DataFrame:
            model = centres.arrays()
            dot_products_udf = batch_udf(
                _centre_products,
                model,
                centres.dim,
                "sq_norm:double, products:array<double>",
            )
            pair_entries = arrays_zip(
                lit(model["ids"]), lit(model["sq_norms"]), "found.products"
            )
            return self.table.withColumn("found", dot_products_udf("features")).select(
                col("prediction").alias("cluster_a"),
                col("found.sq_norm").alias("sq_norm_a"),
                inline(pair_entries).alias("cluster_b", "sq_norm_b", "product"),
            )

        sq_norm_a = col("sq_norm_a")
        sq_norm_b = col("sq_norm_b")
        product = col("product")
        pairs = reduce(
            DataFrame.unionByName, map(compute_pair_products, self._groups())
        )
        return pairs.where(col("cluster_a") < col("cluster_b")).select(
            "cluster_a",
            "cluster_b",
            zero_below(greatest(sq_norm_a + sq_norm_b - 2 * product, lit(0.0))).alias(
                "sq_distance"
            ),
            try_divide(product, sqrt(sq_norm_a * sq_norm_b)).alias("cosine"),
        )

    def _measure(
        self,
        rows: DataFrame,
        score_fn: Callable[[Centres], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Apply ``score_fn`` per group of centres and reduce with ``merge_fn`` into ``_found``."""
        if not self._ids:
            rows = rows.limit(0)
        groups = self._groups()
        rows = rows.withColumn("_found", score_fn(next(groups)))
        for centres in groups:
            # Materialize between passes so executors hold only one group in memory at a time.
            merged = merge_fn(col("_found"), score_fn(centres))
            rows = materialize(rows).withColumn("_found", merged)
        return rows

    def _groups(self) -> Iterator[Centres]:
        yield self._first_group
        for start in range(self._group_size, len(self._ids), self._group_size):
            yield self._load_group(start)

    @cached_property
    def _first_group(self) -> Centres:
        return self._load_group(0)

    def _load_group(self, start: int) -> Centres:
        ids = self._ids[start : start + self._group_size]
        in_group = col("prediction").between(min(ids, default=0), max(ids, default=0))
        return Centres.from_arrow(self.table.where(in_group).toArrow(), self._dim)
