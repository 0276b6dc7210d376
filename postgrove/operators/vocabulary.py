"""Term statistics and collision-free vectors for tables with a ``tokens`` column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    stack,
    when,
)

from postgrove import defaults
from postgrove.functions import vectors
from postgrove.functions.arrays import evaluate_once, value_counts
from postgrove.functions.sketches import distinct_sketch, sketch_estimate
from postgrove.operators.joins import WordLookup, lookup_join
from postgrove.operators.ranking import SortedGroups, top_n
from postgrove.operators.tfidf import idf_weight, with_bucket
from postgrove.runtime import materialize


def compute_term_frequencies(docs: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``term`` with its in-document count ``tf``."""
    term_freqs = inline(value_counts(col("tokens"))).alias("term", "tf")
    return docs.select("*", term_freqs).drop("tokens")


def term_counts(docs: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``term`` across all documents."""
    terms = docs.select(explode("tokens").alias("term"))
    return terms.groupBy("term").agg(count("*").alias("n"))


def compute_term_statistics(docs: DataFrame) -> DataFrame:
    """Compute the total count ``n``, document frequency ``df`` and ``n_led`` for each ``term``.

    ``n_led`` counts the documents that start with the term. It sums to the number of non-empty
    documents, which avoids a second scan.
    """
    # Emit each row's tokens and then its distinct tokens, so one aggregation computes both counts.
    exploded = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "position", "term"
    )
    is_occurrence = col("position") < col("length")
    return (
        docs.withColumn("length", F.size("tokens"))
        .select("length", exploded)
        .groupBy("term")
        .agg(
            count_if(is_occurrence).alias("n"),
            count_if(~is_occurrence).alias("df"),
            count_if(col("position") == 0).alias("n_led"),
        )
    )


def compute_vocabulary_size(
    docs: DataFrame, min_doc_freq: int = defaults.MIN_DOC_FREQ
) -> DataFrame:
    """Return one row counting posts, tokens, distinct terms and terms meeting ``min_doc_freq``."""
    totals = compute_term_statistics(docs).agg(
        F.sum("n_led").alias("n_posts"),
        F.sum("n").alias("n_tokens"),
        count("*").alias("n_terms"),
        count_if(col("df") >= min_doc_freq).alias("n_common_terms"),
    )
    return totals.fillna(0)


def estimate_vocabulary_size(docs: DataFrame) -> DataFrame:
    """Return one row of post, token and approximate distinct term counts. No terms are shuffled."""
    return docs.select(posexplode("tokens").alias("position", "term")).agg(
        count_if(col("position") == 0).alias("n_posts"),
        count("*").alias("n_tokens"),
        sketch_estimate(distinct_sketch("term")).alias("approx_terms"),
    )


def compute_term_idf(
    docs: DataFrame, min_doc_freq: int = defaults.MIN_DOC_FREQ
) -> DataFrame:
    """Return each ``term`` with its total count ``n``, document frequency ``df`` and ``idf``."""
    term_stats = materialize(compute_term_statistics(docs))
    n_docs = term_stats.agg(F.sum("n_led")).scalar()
    idf = idf_weight(n_docs, col("df"), min_doc_freq)
    return term_stats.select("term", "n", "df", idf.alias("idf"))


def compute_term_weights(
    docs: DataFrame, min_doc_freq: int = defaults.MIN_DOC_FREQ
) -> DataFrame:
    """Return ``compute_term_frequencies`` rows with a TF-IDF ``weight`` free of hash collisions."""
    # Rare terms make up most of the vocabulary and have zero weight, so omit them from the lookup.
    common_terms = (
        docs.select(explode(array_distinct("tokens")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("df"))
        .where(col("df") >= min_doc_freq)
    )
    weight = col("tf") * idf_weight(docs.count(), col("df"), min_doc_freq)
    joined = lookup_join(
        compute_term_frequencies(docs), common_terms, "term", frequency="df"
    )
    return joined.withColumn("weight", weight).drop("df")


def bucket_collisions(terms: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Count hash collisions among the distinct ``term`` values for each named vector size."""
    terms = terms.select("term")
    stack_args = []
    for setting, size in sizes.items():
        bucket_col = f"_bucket_{len(stack_args)}"
        terms = with_bucket(terms, size, bucket_col)
        stack_args += [lit(setting), lit(size), col(bucket_col)]
    n_terms = col("count")
    return (
        terms.select(
            stack(lit(len(sizes)), *stack_args).alias(
                "setting", "num_features", "bucket"
            )
        )
        .groupBy("setting", "num_features", "bucket")
        .count()
        .groupBy("setting", "num_features")
        .agg(
            count("*").alias("n_buckets"),
            F.sum(when(n_terms > 1, n_terms).otherwise(0)).alias("n_colliding"),
            F.max(n_terms).alias("max_terms"),
        )
    )


class Vocabulary:
    """A corpus's top ``size`` terms (all if ``None``), indexed from 0 by descending frequency."""

    def __init__(
        self, corpus: DataFrame, size: int | None = defaults.NUM_FEATURES
    ) -> None:
        counts = term_counts(corpus)
        order_by = [desc("n"), "term"]
        if size is None:
            ranked = SortedGroups(counts, [], order_by).ranked()
        else:
            ranked = top_n(counts, [], order_by, size)
        term_index = (col("rank") - 1).cast("int").alias("term_index")
        self.terms = materialize(ranked.select("term", term_index))
        self.size = self.terms.count()
        self._indices = WordLookup(self.terms, self.size)

    def count_vectors(self, docs: DataFrame, output_col: str = "features") -> DataFrame:
        """Set ``output_col`` to each row's term count vector, ignoring out-of-vocabulary tokens."""
        lookup_input = docs.withColumn("_counts", col("tokens"))
        vector = vectors.vector(lit(self.size), col("_counts.value"), col("_counts.n"))
        return (
            self._indices.rewrite(lookup_input, "_counts", lambda token, index: index)
            .withColumn(
                "_counts", evaluate_once(value_counts(array_compact("_counts")))
            )
            .withColumn(output_col, vector)
            .drop("_counts")
        )
