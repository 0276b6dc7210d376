"""Lemmatization using a lexicon table of ``form, lemma`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    struct,
    when,
)

# Maps English plural suffixes to their singular suffixes.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def lemma_sort_key(lemma: Column) -> Column:
    """Build a sort key that orders lemmas shortest first, then by code point, with nulls last."""
    return struct(lemma.isNull(), length(lemma), lemma)


def _select_preferred_lemmas(lexicon: DataFrame) -> DataFrame:
    return lexicon.groupBy("form").agg(
        min_by("lemma", lemma_sort_key(col("lemma"))).alias("lemma")
    )


def build_lemma_table(lexicon: DataFrame) -> DataFrame:
    """Return one ``form, lemma`` row for each form that differs from its preferred lemma."""
    return _select_preferred_lemmas(lexicon).where(col("form") != col("lemma"))


def with_plurals(lexicon: DataFrame) -> DataFrame:
    """Add the regular plurals of a lexicon's forms, each mapped to the lemmas of its singular.

    This is equivalent to applying every suffix rule to every corpus token, but much cheaper.
    """
    form = col("form")
    plurals = [
        when(
            form.endswith(singular),
            concat(left(form, length(form) - len(singular)), lit(plural)),
        )
        for plural, singular in PLURAL_ENDINGS.items()
    ]
    return lexicon.withColumn("form", explode(array_compact(array(form, *plurals))))


def lemmatize_by_suffix(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``lemma`` and ``known`` to a table with one row per ``token``.

    Plurals missing from the lexicon are resolved by suffix rules. An unmatched token is its own
    lemma.
    """
    lemmas = _select_preferred_lemmas(with_plurals(lexicon)).withColumnRenamed(
        "form", "token"
    )
    return tokens.join(lemmas, "token", "left").withColumns(
        {"lemma": coalesce("lemma", "token"), "known": isnotnull("lemma")}
    )


def build_lexicon_from_vocabulary(words: DataFrame) -> DataFrame:
    """Build a lexicon of the plural-singular pairs found in one column of distinct words.

    Each plural ``form`` gets its shortest singular as ``lemma``, with ties broken by code point.
    """
    forms = words.toDF("form")
    candidates = with_plurals(forms.withColumn("lemma", col("form")))
    return build_lemma_table(candidates.join(forms, "form", "left_semi"))
