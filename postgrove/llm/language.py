"""Language identification by logistic regression on the TF-IDF of character n-grams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from postgrove.llm.frames import with_computed_columns
from postgrove.llm.text_classifier import (
    Features,
    Ftrl,
    TextClassifier,
    fit_text_classifier,
)
from postgrove.llm.training_sample import SampleLimits
from postgrove.runtime import broadcast_model

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5
# Digits are language-neutral, and their rare n-grams would outweigh the words of a short text.
CHARACTER_NGRAMS = Features(orders=range(1, 4), digits=False)


def fit_language_model(
    labelled_df: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    limits: SampleLimits = SampleLimits(),
    features: Features = CHARACTER_NGRAMS,
    ftrl: Ftrl = Ftrl(),
) -> TextClassifier:
    """Train a classifier on the languages in ``label_column``, ignoring rows with a null label.

    Document frequencies use all labelled rows. Weights are trained by FTRL with elastic-net
    regularization on a sample capped by ``limits``, with 20% held out for temperature scaling.
    """
    return fit_text_classifier(
        labelled_df, label_column, text_column, features, limits, ftrl
    )


def identify_language(
    docs: DataFrame,
    model: TextClassifier,
    min_confidence: float = MIN_CONFIDENCE,
    text_column: str = "text",
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, ``lang_score`` and ``lang_accepted``.

    Text that is null or has no letters gets ``und`` with score 0. ``lang_accepted`` is false for
    these rows and for scores below ``min_confidence``. Ties go to the language that sorts first.
    A model with no classes predicts ``und`` for every text, but accepts any text with letters
    because it has no basis for rejecting it.

    Rows are classified by their text alone, without a shuffle, so duplicates get the same result
    and nulls in other columns have no effect. Existing columns with the output names are replaced.
    Empty input gives an empty result.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batch(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        classifier = model_broadcast.value
        labels = np.array([UNDETERMINED, *classifier.classes], object)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        posteriors = np.zeros((len(texts), len(labels)))
        posteriors[has_letter, 1:] = classifier.posteriors(
            classifier.features.counts(texts)
        )[has_letter]
        scores = posteriors.max(axis=1)
        accepted = has_letter & ((scores >= min_confidence) | (len(labels) == 1))
        return labels[posteriors.argmax(axis=1)], scores, accepted

    schema = "lang_pred string, lang_score double, lang_accepted boolean"
    return with_computed_columns(docs, text_column, predict_batch, schema)
