"""Held-out accuracy and edge-case tests for toxicity scoring and language identification."""

import random

import numpy as np
import pytest

from postgrove.llm import queries
from postgrove.llm.language import fit_language_model, identify_language
from postgrove.llm.text_classifier import Ftrl, fit_temperature, softmax
from postgrove.llm.toxicity import fit_toxicity, score_toxicity
from postgrove.llm.training_sample import SampleLimits, draw_training_sample
from tests.llm.prose import EDGE_CASE_TEXTS, SYLLABLES, make_prose, make_words

# Synthetic insults, and misspellings of them that are absent from the training data.
INSULTS = ["grubzork", "flemdrix", "wolbuxig"]
MISSPELT = ["grubzorrk", "phlemdrix", "wolbuxigs"]
LABELLED_SCHEMA = "text string, label string"


def make_toxic_text(seed, insults, n=100):
    words = make_words(n, seed)
    rng = random.Random(seed)
    for index in rng.sample(range(n), n // 25):
        words[index] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity(table):
    rows = [(make_toxic_text(i, INSULTS), 1) for i in range(30)]
    rows += [(make_prose(100, i), 0) for i in range(30, 150)] + [
        (None, 0),
        ("grubzork", None),
    ]
    return fit_toxicity(table(rows, "text string, toxic int"))


@pytest.fixture(scope="module")
def languages(table):
    rows = [
        (make_prose(3 + i, i, language), language)
        for language in SYLLABLES
        for i in range(40)
    ]
    return table([*rows, (None, "aa"), ("no label", None)], "text string, lang string")


@pytest.fixture(scope="module")
def language_model(languages):
    return fit_language_model(languages)


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(table):
    rows = [(make_prose(20, i), "many") for i in range(1000)] + [
        ("copied", "many")
    ] * 2000
    rows += [(make_prose(20, i), "few") for i in range(7)] + [
        ("huge " * 50_000, "many")
    ]
    limits = SampleLimits(max_rows=200, max_bytes=20_000)
    sample = draw_training_sample(table(rows, LABELLED_SCHEMA), limits)
    texts = sample.texts.to_pylist()
    assert sample.classes == ["few", "many"]
    assert (sample.labels == 0).sum() == 7 and 50 < (sample.labels == 1).sum() <= 100
    assert sum(map(len, texts)) <= limits.max_bytes and texts.count("copied") <= 1
    assert (
        draw_training_sample(
            table(rows[::-1], LABELLED_SCHEMA).repartition(5), limits
        ).texts.to_pylist()
        == texts
    )


def test_unseen_misspellings_score_as_toxic(table, toxicity):
    rows = [(1, make_toxic_text(i, MISSPELT)) for i in range(200, 220)]
    rows += [(0, make_prose(100, i)) for i in range(220, 260)]
    scored = score_toxicity(table(rows), toxicity).collect()
    assert [row.is_toxic for row in scored] == [row.doc_id == 1 for row in scored]


def test_toxicity_scoring_does_not_truncate_long_text(table, toxicity):
    clean_text = make_prose(40_000, 1)
    rows = [(0, clean_text), (1, f"{clean_text} {' '.join(INSULTS * 600)}")]
    assert [
        row.is_toxic for row in score_toxicity(table(rows), toxicity).collect()
    ] == [0, 1]


def test_toxicity_scoring_handles_edge_cases(table, toxicity, plan_of):
    rows = [(None, text, "stale", 7) for text in EDGE_CASE_TEXTS * 2]
    docs = table(rows, "doc_id bigint, text string, Toxicity string, score int")
    result = score_toxicity(docs, toxicity)
    assert result.columns == ["doc_id", "text", "score", "toxicity", "is_toxic"]
    scores = [row.toxicity for row in result.collect()]
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and len(set(scores[:4])) == 1
    )
    assert all(0 < score < 0.3 for score in scores)
    assert plan_of(result.where("is_toxic")).count("ArrowEvalPython") == 1
    assert score_toxicity(table([]), toxicity).collect() == []


def test_untrained_toxicity_model_scores_near_zero(table):
    model = fit_toxicity(table([], "text string, toxic int"))
    assert score_toxicity(table([(1, "grubzork")]), model).first().toxicity < 0.01


def test_identifies_language_of_unseen_texts(table, language_model):
    rows = [
        (lang, make_prose(n, n, lang)) for lang in SYLLABLES for n in (8, 100, 40_000)
    ]
    for row in identify_language(
        table(rows, "lang string, text string"), language_model
    ).collect():
        assert (row.lang_pred, row.lang_accepted) == (
            row.lang,
            True,
        ) and row.lang_score > 0.8


def test_numbers_do_not_affect_language_confidence_for_short_text(
    table, language_model
):
    text = make_prose(8, 8, "bb")
    numbers = " ".join(str(7**n) for n in range(10, 30))
    docs = table([(1, text), (2, f"{numbers} {text}")])
    plain, with_numbers = (
        tuple(row)[2:] for row in identify_language(docs, language_model).collect()
    )
    assert with_numbers == plain and plain[0] == "bb" and plain[2]


def test_language_identification_handles_edge_cases(table, language_model):
    docs = table(
        [(text, 5) for text in EDGE_CASE_TEXTS * 2], "text string, lang_pred int"
    )
    predictions = [
        tuple(row)[1:] for row in identify_language(docs, language_model).collect()
    ]
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    assert predictions[:5] == [("und", 0.0, False)] * 5
    assert all(
        lang in SYLLABLES for lang, _, _ in predictions[5 : len(EDGE_CASE_TEXTS)]
    )
    unknown = identify_language(table([(1, "ωψ")]), language_model).first()
    assert tuple(unknown)[2:] == ("aa", pytest.approx(1 / 3), False)
    assert identify_language(table([]), language_model).collect() == []


def test_untrained_language_model_rejects_only_texts_without_letters(table):
    model = fit_language_model(table([], "text string, lang string"))
    predictions = identify_language(table([(1, "word"), (2, "1")]), model).collect()
    assert [tuple(row)[2:] for row in predictions] == [
        ("und", 0.0, True),
        ("und", 0.0, False),
    ]


def test_l1_penalty_makes_the_model_sparse(languages, language_model):
    sparse_model = fit_language_model(languages, ftrl=Ftrl(l1=0.1))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(language_model.weights) / 2
    )


def test_calibration_recovers_the_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_held_out_accuracy_on_the_sample_tables(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = (
        queries.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    )
    assert len(predictions) == docs.count()
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )

    scored = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    y_true, y_pred = np.array(scored.select("toxic", "predicted").collect()).T
    assert y_pred[y_true == 1].mean() > 0.7 and y_pred[y_true == 0].mean() < 0.03
