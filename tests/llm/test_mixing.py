"""Tests that fitted sampling rates meet the mixture targets as closely as their bounds allow."""

from collections import Counter

import numpy as np
import pytest

from postgrove.llm import mixing
from postgrove.llm.mixing import (
    MixtureTargets,
    fit_domain_classifier,
    fit_mixture,
    resample,
    with_sampling_rates,
)
from tests.llm.prose import EDGE_CASE_TEXTS, SYLLABLES, make_prose

SCHEMA = "doc_id bigint, text string, source string"
LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def classifier(table):
    rows = [
        (make_prose(60, f"labelled {i}", domain), domain)
        for domain in SYLLABLES
        for i in range(60)
    ]
    return fit_domain_classifier(table(rows, LABELLED_SCHEMA), "domain")


@pytest.fixture(scope="module")
def docs(table):
    """Build a corpus skewed to one domain and one source, with some 50/50 mixed-domain documents."""
    domain_sizes = zip(SYLLABLES, (400, 80, 40))
    texts = [
        make_prose(40 + i % 20, i, domain)
        for domain, n in domain_sizes
        for i in range(n)
    ]
    texts += [f"{make_prose(30, i, 'aa')} {make_prose(30, i, 'bb')}" for i in range(40)]
    sources = ["hot", "hot", "hot", "warm", "cold", None]
    return table([(i, text, sources[i % 6]) for i, text in enumerate(texts)], SCHEMA)


def expected_tokens(rows):
    totals = Counter()
    for row in rows:
        totals[row.source] += row.rate * row.n_tokens
        totals.update(
            {domain: row.rate * row.n_tokens * p for domain, p in row.domains.items()}
        )
    return totals


def test_expected_tokens_meet_domain_and_source_targets(docs, classifier):
    source_weights = {"hot": 1, "warm": 1, "cold": 2, "absent": 5}
    targets = MixtureTargets(
        {"aa": 2, "bb": 1, "cc": 1}, source_weights, total_tokens=12_000
    )
    rates_df = with_sampling_rates(docs, fit_mixture(docs, classifier, targets))
    rows = rates_df.collect()
    target_tokens = {
        "aa": 6000,
        "bb": 3000,
        "cc": 3000,
        "hot": 3000,
        "warm": 3000,
        "cold": 6000,
        None: 0,
    }
    assert dict(expected_tokens(rows)) == pytest.approx(target_tokens, abs=1.2)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert all(row.n_tokens == len(row.text.split()) for row in rows)
    assert any(0.2 < row.domains["aa"] < 0.8 for row in rows)

    sampled_rows = resample(rates_df).collect()
    expected_copies = [(row.doc_id, n + 1) for row in rows for n in range(row.copies)]
    assert sorted((row.doc_id, row.copy) for row in sampled_rows) == expected_copies
    assert sum(row.n_tokens for row in sampled_rows) == pytest.approx(12_000, rel=0.1)


def test_unreachable_target_samples_documents_at_max_rate(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, MixtureTargets({"aa": 1, "cc": 1}, max_rate=2)
    )
    rows = with_sampling_rates(docs, mixture).collect()
    assert {row.rate for row in rows if row.domains["cc"] > 0.9} == {2}
    assert expected_tokens(rows)["cc"] == pytest.approx(mixture.expected[2])
    assert mixture.expected[2] < mixture.target[2] / 2


def test_default_targets_use_sqrt_scaling_and_rare_sources_are_pooled(docs, classifier):
    mixture = fit_mixture(docs, classifier, MixtureTargets(n_sources=1))
    assert mixture.sources == ["hot"]
    aa_tokens, bb_tokens, _, hot_tokens, other_tokens = mixture.available
    assert mixture.expected[0] / mixture.expected[1] == pytest.approx(
        (aa_tokens / bb_tokens) ** 0.5, rel=1e-3
    )
    assert mixture.expected[3:].sum() == pytest.approx(
        hot_tokens + other_tokens, rel=1e-3
    )


def test_meets_per_source_targets_with_thousands_of_sources(table, classifier):
    domains = list(SYLLABLES)
    rows = [
        (i, make_prose(10 + i % 30, i, domains[i % 3]), f"site {i % 3000}")
        for i in range(4500)
    ]
    docs_df = table(rows, SCHEMA)
    rates_df = with_sampling_rates(
        docs_df, fit_mixture(docs_df, classifier, MixtureTargets(tolerance=1e-6))
    )
    available_tokens = Counter()
    expected = expected_tokens(rates_df.collect())
    for _, text, source in rows:
        available_tokens[source] += len(text.split())
    sqrt_weights = np.sqrt(list(available_tokens.values()))
    target_tokens = available_tokens.total() * sqrt_weights / sqrt_weights.sum()
    assert [expected[source] for source in available_tokens] == pytest.approx(
        target_tokens, rel=0.02
    )


def test_error_weights_match_inverse_of_regularized_gram_matrix():
    rng = np.random.default_rng(0)
    memberships = np.hstack(
        [rng.dirichlet([1] * 3, 200), np.eye(6)[rng.integers(0, 5, 200)]]
    )
    gram_matrix = memberships.T @ memberships
    available = memberships.sum(axis=0)
    errors = rng.normal(size=9)
    inverse = np.linalg.pinv(gram_matrix + mixing.RIDGE * np.diag(available))
    assert mixing._weighted(errors, available, gram_matrix[:, :3]) == pytest.approx(
        inverse @ errors
    )


def test_raises_when_source_count_exceeds_limit(docs, classifier, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        fit_mixture(docs, classifier)


def test_edge_case_rows_and_classifier_without_domains(table):
    rows = [
        (None, text, None, "stale")
        for text in [*EDGE_CASE_TEXTS, make_prose(40_000, 1)]
    ] * 2
    docs_df = table(rows, f"{SCHEMA}, rate string")
    mixture = fit_mixture(
        docs_df, fit_domain_classifier(table([], LABELLED_SCHEMA), "domain")
    )
    result_rows = with_sampling_rates(docs_df, mixture).collect()
    assert [(row.rate, row.copies, row.domains) for row in result_rows] == [
        (1, 1, {})
    ] * len(rows)
    assert [row.n_tokens for row in result_rows] == [0, 0, 0, 0, 2, 1, 4, 40_000] * 2


def test_empty_table(table, classifier):
    empty_df = table([], SCHEMA)
    assert (
        resample(
            with_sampling_rates(empty_df, fit_mixture(empty_df, classifier))
        ).collect()
        == []
    )


def test_raises_when_no_weighted_group_has_tokens(docs, classifier):
    with pytest.raises(ValueError, match="needs tokens and weight"):
        fit_mixture(docs, classifier, MixtureTargets({"unknown": 1}))
