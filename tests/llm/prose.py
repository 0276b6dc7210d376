"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

# Syllables of each synthetic language.
SYLLABLES = {
    "aa": "ta na ka ri to mi su ne ho ya".split(),
    "bb": "sch ung ber ein tz keit ach ver ol en".split(),
    "cc": "que eau lé oi ment aux è tre ou an".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! ???",
    "12345 678",
    "one",
    "İß ǅ e\u0301 😀 語 \x00",
]


def make_words(n, seed, language="aa"):
    rng = random.Random(f"{language} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n)
    ]


def make_prose(n, seed, language="aa"):
    return " ".join(make_words(n, seed, language))


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def shingles(text, keep_short=False):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    if keep_short and 0 < len(tokens) < 5:
        return Counter([tuple(tokens)])
    return Counter(tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4))


def probability_jaccard(x, y):
    """Compute probability Jaccard similarity by definition, grouping terms with equal weights."""
    weight_pairs = Counter((x[i], y[i]) for i in x.keys() | y.keys())
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weight_pairs.items())
        for (xi, yi), n in weight_pairs.items()
        if xi and yi
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_duplicate_classes(texts, threshold=0.8):
    """Compute duplicate classes by comparing all pairs in ``texts``, a mapping of ID to text."""
    shingle_counts = {i: shingles(text, keep_short=True) for i, text in texts.items()}
    return components(
        texts,
        (
            (i, j)
            for i, j in combinations(texts, 2)
            if (texts[i] or "") == (texts[j] or "")
            or probability_jaccard(shingle_counts[i], shingle_counts[j])
            >= threshold - 1e-9
        ),
    )
