"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of tags and words. Words have positive scores and tags negative ones, based on
their log-odds of occurring in the main text of labelled pages. A linear scan finds the span with
the highest sum. Elements marked up as boilerplate (menus, ads, comments, etc.) are skipped, so one
in the middle of an article neither splits it nor appears in the output.

Scores depend on a token's zone: inside or outside the page's article markup, or around the headline
on a page without such markup. Every labelled page also trains that last zone with its markup
ignored, so pages with semantic markup provide training data for pages with only generic containers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postgrove.llm.frames import with_computed_columns, sanitize_text
from postgrove.llm.html_tokens import (
    BOX,
    N_KINDS,
    PARAGRAPH,
    WORD_KINDS,
    Token,
    tokenize,
)
from postgrove.operators.array_sums import sum_arrays

ZONES = UNMARKED, INSIDE, OUTSIDE = range(3)
# Minimum score magnitude: words add at least this much to a span, and tags subtract at least this.
MIN_SCORE = 1e-4
# Default scores before training. One row per zone; columns are plain, link and headline words, then
# inline, link, paragraph, list, table and container (BOX) tags.
PRIOR_SCORES = np.array(
    [
        [2.0, 0.0, 3.0, 0.0, -1.0, 0.0, -0.5, -0.5, -3.0],
        [4.0, 1.0, 4.0, 0.0, 0.0, 0.0, 0.0, 0.0, -0.5],
        [0.0, 0.0, 3.0, -2.0, -2.0, -2.0, -2.0, -2.0, -3.0],
    ]
)
# Weight of each prior score, as a pseudocount of labelled tokens.
PRIOR_TOKENS = 20


def fit_token_scores(
    pages: DataFrame, html_column: str = "html", label_column: str | None = None
) -> np.ndarray:
    """Fit ``scores[zone, kind]`` from the token counts of all labelled pages.

    ``label_column`` holds each page's main text, one block per line. If the label is omitted or
    null, it is derived from the page's ``article`` or ``main`` markup; pages with neither are
    ignored. Returns ``PRIOR_SCORES`` if there are no labelled pages.
    """
    shape = (2, len(ZONES), N_KINDS)

    def count_tokens(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        counts = [0] * len(totals)
        for html, label in zip(batch["html"], batch["label"]):
            for is_main, zone, token in _label_tokens(
                tokenize(html.as_py()), label.as_py()
            ):
                counts[
                    (is_main * len(ZONES) + zone) * N_KINDS + token.kind
                ] += token.size
        totals += counts

    label = col(label_column) if label_column else lit(None)
    examples = pages.select(
        sanitize_text(html_column).alias("html"), label.cast("string").alias("label")
    )
    other_counts, main_counts = sum_arrays(
        examples, count_tokens, int(np.prod(shape))
    ).reshape(shape)
    prior_counts = PRIOR_TOKENS / (1 + np.exp(-PRIOR_SCORES))
    return np.log(
        (main_counts + prior_counts) / (other_counts + PRIOR_TOKENS - prior_counts)
    )


def extract_main_text(
    pages: DataFrame, scores: np.ndarray = PRIOR_SCORES, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each full page.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks
    are joined with newlines. Null, empty or boilerplate-only pages give an empty string. If spans
    tie, the first is used. Rows are processed by their HTML alone, without a shuffle, so duplicates
    get the same text. An existing ``text`` column is replaced. Empty input gives an empty result.
    """
    is_word = np.isin(np.arange(N_KINDS), WORD_KINDS)
    clipped_scores = np.where(
        is_word, scores.clip(min=MIN_SCORE), scores.clip(max=-MIN_SCORE)
    ).tolist()

    def extract(html: str) -> str:
        tokens = tokenize(html)
        zones = _assign_zones(tokens)
        start, end = find_max_subarray(
            (
                0.0
                if token.element.is_furniture
                else clipped_scores[zone][token.kind] * token.size
            )
            for zone, token in zip(zones, tokens)
        )
        return "\n".join(text for text, _, _ in _blocks(tokens[start:end]))

    return with_computed_columns(
        pages, html_column, lambda batch: [list(map(extract, batch))], "text string"
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the [start, end) span with the highest sum, or (0, 0) if no score is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_span = running_sum, (start, end)
    return best_span


def _assign_zones(tokens: list[Token]) -> list[int]:
    """Assign each token a zone, based on the most specific landmark containing visible words."""
    words = (t for t in tokens if t.text and t.size and not t.element.is_furniture)
    if not (landmark := max((token.element.landmark for token in words), default=0)):
        return [UNMARKED if token.element.in_story else OUTSIDE for token in tokens]
    return [
        INSIDE if token.element.landmark >= landmark else OUTSIDE for token in tokens
    ]


def _blocks(tokens: list[Token]) -> Iterator[tuple[str, int, int]]:
    """Yield the visible text and the start and end token indices of each non-empty block."""
    runs, start = [], 0
    for position, token in enumerate([*tokens, Token(BOX, 1, "", None)]):
        if token.kind >= PARAGRAPH:
            if runs and (text := " ".join("".join(runs).split())):
                yield text, start, position
            runs, start = [], position + 1
        elif not token.element.is_furniture:
            runs.append(token.text)


def _label_tokens(
    tokens: list[Token], label: str | None
) -> Iterator[tuple[bool, int, Token]]:
    """Yield an (is_main, zone, token) training example for each token and each zone it trains."""
    zones = _assign_zones(tokens)
    if label is None:
        visible = (t.text and t.size and not t.element.is_furniture for t in tokens)
        positions = [
            i
            for i, is_visible in enumerate(visible)
            if is_visible and zones[i] == INSIDE
        ]
        if not positions:
            return
    else:
        lines = set(label.split("\n"))
        positions = [
            i
            for text, start, end in _blocks(tokens)
            if text in lines
            for i in (start, end - 1)
        ]
    main_span = range(positions[0], positions[-1] + 1) if positions else range(0)
    for position, (zone, token) in enumerate(zip(zones, tokens)):
        is_boilerplate = token.element.is_furniture
        yield position in main_span and not is_boilerplate, UNMARKED, token
        if zone != UNMARKED and not is_boilerplate:
            yield position in main_span, zone, token
