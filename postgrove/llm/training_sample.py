"""Stratified sampling of labelled texts with hard size limits, for fitting small classifiers."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, floor, log2, octet_length, xxhash64

from postgrove.llm.frames import uniform_hash
from postgrove.sources.tables import create_local_table

MAX_CLASSES = 256
# Texts are grouped by the logarithm of their hash, with this many groups per power of two.
_GROUPS_PER_DOUBLING = 8
_MAX_GROUPS = 54 * _GROUPS_PER_DOUBLING


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and bytes of text to collect for training, split evenly across classes."""

    max_rows: int = 12_000
    max_bytes: int = 24 * 1024 * 1024


@dataclass(frozen=True, eq=False)
class Sample:
    """Untruncated texts in deterministic pseudo-random order; ``labels`` index into ``classes``."""

    texts: pa.ChunkedArray
    labels: np.ndarray
    classes: list[str]


def draw_training_sample(examples: DataFrame, limits: SampleLimits) -> Sample:
    """Sample a DataFrame with non-null string columns ``text`` and ``label``.

    Texts are deduplicated per label and selected by hash, so the sample is independent of ids and
    partitioning. A class that fits within its share of ``limits`` is included in full.
    """
    group = floor(log2(uniform_hash("text") + 2.0**-53) * _GROUPS_PER_DOUBLING)
    grouped = examples.select("text", "label", group.alias("group"))
    sizes = grouped.select(
        "label", "group", xxhash64("text"), octet_length("text").alias("n")
    )
    group_stats = (
        sizes.distinct()
        .groupBy("label", "group")
        .agg(count("*").alias("n_rows"), F.sum("n").alias("n_bytes"))
        .orderBy("label", "group")
        .take(MAX_CLASSES * _MAX_GROUPS + 1)
    )
    classes = sorted({row.label for row in group_stats})
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"the labels name more than {MAX_CLASSES} classes")

    selected = _select_groups_within_limits(group_stats, limits, len(classes))
    selected_df = create_local_table(
        examples.sparkSession, selected, "label string, group bigint"
    )
    sampled_df = grouped.join(broadcast(selected_df), ["label", "group"], "left_semi")
    table = (
        sampled_df.select("text", "label", F.hash("text").alias("turn"))
        .distinct()
        .toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in ("turn", "label", "text")])
    labels = np.array(
        [classes.index(label) for label in table["label"].to_pylist()], np.intp
    )
    return Sample(table["text"], labels, classes)


def _select_groups_within_limits(
    group_stats: list[Row], limits: SampleLimits, n_classes: int
) -> list[tuple[str, int]]:
    """Select groups in ascending hash order, skipping any over their class's remaining budget."""
    budgets = defaultdict(
        lambda: np.array([limits.max_rows, limits.max_bytes]) // n_classes
    )
    selected = []
    for label, group, *size in group_stats:
        if (budgets[label] >= size).all():
            budgets[label] -= size
            selected.append((label, group))
    return selected
