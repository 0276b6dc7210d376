"""Tests that containment search matches a brute-force comparison of all document-item pairs."""

import pyarrow as pa
import pytest

from postgrove.llm.decontamination import (
    ContainmentSettings,
    ItemIndex,
    find_leaks,
    flag_leaks,
)
from postgrove.llm.text import hash_shingles
from postgrove.runtime import BROADCAST_LIMIT_SETTING
from tests.llm.prose import EDGE_CASE_TEXTS, replace_random_words, make_prose, shingles

ITEM_SCHEMA = "item_id bigint, text string"
ITEMS = {
    size: make_prose(size, f"item {size}") for size in (5, 6, 9, 14, 30, 60, 150, 900)
}


@pytest.fixture(scope="module")
def texts():
    """Build short and long texts containing exact, reformatted, edited, split and partial items."""
    corpus = [make_prose(200, i) for i in range(20)] + EDGE_CASE_TEXTS
    for size, item in ITEMS.items():
        words = item.split()
        head = " ".join(words[: size // 2])
        tail = " ".join(words[size // 2 :])
        variants = [
            item,
            item.upper().replace(" ", ",\n"),
            replace_random_words(item, 1 + size // 20, size),
        ]
        variants += [
            f"{tail} {make_prose(500, size)} {head}",
            " ".join(words[: size // 3]),
        ]
        corpus += [
            f"{make_prose(70, i)} {variant} {make_prose(9, i)}"
            for i, variant in enumerate(variants)
        ]
        corpus += [item, f"{make_prose(30_000, size)} {item}"]
    return dict(enumerate(corpus))


def brute_force_overlaps(texts, items, threshold=0.5):
    shingles_by_item = {item_id: set(shingles(item)) for item_id, item in items.items()}
    return {
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in zip(texts, map(shingles, texts.values()))
        for item_id, item_shingles in shingles_by_item.items()
        if (
            containment := len(item_shingles & doc_shingles.keys()) / len(item_shingles)
        )
        >= threshold
    }


@pytest.mark.parametrize("broadcast_bytes", [2**26, 20_000])
def test_matches_brute_force_with_single_and_multiple_shards(
    table, texts, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    expected = brute_force_overlaps(texts, ITEMS)
    leaks_df = find_leaks(table(texts.items()), table(ITEMS.items(), ITEM_SCHEMA))
    assert sorted(map(tuple, leaks_df.collect())) == sorted(expected)
    assert {item_id for _, item_id, containment in expected if containment < 1} >= {
        30,
        60,
        150,
        900,
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_matches_brute_force_for_items_sharing_a_template(threshold):
    template = make_prose(16, "template")
    items = [
        f"{template} {make_prose(4 + i % 25, f'question {i}')}" for i in range(300)
    ]
    items += [items[20]] * 40
    excerpts = (" ".join(items[i].split()[i % 3 : 16 + i % 29]) for i in range(120))
    texts = [
        f"{make_prose(50, i)} {excerpt} {make_prose(20, -i)}"
        for i, excerpt in enumerate([*excerpts, items[20]])
    ]
    index = ItemIndex(pa.chunked_array([items]), ContainmentSettings(threshold))
    expected = brute_force_overlaps(
        dict(enumerate(texts)), dict(enumerate(items)), threshold
    )
    assert index.crowd and expected and sorted(index.matches(texts)) == sorted(expected)


def test_template_only_text_yields_no_candidates():
    template = make_prose(16, "template")
    items = [f"{template} {make_prose(24, i)}" for i in range(1000)]
    index = ItemIndex(pa.chunked_array([items]), ContainmentSettings())
    query_shingles = hash_shingles([template, items[7]], 5)
    assert [set(index.crowd.search(query_shingles.run(i))) for i in range(2)] == [
        set(),
        {7},
    ]


def test_single_shard_avoids_shuffle_and_matches_multi_shard_join(
    table, texts, configure, plan_of
):
    docs_df = table(texts.items())
    items_df = table(ITEMS.items(), ITEM_SCHEMA)
    single_shard_df = flag_leaks(docs_df, items_df)
    assert "Exchange" not in plan_of(single_shard_df) and "Join" not in plan_of(
        single_shard_df
    )
    configure(BROADCAST_LIMIT_SETTING, 20_000)
    multi_shard_df = flag_leaks(docs_df, items_df)
    assert "Join" in plan_of(multi_shard_df)
    assert sorted(single_shard_df.collect()) == sorted(multi_shard_df.collect())


@pytest.mark.parametrize("broadcast_bytes", [2**26, 8_000])
def test_edge_case_documents_and_items(table, configure, broadcast_bytes):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    item = ITEMS[14]
    items = [
        (2, item),
        (2, item),
        (1, item),
        (None, ITEMS[30]),
        (3, None),
        (4, "too short"),
    ]
    rows = [
        (7, item),
        (7, item),
        (7, "too short"),
        (None, item),
        (None, None),
        (8, ITEMS[30]),
    ]
    schema = "doc_id int, text string, digest string, containment string"
    docs_df = table([(*row, "x", "y") for row in rows], schema)
    flagged_df = flag_leaks(docs_df, table(items, ITEM_SCHEMA))
    assert flagged_df.columns[2:] == [
        "digest",
        "item_ids",
        "containment",
        "contaminated",
    ]
    leaked = ("x", [1, 2], 1.0, True)
    clean = ("x", [], 0.0, False)
    expected_flags = [leaked, leaked, clean, leaked, clean, ("x", [], 1.0, True)]
    assert list(map(tuple, flagged_df.collect())) == [
        row + flags for row, flags in zip(rows, expected_flags)
    ]


def test_empty_tables(table):
    assert flag_leaks(table([]), table(ITEMS.items(), ITEM_SCHEMA)).collect() == []
    assert (
        not flag_leaks(table([(1, ITEMS[9])]), table([], ITEM_SCHEMA))
        .first()
        .contaminated
    )
