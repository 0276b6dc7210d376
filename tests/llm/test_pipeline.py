"""Tests that each corpus pipeline stage removes exactly the bad documents injected for it."""

from collections import Counter

import pytest

import corpus_pipeline
from postgrove.llm.queries import SCHEMAS
from postgrove.sources.tables import table_path, write_table
from tests.llm.prose import SYLLABLES, replace_random_words, make_prose

ITEM = make_prose(20, "item")
# A nonsense word used as a stand-in for toxic language.
TOXIC_SUFFIX = " grubzork" * 4
CLEAN_DOCUMENTS = {
    i: (make_prose(80, i, lang), lang)
    for i, lang in enumerate([*SYLLABLES, "aa", "aa"] * 30)
}
CLEAN_DOCUMENTS[150] = make_prose(40_000, "long"), "aa"
BAD_DOCUMENTS_BY_STAGE = {
    "toxicity": {
        200 + i: (make_prose(80, 200 + i) + TOXIC_SUFFIX, "aa") for i in range(30)
    },
    "language_id": {300: (None, None), 301: ("", "aa"), 302: ("12 34 !!", "bb")},
    "near_duplicates": {
        400: CLEAN_DOCUMENTS[0],
        401: (replace_random_words(CLEAN_DOCUMENTS[1][0], 1, 1), "bb"),
    },
    "decontamination": {
        500: (f"{make_prose(300, 500)} {ITEM} {make_prose(9, 501)}", "aa")
    },
}
DOCUMENTS = [
    (doc_id, text, lang, ["hot", "hot", "other", None][doc_id % 4], None)
    for group in [CLEAN_DOCUMENTS, *BAD_DOCUMENTS_BY_STAGE.values()]
    for doc_id, (text, lang) in group.items()
]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        (doc_id, 1, int(doc_id in BAD_DOCUMENTS_BY_STAGE["toxicity"]))
        for doc_id, *_ in DOCUMENTS
    ]
    for name, rows in {
        "documents": DOCUMENTS,
        "labels": labels,
        "benchmark": [(1, ITEM)],
    }.items():
        table(rows, SCHEMAS[name]).write.parquet(table_path(path, name))
    return path


def test_stages_handle_duplicate_row_and_column_collisions(
    spark, table, folder, tmp_path
):
    extra_columns = "is_toxic lang_accepted kept contaminated row rate".split()
    schema = SCHEMAS["documents"] + "".join(
        f", {name} string" for name in extra_columns
    )
    rows_by_id = {row[0]: (*row, *extra_columns) for row in DOCUMENTS}
    docs_df = table([*rows_by_id.values(), rows_by_id[2]], schema)
    expected = Counter([*rows_by_id.values(), rows_by_id[2]])
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(BAD_DOCUMENTS_BY_STAGE)
    for name, stage in filter_stages:
        filtered_df = write_table(stage(spark, docs_df, folder), str(tmp_path / name))
        expected -= Counter(
            rows_by_id[i]
            for i in [*BAD_DOCUMENTS_BY_STAGE[name], *[2] * (name == "near_duplicates")]
        )
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and Counter(map(tuple, filtered_df.collect())) == expected
        )
        docs_df = filtered_df
    sampled_rows = mixing_stage(spark, docs_df, folder).collect()
    copy_counts = Counter(row.doc_id for row in sampled_rows)
    assert set(copy_counts) <= set(CLEAN_DOCUMENTS) and max(copy_counts.values()) > 1
    assert all(abs(copy_counts[row.doc_id] - row.rate) < 1 for row in sampled_rows)


def test_run_returns_a_mixture_of_clean_documents(spark, folder):
    doc_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert len(CLEAN_DOCUMENTS) / 2 < len(doc_ids) and doc_ids <= set(CLEAN_DOCUMENTS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, table, folder, name, stage):
    assert stage(spark, table([], SCHEMAS["documents"]), folder).collect() == []
