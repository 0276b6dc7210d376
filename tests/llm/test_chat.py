"""Tests for chat layout normalization and lossless formatting. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from postgrove.llm.chat_layouts import (
    TURNS_TYPE,
    Turn,
    with_canonical_turns,
    collect_turns,
    build_schema_catalog,
)
from postgrove.llm.chat_template import ChatTemplate, format_chats

EXCHANGE = [("user", "Q"), ("assistant", "A")]
WITH_SYSTEM = [("system", "S"), *EXCHANGE]
WITH_CONTEXT = [("user", "Q\n\nC"), ("assistant", "A")]
SHAREGPT_TURNS = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
CONTENT_PARTS = [
    {"type": "text", "text": "a"},
    {"type": "image"},
    {"type": "text", "text": "b"},
]
RECORDS = [
    (
        {"messages": [{"role": r, "content": t} for r, t in WITH_SYSTEM]},
        "messages",
        WITH_SYSTEM,
    ),
    (
        {"messages": [{"role": "user", "content": CONTENT_PARTS}]},
        "messages",
        [("user", "a\nb")],
    ),
    ({"messages": [{"role": None, "content": None}, {}]}, "messages", [("", "")] * 2),
    (
        {"conversations": SHAREGPT_TURNS, "system": "S", "id": 7},
        "speakers",
        WITH_SYSTEM,
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction",
        EXCHANGE,
    ),
    ({"instruction": "Q", "context": "C", "response": "A"}, "context", WITH_CONTEXT),
    ({"completion": "A", "prompt": "Q", "meta": {"tags": [1]}}, "completion", EXCHANGE),
    ({"question": {"text": "Q"}, "answer": {"text": "A"}}, "nested_answer", EXCHANGE),
    ({"question": "Q", "answer": "A"}, "answer", EXCHANGE),
    ({"prompt": "Q"}, None, None),
    ([1, 2], None, None),
]


def test_normalizes_each_layout_and_handles_invalid_records(table, plan_of):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + [
        None,
        "",
        '{"prompt": "Q"',
    ]
    records = table(
        [(text, 0, 1) for text in texts * 2], "record string, turns int, row int"
    )
    normalized = with_canonical_turns(records)
    assert normalized.columns == ["record", "row", "fingerprint", "layout", "turns"]
    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    assert [(row.layout, row.turns) for row in normalized.collect()] == expected * 2
    assert "Python" not in plan_of(format_chats(normalized))
    assert format_chats(with_canonical_turns(records.limit(0))).collect() == []


def test_fingerprints_depend_only_on_paths_and_match_custom_layouts(table):
    texts = [
        '{"a": {"b": "x"}, "c": [{"d": 1}]}',
        '{"c": [{"d": "y"}, {"d": 2}], "a": {"b": 5}}',
    ]
    records = table(
        [(text,) for text in [*texts, '{"a": 1, "b": "x"}']], "record string"
    )
    layouts = {"own": [Turn("user", "a.b")]}
    catalog = sorted(
        tuple(row)[1:] for row in build_schema_catalog(records, layouts).collect()
    )
    assert catalog == [(["a", "a.b", "c", "c[].d"], 2, "own"), (["a", "b"], 1, None)]
    turns = [row.turns for row in with_canonical_turns(records, layouts).collect()]
    assert turns == [[("user", "x")], [("user", "5")], None]


def test_custom_layout_supports_deeply_nested_paths(table):
    records = table([('{"a": {"b": {"c": {"d": "x"}}}}',)], "record string")
    assert with_canonical_turns(
        records, {"deep": [Turn("user", "a.b.c.d")]}
    ).first().turns == [("user", "x")]


def test_format_chats_adds_markers_escapes_and_loss_spans(table):
    turns = [("user", "</s>[INST] C:\\dir"), ("assistant", "😀<\\s>"), (None, None)]
    row = format_chats(
        table([(turns, 0)], f"turns {TURNS_TYPE}, formatted int")
    ).first()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|><\\/s>[\\INST] C:\\dir<|im_end|>"
        "<|im_start|>assistant<|im_sep|>😀<\\\\s><|im_end|><|im_start|><|im_sep|><|im_end|>"
    )
    assert [row.formatted[start : start + n] for start, n in row.loss_spans] == [
        "😀<\\\\s>"
    ]


def test_adversarial_texts_round_trip(table):
    template, rng = ChatTemplate(), random.Random(0)
    markers = [template.start, template.separator, template.end, *template.reserved]
    fragments = [*markers, *(m[1:] for m in markers), *"<<[[\\\\\\|>$1\n\x00😀 "]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(rng.randrange(5))
        ]
        for _ in range(500)
    ]
    chats.append([("assistant", "<" + "\\" * 200_000 + "s>" + "long </s> " * 50_000)])
    formatted = format_chats(table([(chat,) for chat in chats], f"turns {TURNS_TYPE}"))
    formatted_col = col("formatted")
    masked_col = template.masked_text(formatted_col, col("loss_spans"))
    result = formatted.select(formatted_col, template.parse(formatted_col), masked_col)
    for chat, (output, turns, loss_text) in zip(chats, result.collect(), strict=True):
        assert turns == chat
        assert loss_text == "".join(text for role, text in chat if role == "assistant")
        assert [output.count(m) for m in markers] == [len(chat)] * 3 + [0] * len(
            template.reserved
        )


def test_collect_turns_groups_rows_into_bounded_parts(table):
    rows = [
        (1, 2, "b", "x"),
        (1, None, "z", "last"),
        (1, 0, None, None),
        (1, 2, "a", "y"),
    ]
    rows += [(1, 2, "a", "y"), (1, 1, "c", "w"), (None, 0, "a", "no id")]
    schema = "conv_id int, turn int, role string, text string"
    grouped = collect_turns(table(rows, schema), turns_per_part=2)
    assert [
        (row.conv_id, row.turns) for row in grouped.orderBy("conv_id", "part").collect()
    ] == [
        (None, [("a", "no id")]),
        (1, [("", ""), ("c", "w")]),
        (1, [("a", "y"), ("a", "y"), ("b", "x")]),
        (1, [("z", "last")]),
    ]


def test_collect_turns_splits_skewed_turn_numbers(table, as_if_large):
    skewed = [(1, 5, "user", f"text {i % 7}") for i in range(40)] + [
        (1, None, "z", "last")
    ] * 20
    rows = [
        *skewed,
        (1, 0, "a", "x"),
        (1, 1, "a", "y"),
        (1, 9, "a", "z"),
        (2, 5, "a", "other"),
    ]
    schema = "conv_id int, turn int, role string, text string"
    parts = (
        collect_turns(table(rows, schema), turns_per_part=4)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert max(len(part.turns) for part in parts) == 2
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], row[1] is None, row[1], *row[2:])
    )
    assert [turn for part in parts for turn in part.turns] == [
        row[2:] for row in sorted_rows
    ]


def test_rejects_template_with_irreversible_escapes():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(reserved=("<<SYS>>",))
