"""Normalize JSON records in mixed prompt, instruction and message layouts into canonical turns.

A record's schema fingerprint is the hash of its nested field paths. Each distinct fingerprint is
matched once to a layout, a declarative mapping from fields to turns. Only DataFrame operations are
used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    ifnull,
    lit,
    map_entries,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from postgrove.llm.frames import prepare_lookup_table

TURNS_TYPE = "array<struct<role:string,text:string>>"
# Default field path depth, enough for "messages[].content[].text". Deeper layouts increase it.
PATH_DEPTH = 3


@dataclass(frozen=True)
class Turn:
    """Maps the field at ``path`` to a single turn with a fixed ``role``.

    The ``extra`` field, if non-empty, is appended after a blank line. An ``optional`` turn is
    omitted when its field is missing or null.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        text = _get_variant_field(record, self.path, "string")
        extras = (
            [nullif(_get_variant_field(record, self.extra, "string"), lit(""))]
            if self.extra
            else []
        )
        turns = array(make_turn(lit(self.role), concat_ws("\n\n", text, *extras)))
        return when(text.isNotNull(), turns) if self.optional else turns


@dataclass(frozen=True)
class TurnList:
    """Maps each object in the array at ``path`` to a turn, normalizing role names via ``roles``.

    If ``part`` is set, the ``text`` field may also be an array of objects, whose ``part`` fields
    are joined with newlines.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part: str | None = None

    @property
    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        return transform(
            _get_variant_field(record, self.path, "array<variant>"), self._turn
        )

    def _turn(self, item: Column) -> Column:
        role = _get_variant_field(item, self.role, "string")
        text = _get_variant_field(item, self.text, "string")
        if self.part:
            parts = _get_variant_field(item, self.text, "array<variant>")
            texts = transform(
                parts, lambda part: _get_variant_field(part, self.part, "string")
            )
            text = coalesce(array_join(texts, "\n"), text)
        role_cases = [
            when(role == source, canonical) for source, canonical in self.roles.items()
        ]
        return make_turn(coalesce(*role_cases, role), text)


Layout = Sequence[Turn | TurnList]

_SYSTEM = Turn("system", "system", optional=True)
# Common public dataset layouts. A record matches the first whose required paths are all present.
LAYOUTS: Mapping[str, Layout] = {
    "messages": [_SYSTEM, TurnList("messages", "role", "content", part="text")],
    "speakers": [
        _SYSTEM,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "context": [
        _SYSTEM,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "completion": [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")],
    "response": [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")],
    "nested_answer": [
        _SYSTEM,
        Turn("user", "question.text"),
        Turn("assistant", "answer.text"),
    ],
    "answer": [_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")],
}


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    empty = lit("")
    return struct(ifnull(role, empty).alias("role"), ifnull(text, empty).alias("text"))


def field_paths(record: Column, depth: int = PATH_DEPTH) -> Column:
    """Return the sorted, distinct field paths of a variant, such as ``messages[].role``."""
    paths = _get_nested_paths(record, depth)
    return sort_array(transform(paths, lambda path: regexp_replace(path, r"^\.", "")))


def build_schema_catalog(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    json_column: str = "record",
) -> DataFrame:
    """Return ``paths``, ``n_records`` and ``layout`` (null if unmatched) per ``fingerprint``."""
    paths = field_paths(try_parse_json(json_column), _max_path_depth(layouts)).alias(
        "paths"
    )
    schemas = records.select(paths).groupBy("paths").agg(count("*").alias("n_records"))

    def matches_layout(layout: Layout) -> Column:
        required = array(
            *(lit(path) for spec in layout for path in spec.required_paths)
        )
        return size(array_except(required, "paths")) == 0

    layout_name = coalesce(
        *(when(matches_layout(layout), name) for name, layout in layouts.items())
    )
    return schemas.select(
        xxhash64("paths").alias("fingerprint"), "*", layout_name.alias("layout")
    )


def with_canonical_turns(
    records: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    json_column: str = "record",
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text structs) to each JSON record.

    Fields not referenced by the layout are ignored. A null or missing role or text becomes an empty
    string. Records that are null, are invalid JSON or match no layout are kept, with a null layout
    and null turns. Duplicate rows are preserved, and output columns overwrite input columns of the
    same name. Empty input produces empty output.
    """
    catalog = build_schema_catalog(records, layouts, json_column).select(
        "fingerprint", "layout"
    )
    base_df = records.drop("fingerprint", "layout", "turns")
    parsed = base_df.select(
        struct("*").alias("row"), try_parse_json(json_column).alias("record")
    )
    paths = field_paths(col("record"), _max_path_depth(layouts))
    fingerprinted = parsed.withColumn("fingerprint", xxhash64(paths))

    def extract_turns(layout: Layout) -> Column:
        turn_arrays = array(*(spec.turns(col("record")) for spec in layout))
        return flatten(array_compact(turn_arrays)).cast(TURNS_TYPE)

    layout_cases = [
        when(col("layout") == name, extract_turns(layout))
        for name, layout in layouts.items()
    ]
    with_layout = fingerprinted.join(
        prepare_lookup_table(catalog.dropna()), "fingerprint", "left"
    )
    return with_layout.select(
        "row.*", "fingerprint", "layout", coalesce(*layout_cases).alias("turns")
    )


def collect_turns(
    df: DataFrame, id_column: str = "conv_id", turns_per_part: int = 256
) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into rows of id, ``part`` and ``turns``.

    Each part covers ``turns_per_part`` consecutive turn numbers, so long conversations are split
    across tasks. Concatenating the formatted parts in order gives the formatted conversation.
    Turns with duplicate numbers are all kept, ordered by role and text; null numbers sort last.
    In skewed groups of over ``2 * turns_per_part`` rows, each turn becomes its own part and is not
    shuffled.
    """
    turn_number = ifnull(col("turn").cast("bigint"), lit(2**63 - 1))
    part_index = call_function("div", turn_number, lit(turns_per_part))
    numbered_turn = struct(
        turn_number.alias("number"), make_turn(col("role"), col("text")).alias("turn")
    )
    keyed_turns = df.select(
        id_column, part_index, numbered_turn, xxhash64(id_column, part_index)
    )
    keyed_turns = keyed_turns.toDF("id", "stretch", "numbered", "key")
    key_counts = keyed_turns.groupBy("key").count()
    hot_keys = prepare_lookup_table(
        key_counts.where(col("count") > 2 * turns_per_part).select("key")
    )

    def to_parts(
        turns: DataFrame, single_turn: Column, sorted_turns: Column
    ) -> DataFrame:
        part = struct(
            "stretch",
            single_turn.cast(keyed_turns.schema["numbered"].dataType).alias("alone"),
        )
        return turns.select("id", part, sorted_turns["turn"]).toDF(
            id_column, "part", "turns"
        )

    groups = keyed_turns.join(hot_keys, "key", "left_anti").groupBy("id", "stretch")
    aggregated = groups.agg(sort_array(collect_list("numbered")).alias("ordered"))
    parts = to_parts(aggregated, lit(None), col("ordered"))
    if hot_keys.isEmpty():
        return parts
    skewed_turns = keyed_turns.join(hot_keys, "key", "left_semi")
    return parts.union(to_parts(skewed_turns, col("numbered"), array("numbered")))


def _max_path_depth(layouts: Mapping[str, Layout]) -> int:
    paths = (
        path
        for layout in layouts.values()
        for spec in layout
        for path in spec.required_paths
    )
    return max([PATH_DEPTH, *(path.count(".") + 1 for path in paths)])


def _get_variant_field(record: Column, path: str, data_type: str) -> Column:
    return try_variant_get(record, f"$.{path}", data_type)


def _get_nested_paths(value: Column, depth: int) -> Column:
    """Return distinct relative paths: ``.key`` for an object, ``[].key`` for an object array."""

    def get_object_paths(item: Column, prefix: str) -> Column:
        def get_entry_paths(entry: Column) -> Column:
            path = concat(lit(prefix), entry["key"])
            if depth == 1:
                return array(path)
            suffixes = array_prepend(_get_nested_paths(entry["value"], depth - 1), "")
            return transform(suffixes, lambda suffix: concat(path, suffix))

        entries = map_entries(try_variant_get(item, "$", "map<string,variant>"))
        return ifnull(flatten(transform(entries, get_entry_paths)), array())

    items = try_variant_get(value, "$", "array<variant>")
    item_paths = flatten(transform(items, lambda item: get_object_paths(item, "[].")))
    return array_distinct(coalesce(item_paths, get_object_paths(value, ".")))
